"""Publishing into buckets: the merged table, untouched files, and failures."""

import uuid

import pytest
from pyspark.sql import functions as F

from listing_lake.operators.curate import curate_listings
from listing_lake.operators.merge import incremental_merge
from listing_lake.plans.bucketed import bucketed_publish
from listing_lake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_SCHEMA
from listing_lake.sources.buckets import BUCKETS, bucket_of, read_buckets
from listing_lake.sources.catalog import register_table


def multiset(rows):
    return sorted(tuple("" if value is None else str(value) for value in row) for row in rows.collect())


def files(spark, name):
    found = {}
    for row in read_buckets(spark, name).select("bucket", F.input_file_name().alias("file")).distinct().collect():
        found.setdefault(row.bucket, set()).add(row.file)
    return found


@pytest.fixture
def name(spark, scratch):
    namespace = f"lake_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{scratch}/ns'")
    return f"{namespace}.listings"


def test_only_buckets_with_new_listings_are_rewritten(spark, data_root, scratch, name):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/odd/raw_listings.parquet")
    history = spark.read.schema(CURATED_SCHEMA).parquet(f"{data_root}/odd/listing_history.parquet")
    register_table(spark, name, f"{data_root}/odd/listing_history.parquet", CURATED_SCHEMA)
    early, root = raw.where("date <= '2025-06-20'"), f"{scratch}/table"
    first = {r.bucket: r for r in bucketed_publish(spark, early, name, root).collect()}
    assert sorted(first) == list(range(BUCKETS)) and sum(r.old_rows for r in first.values()) == history.count()
    assert multiset(spark.table(name)) == multiset(incremental_merge(history, curate_listings(early)))
    assert spark.table(name).columns == CURATED_COLUMNS
    before = files(spark, name)

    # a few more URLs, so that most buckets stay
    some = curate_listings(raw).join(spark.table(name), "url", "left_anti").select("url").orderBy("url").limit(20)
    later = raw.join(some, "url", "left_semi").select(*raw.columns)
    second = {r.bucket: r for r in bucketed_publish(spark, later, name, root).collect()}
    after, gaining = files(spark, name), {r[0] for r in some.select(bucket_of(F.col("url"))).collect()}
    assert {bucket for bucket, r in second.items() if r.rewritten} == gaining == {b for b, r in second.items() if r.new_rows}
    assert all(after.get(bucket) == before.get(bucket) for bucket in set(range(BUCKETS)) - gaining)
    assert all(not after[bucket] & before.get(bucket, set()) for bucket in gaining)

    published = multiset(spark.table(name))
    assert not any(r.rewritten for r in bucketed_publish(spark, later, name, root).collect())
    assert multiset(spark.table(name)) == published and files(spark, name) == after
    broken = raw.withColumn("area", F.when(F.col("url") != "", F.raise_error(F.lit("made-up failure"))))
    with pytest.raises(Exception, match="made-up failure"):
        bucketed_publish(spark, broken, name, root)
    assert multiset(spark.table(name)) == published


def test_a_missing_table_starts_empty(spark, data_root, scratch, name):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/odd/raw_listings.parquet")
    assert {r.new_rows for r in bucketed_publish(spark, raw.limit(0), name, f"{scratch}/table").collect()} == {0}
    assert spark.table(name).count() == 0
    bucketed_publish(spark, raw, name, f"{scratch}/table")
    assert multiset(spark.table(name)) == multiset(curate_listings(raw))
    assert [f.dataType for f in spark.table(name).schema.fields] == [f.dataType for f in CURATED_SCHEMA.fields]
