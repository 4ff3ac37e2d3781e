"""The command line runs jobs, ingest and the transform against the session."""

from listing_lake.__main__ import JOBS, main
from listing_lake.plans import jobs


def test_every_job_is_reachable():
    assert "district_price_summary" in JOBS and "transform_run" in JOBS
    assert all(callable(fn) for fn in JOBS.values())
    assert "_raw" not in JOBS


def test_job_output_ingest_and_transform(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    main(["job", "district_price_histogram", folder, "--output", f"{scratch}/histogram"])
    written = spark.read.parquet(f"{scratch}/histogram")
    expected = jobs.district_price_histogram(spark, folder).collect()
    assert sorted(written.collect(), key=str) == sorted(expected, key=str)
    main(["ingest", "--pages", f"{folder}/listing_pages.parquet", "--raw", f"{scratch}/raw"])
    main(["transform", "--raw", f"{scratch}/raw", "--table", "cli_test.listings",
          "--table-root", f"{scratch}/table"])
    assert spark.table("cli_test.listings").count() > 0
