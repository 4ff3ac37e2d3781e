"""Insert-only merge of newly curated listings into the published history.

History always wins: a listing seen again with another price keeps its
published row, and a listing no longer seen stays.  The merge key is the URL,
compared verbatim.  The 32-bit id can be used as the key too, reproducing a
merge that loses a new listing whenever its id collides with a published one;
``hash_collisions`` lists the URLs such a merge would conflate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from listing_lake.functions.ids import listing_id, listing_ids_sql
from listing_lake.operators.curate import (
    CURATE_LISTINGS_SQL,
    CURATED_PROJECTION_BODY_SQL,
    curate_listings,
    curated_projection,
)
from listing_lake.schemas import CURATED_COLUMNS


def new_listings(incoming: DataFrame, history: DataFrame, key: str = "url") -> DataFrame:
    """Incoming rows whose ``key`` the history does not hold (a left anti join).

    No join hint: history grows without bound, so the planner (and adaptive
    execution, from runtime sizes) decides whether it is small enough to broadcast.
    """
    return incoming.join(history.select(key), key, "left_anti").select(*CURATED_COLUMNS)


def distinct_ids(history: DataFrame, key: str = "id") -> DataFrame:
    """The set of keys the history already holds."""
    return history.select(key).distinct()


def history_union(history: DataFrame, new: DataFrame) -> DataFrame:
    """History rows followed by new rows, aligned by column name in curated order."""
    return history.select(*CURATED_COLUMNS).unionByName(new.select(*CURATED_COLUMNS))


def incremental_merge(history: DataFrame, incoming: DataFrame, key: str = "url") -> DataFrame:
    """History rows unchanged, plus incoming rows new by ``key``; columns by name."""
    history = history.select(*CURATED_COLUMNS)
    return history_union(history, new_listings(incoming, history, key))


def merge_and_count(history: DataFrame, incoming: DataFrame,
                    key: str = "url") -> tuple[DataFrame, Observation]:
    """The insert-only merge, and an observation that holds ``new_rows`` once the
    merged rows have been computed (written or collected), with no extra pass."""
    counted = Observation()
    new = new_listings(incoming, history.select(*CURATED_COLUMNS), key)
    new = new.observe(counted, F.count(F.lit(1)).alias("new_rows"))
    return history_union(history, new), counted


def valid_urls(raw: DataFrame) -> DataFrame:
    """Distinct URLs with at least one valid sighting: the keys curation keeps."""
    return curated_projection(raw).select("url").distinct()


def hash_collisions(history: DataFrame, incoming_urls: DataFrame) -> DataFrame:
    """URLs whose id is shared by another URL across history and incoming listings."""
    hist = history.select("url", F.col("id").alias("__hist_id"),
                          F.lit(True).alias("__in_history"), F.lit(None).cast("int").alias("__new_id"),
                          F.lit(False).alias("__incoming"))
    new = incoming_urls.select("url", F.lit(None).cast("int").alias("__hist_id"),
                               F.lit(False).alias("__in_history"),
                               listing_id(F.col("url")).alias("__new_id"),
                               F.lit(True).alias("__incoming"))
    per_url = (hist.unionByName(new).groupBy("url").agg(
        F.coalesce(F.max("__hist_id"), F.max("__new_id")).alias("id"),
        F.max("__in_history").alias("in_history"),
        F.max("__incoming").alias("incoming")))
    sharing = per_url.withColumn("urls_sharing", F.count(F.lit(1)).over(Window.partitionBy("id")))
    return (sharing.where(F.col("urls_sharing") > 1)
            .select("id", "url", "in_history", "incoming", "urls_sharing"))


def merge_counts(raw: DataFrame, history: DataFrame) -> DataFrame:
    """One row: raw rows, curated rows, new rows and rows after the merge.

    Curated rows are exactly the distinct valid URLs, so no full deduplication
    is needed to count them.
    """
    urls = valid_urls(raw)
    hist_urls = history.select("url")
    flagged = urls.join(hist_urls.withColumn("__known", F.lit(True)), "url", "left")
    curated = flagged.agg(F.count(F.lit(1)).alias("curated_rows"),
                          F.count(F.when(F.col("__known").isNull(), 1)).alias("new_rows"))
    raw_rows = raw.select(F.count(F.lit(1))).scalar()
    history_rows = history.select(F.count(F.lit(1))).scalar()
    return curated.select(
        raw_rows.alias("raw_rows"), "curated_rows", "new_rows",
        (history_rows + F.col("new_rows")).alias("merged_rows"))


def top_by_price(merged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dearest listings with their rank; ties by URL ascending."""
    order = [F.col("price").desc(), F.col("url").asc()]
    top = merged.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *CURATED_COLUMNS)


def daily_new_listings(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Per crawl day, URLs first validly seen that day and not yet published."""
    first = curated_projection(raw).groupBy("url").agg(F.min("date").alias("date"))
    fresh = first.join(history.select("url"), "url", "left_anti")
    return fresh.groupBy("date").agg(F.count(F.lit(1)).alias("new_listings"))


def district_new_supply(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Per district and crawl day, listings first validly seen that day and not yet
    published, with the district and price of the sighting curation keeps."""
    fresh = new_listings(curate_listings(raw), history)
    return fresh.groupBy("district", "date").agg(
        F.count(F.lit(1)).alias("new_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


STALE_AFTER_DAYS = 14


def stale_published_listings(raw: DataFrame, history: DataFrame,
                             days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Published listings whose URL no raw row has shown for more than ``days``
    days before the latest crawl day.

    The insert-only merge keeps a listing for ever, so this flags stock that is
    probably sold or withdrawn.  A URL never seen in the raw zone counts from its
    published date.
    """
    latest = raw.select(F.max("date")).scalar()
    seen = raw.where(F.col("url").isNotNull()).groupBy("url").agg(F.max("date").alias("__seen"))
    joined = history.join(seen, "url", "left")
    last_seen = F.greatest(F.col("date"), F.coalesce(F.col("__seen"), F.col("date")))
    idle = F.datediff(F.try_to_date(latest), F.try_to_date(last_seen))
    return (joined.select("url", "district", "price", last_seen.alias("last_seen"),
                          idle.alias("days_unseen"))
            .where(F.col("days_unseen") > days))


# DuckDB statements of the same results, used by the tests.
DISTINCT_IDS_SQL = "SELECT DISTINCT id FROM listing_history"

NEW_LISTINGS_SQL = f"""
SELECT * FROM ({CURATE_LISTINGS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM listing_history h WHERE h.url = c.url)"""

NEW_LISTINGS_BY_ID_SQL = f"""
SELECT * FROM ({CURATE_LISTINGS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM listing_history h WHERE h.id = c.id)"""

INCREMENTAL_MERGE_SQL = f"""
SELECT {', '.join(CURATED_COLUMNS)} FROM listing_history
UNION ALL
SELECT {', '.join(CURATED_COLUMNS)} FROM ({NEW_LISTINGS_SQL})"""

# Listings that change when the crawl day 2025-06-01 is withdrawn.
_WITHOUT_DAY_SQL = INCREMENTAL_MERGE_SQL.replace("raw_listings", "(SELECT * FROM raw_listings WHERE date <> '2025-06-01')")
RETRACTED_DAY_SQL = f"""
SELECT b.url, CASE WHEN a.url IS NULL THEN 'removed' ELSE 'replaced' END AS action,
  b.price AS old_price, a.price AS new_price, a.date AS new_date
FROM ({INCREMENTAL_MERGE_SQL}) b LEFT JOIN ({_WITHOUT_DAY_SQL}) a USING (url)
WHERE b.url NOT IN (SELECT url FROM listing_history WHERE url IS NOT NULL) AND a.date IS DISTINCT FROM b.date"""

_VALID_URLS_SQL = f"SELECT DISTINCT url FROM ({CURATED_PROJECTION_BODY_SQL})"

RUN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM raw_listings)::BIGINT AS raw_rows,
  (SELECT count(*) FROM ({_VALID_URLS_SQL}))::BIGINT AS curated_rows,
  (SELECT count(*) FROM ({_VALID_URLS_SQL}) v
     WHERE v.url NOT IN (SELECT url FROM listing_history))::BIGINT AS new_rows,
  ((SELECT count(*) FROM listing_history) + (SELECT count(*) FROM ({_VALID_URLS_SQL}) v
     WHERE v.url NOT IN (SELECT url FROM listing_history)))::BIGINT AS merged_rows"""

TOP_BY_PRICE_SQL = f"""
SELECT (row_number() OVER (ORDER BY price DESC, url ASC))::INTEGER AS rank, *
FROM ({INCREMENTAL_MERGE_SQL}) ORDER BY price DESC, url ASC LIMIT 10"""

HASH_COLLISIONS_SQL = f"""
WITH per_url AS (
  SELECT url, coalesce(max(hist_id), max(new_id)) AS id,
         bool_or(in_history) AS in_history, bool_or(incoming) AS incoming
  FROM (
    SELECT url, id AS hist_id, NULL::INTEGER AS new_id, true AS in_history, false AS incoming
    FROM listing_history
    UNION ALL
    SELECT url, NULL::INTEGER, id, false, true FROM ({listing_ids_sql(_VALID_URLS_SQL)})
  ) GROUP BY url
)
SELECT id, url, in_history, incoming, urls_sharing FROM (
  SELECT *, count(*) OVER (PARTITION BY id)::BIGINT AS urls_sharing FROM per_url
) WHERE urls_sharing > 1"""

DAILY_NEW_LISTINGS_SQL = f"""
SELECT date, count(*)::BIGINT AS new_listings FROM (
  SELECT url, min(date) AS date FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY url
) f WHERE NOT EXISTS (SELECT 1 FROM listing_history h WHERE h.url = f.url)
GROUP BY date"""

DISTRICT_NEW_SUPPLY_SQL = f"""
SELECT district, date, count(*)::BIGINT AS new_listings, min(price) AS min_price,
  max(price) AS max_price
FROM ({NEW_LISTINGS_SQL}) GROUP BY district, date"""

STALE_PUBLISHED_LISTINGS_SQL = f"""
SELECT url, district, price, last_seen,
  ((SELECT max(date) FROM raw_listings)::DATE - last_seen::DATE)::INTEGER AS days_unseen
FROM (
  SELECT h.url, h.district, h.price, greatest(h.date, coalesce(s.seen, h.date)) AS last_seen
  FROM listing_history h
  LEFT JOIN (SELECT url, max(date) AS seen FROM raw_listings WHERE url IS NOT NULL GROUP BY url) s
  USING (url)
) WHERE (SELECT max(date) FROM raw_listings)::DATE - last_seen::DATE > {STALE_AFTER_DAYS}"""
