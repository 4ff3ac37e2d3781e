"""Listing lifecycle: how listings reprice, vanish, come back, sell and get reposted.

Every measure first reduces sightings to one row per URL, or per URL and day,
with a partial aggregate, so a listing seen many times a day weighs one row per
day at most.  Comparisons between listings look only at the previous row in a
bounded window, never at all pairs of a group.  A listing counts as gone once
no valid sighting has shown it for more than a week before the latest crawl day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.quantiles import (
    exact_percentiles,
    percentile_column_name,
    percentile_sql,
)
from listing_lake.operators.curate import (
    CURATE_LISTINGS_SQL,
    CURATED_PROJECTION_BODY_SQL,
    TIE_BREAK,
    VALID_SIGHTINGS_SQL,
    curate_listings,
    curated_projection,
)
from listing_lake.operators.market import PRICE_BAND_VND, PRICE_TOP_BAND, rounded_price
from listing_lake.schemas import CURATED_COLUMNS


def listing_price_changes(raw: DataFrame) -> DataFrame:
    """Per URL and crawl day, the day's lowest valid price where it differs from
    the lowest price on the previous day the URL was validly seen.

    Sightings are first reduced to one row per URL and day (a partial
    aggregate), so the window over a URL's days holds at most one row per day,
    however often a pinned listing repeats within a day.
    """
    daily = (curated_projection(raw).groupBy("url", "date")
             .agg(F.min("price").alias("price")))
    by_day = Window.partitionBy("url").orderBy("date")
    moved = daily.select("url", "date", "price",
                         F.lag("date").over(by_day).alias("previous_date"),
                         F.lag("price").over(by_day).alias("previous_price"))
    return (moved.where(F.col("previous_date").isNotNull()
                        & (F.col("price") != F.col("previous_price")))
            .select("url", "date", "previous_date", "previous_price", "price",
                    (F.col("price") - F.col("previous_price")).alias("change")))


RELIST_GAP_DAYS = 7


def listing_relists(raw: DataFrame, min_gap_days: int = RELIST_GAP_DAYS) -> DataFrame:
    """Listings that vanish from the crawl for at least ``min_gap_days`` days and
    come back: the last day before the gap, the day they return, the days
    missed, and the lowest valid price on each side.

    Valid sightings are reduced to one row per URL and day first, so each URL's
    window holds at most one row per day.
    """
    daily = (curated_projection(raw).groupBy("url", "date")
             .agg(F.min("price").alias("price")))
    by_day = Window.partitionBy("url").orderBy("date")
    paired = daily.select("url", F.col("date").alias("back_on"),
                          F.col("price").alias("price_after"),
                          F.lag("date").over(by_day).alias("gone_after"),
                          F.lag("price").over(by_day).alias("price_before"))
    missed = F.datediff(F.try_to_date("back_on"), F.try_to_date("gone_after")) - 1
    return (paired.withColumn("days_missed", missed)
            .where(F.col("days_missed") >= min_gap_days)
            .select("url", "gone_after", "back_on", "days_missed", "price_before", "price_after"))


def listing_versions(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Every state a listing was published or validly seen in, and for how long.

    One sighting counts per URL and day: the smallest by the curated columns.  A
    version starts at a URL's first sighting and wherever any column but the date
    differs from the sighting before.  ``valid_from`` and ``last_seen`` are its
    first and last day, ``valid_to`` the day the next version starts, NULL for
    the latest.  A URL's window holds one row per day, however often it was seen.
    """
    state = [c for c in CURATED_COLUMNS if c not in ("url", "date")]
    daily = (history.select(*CURATED_COLUMNS).unionByName(curated_projection(raw))
             .groupBy("url", "date").agg(F.min(F.struct(*state)).alias("state")))
    in_order = Window.partitionBy("url").orderBy("date")
    starts = (daily.select("*", F.lag("state").over(in_order).alias("before"),
                           F.lag("date").over(in_order).alias("day_before"),
                           F.max("date").over(Window.partitionBy("url")).alias("last_day"))
              .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))))
    following = F.lead(F.struct("date", "day_before")).over(in_order)
    return (starts.withColumn("next", following)
            .select(*[F.col("url") if c == "url" else F.col(f"state.{c}") for c in CURATED_COLUMNS if c != "date"],
                    F.col("date").alias("valid_from"),
                    F.when(F.col("next").isNull(), F.col("last_day")).otherwise(F.col("next.day_before")).alias("last_seen"),
                    F.col("next.date").alias("valid_to")))


def district_weekly_price_trend(raw: DataFrame) -> DataFrame:
    """Per district and ISO week of a listing's first valid sighting: new
    listings and the exact median of their rounded prices."""
    first = curate_listings(raw)
    day = F.try_to_date(F.col("date"))
    weekly = first.select("district",
                          F.expr("extract(YEAROFWEEK FROM try_to_date(date))").alias("iso_year"),
                          F.weekofyear(day).alias("iso_week"),
                          rounded_price().alias("price"))
    trend = exact_percentiles(weekly, ["district", "iso_year", "iso_week"], "price", [0.5],
                              extra=[F.count(F.lit(1)).alias("new_listings")], materialize=True)
    return trend.select("district", "iso_year", "iso_week", "new_listings",
                        F.col(percentile_column_name("p", 0.5)).alias("median_price"))


EXIT_AFTER_DAYS = 7          # unseen this long before the latest crawl day: gone
EXIT_WINDOW_DAYS = 14        # days before a listing's exit in which price moves are read


def _days_seen(raw: DataFrame) -> DataFrame:
    """One row per URL and day with a valid sighting: the day's best sighting in
    curation's order, and the day's lowest price.  The raw zone is read once."""
    valid = curated_projection(raw).drop("id", "city")
    return valid.groupBy("url", "date").agg(F.min(F.struct(*TIE_BREAK)).alias("best"),
                                            F.min("price").alias("day_price"))


def lifespans(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per URL: area, district and price of the kept sighting (its earliest day's
    best one, as curation keeps it) with the raw columns named in ``carry``, and
    the first and last day it was seen.  One grouping, combined before its shuffle."""
    valid = curated_projection(raw, carry).drop("id", "city")
    per_url = valid.groupBy("url").agg(F.min(F.struct("date", *TIE_BREAK, *carry)).alias("kept"),
                                       F.max("date").alias("last_date"))
    return per_url.select("url", *[f"kept.{c}" for c in (*carry, "area", "district", "price")],
                          F.col("kept.date").alias("first_date"), "last_date")


def _iso_week(day):
    return (F.expr(f"extract(YEAROFWEEK FROM try_to_date({day}))").alias("iso_year"),
            F.weekofyear(F.try_to_date(F.col(day))).alias("iso_week"))


def district_absorption(raw: DataFrame, gone_after: int = EXIT_AFTER_DAYS) -> DataFrame:
    """Per district and ISO week: listings first seen that week, and listings last
    seen that week that have stayed unseen for more than ``gone_after`` days
    before the latest crawl day (the district is the kept sighting's)."""
    latest = raw.select(F.max("date")).scalar()
    gone = F.datediff(F.try_to_date(latest), F.try_to_date(F.col("last_date"))) > gone_after
    spans = lifespans(raw).withColumn("exit_date", F.when(gone, F.col("last_date")))
    # each listing is one row for its entry and, once gone, one for its exit
    events = (spans.select("district", F.explode(F.array(
        F.struct(F.col("first_date").alias("day"), F.lit(True).alias("entry")),
        F.struct(F.col("exit_date").alias("day"), F.lit(False).alias("entry")))).alias("e"))
        .select("district", "e.day", "e.entry").where("entry or day is not null"))
    return (events.select("district", *_iso_week("day"), "entry")
            .groupBy("district", "iso_year", "iso_week")
            .agg(F.count_if("entry").alias("new_listings"), F.count_if(~F.col("entry")).alias("exited_listings")))


def price_cut_before_exit(raw: DataFrame, gone_after: int = EXIT_AFTER_DAYS,
                          window_days: int = EXIT_WINDOW_DAYS) -> DataFrame:
    """For each listing no longer seen (unseen for more than ``gone_after`` days
    before the latest crawl day): its lowest valid price on the first and on the
    last day it was seen within its final ``window_days`` days, and the change.

    Sightings are reduced to one row per URL and day first, so the window over
    a listing holds one row per day it was seen, and the raw zone is read once.
    """
    latest = raw.select(F.max("date")).scalar()
    days = _days_seen(raw)
    per_url = Window.partitionBy("url")
    spans = days.select("url", "date", "day_price",
                        F.min(F.struct("date", "best")).over(per_url)["best"]["district"]
                        .alias("district"),
                        F.max("date").over(per_url).alias("last_date"))
    gone = F.datediff(F.try_to_date(F.lit(latest)), F.try_to_date(F.col("last_date"))) > gone_after
    in_window = F.datediff(F.try_to_date(F.col("last_date")), F.try_to_date(F.col("date"))) < window_days
    moved = spans.where(gone & in_window).groupBy("url", "district", "last_date").agg(
        F.min_by("day_price", "date").alias("price_before"),
        F.max_by("day_price", "date").alias("final_price"),
        F.count(F.lit(1)).alias("days_seen"))
    return moved.select("url", "district", F.col("last_date").alias("last_seen"), "days_seen",
                        "price_before", "final_price",
                        (F.col("final_price") - F.col("price_before")).alias("change"))


def district_time_on_market(raw: DataFrame, gone_after: int = EXIT_AFTER_DAYS) -> DataFrame:
    """Per district (the kept sighting's), over listings no longer seen (unseen for
    more than ``gone_after`` days before the latest crawl day): how many, and the
    exact quartiles and mean of their days on market, first to last valid
    sighting inclusive."""
    latest = raw.select(F.max("date")).scalar()
    spans = lifespans(raw)
    gone = F.datediff(F.try_to_date(latest), F.try_to_date(F.col("last_date"))) > gone_after
    on_market = (spans.where(gone).select(
        "district", (F.datediff(F.try_to_date(F.col("last_date")),
                                F.try_to_date(F.col("first_date"))) + 1)
        .cast("double").alias("days")))
    stats = exact_percentiles(on_market, ["district"], "days", [0.25, 0.5, 0.75],
                              extra=[F.count(F.lit(1)).alias("listings"),
                                     F.avg("days").alias("mean_days")],
                              materialize=True)
    return stats.select("district", "listings",
                        *[F.col(percentile_column_name("p", q)).alias(name)
                          for q, name in ((0.25, "p25_days"), (0.5, "median_days"),
                                          (0.75, "p75_days"))],
                        "mean_days")


TOP_TEMPLATES = 10


def agent_concentration(raw: DataFrame, top: int = TOP_TEMPLATES) -> DataFrame:
    """Per district (the kept sighting's): listings, and how many and what share of
    them use one of the district's ``top`` most frequent title templates (the
    title with every run of digits replaced by ``#``), to spot a few posters
    dominating supply.

    Templates are counted per district first, and the district totals are sums of
    those counts, so the raw zone is parsed once.  Ranking them is a window whose
    top-``top`` filter Spark applies within each task before the shuffle, so a
    district with very many templates still ships only ``top`` rows per task.
    """
    listings = lifespans(raw, ("title",)).select(
        "district", F.regexp_replace("title", "[0-9]+", "#").alias("template"))
    counted = listings.groupBy("district", "template").agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(
        Window.partitionBy("district").orderBy(F.col("n").desc(), F.col("template"))))
    top_share = ranked.where(F.col("rank") <= top).groupBy("district").agg(
        F.sum("n").alias("top_template_listings"))
    totals = counted.groupBy("district").agg(F.sum("n").alias("listings"))
    return (totals.join(top_share, totals["district"].eqNullSafe(top_share["district"]))
            .select(totals["district"], "listings", "top_template_listings",
                    (F.col("top_template_listings") / F.col("listings")).alias("share")))


REPOST_WITHIN_DAYS = 30
FINGERPRINT = ["title", "area", "district", "price"]


def repost_detection(raw: DataFrame, within_days: int = REPOST_WITHIN_DAYS) -> DataFrame:
    """Listings that look new but repeat an earlier listing: the same title, area,
    district and price in the kept sighting, first seen after the earlier one was
    last seen and at most ``within_days`` days later.

    Each URL is reduced to one row first.  The first and last days of all
    listings with one fingerprint are then put in order together, and every first
    day looks back at the latest last day before it, so no pairs are formed.
    Listings without a title are left out, since they identify nothing.
    """
    listings = lifespans(raw, ("title",)).where(F.trim("title") != "")
    # on one day, first sightings come before last ones: a repost starts after the earlier listing's last day
    events = listings.select("url", *FINGERPRINT, "first_date", F.explode(F.array(
        F.struct(F.col("first_date").alias("day"), F.lit(None).cast("string").alias("left"), F.col("url").alias("came")),
        F.struct(F.col("last_date").alias("day"), F.col("url").alias("left"), F.lit(None).cast("string").alias("came")),
    )).alias("e")).select("url", *FINGERPRINT, "first_date", "e.*")
    before = (Window.partitionBy(*FINGERPRINT).orderBy("day", F.col("left").asc_nulls_first(), "came")
              .rowsBetween(Window.unboundedPreceding, -1))
    gone = F.when(F.col("left").isNotNull(), F.struct("day", F.col("left").alias("url")))
    paired = events.withColumn("earlier", F.last(gone, ignorenulls=True).over(before)).where("came is not null")
    gap = F.datediff(F.try_to_date(F.col("first_date")), F.try_to_date(F.col("earlier.day")))
    return (paired.withColumn("reposted_from", F.col("earlier.url")).withColumn("gap_days", gap)
            .where((F.col("gap_days") > 0) & (F.col("gap_days") <= within_days))
            .select("url", "reposted_from", "gap_days", "first_date", *FINGERPRINT))


def district_price_index(raw: DataFrame) -> DataFrame:
    """Per district and month with a sighting: an index of asking prices, 100 in the
    district's first month, that only listings seen in two months running move.

    A listing's price in a month is its lowest on its last day there.  The index
    grows by the geometric mean of the price ratios of the listings that changed
    their price since the month before (``changed_listings``).  Sightings are
    reduced to one row per listing and month before any window.
    """
    per_day = (curated_projection(raw).select("district", "url", "date", F.round("price").alias("price"))
               .where("price > 0").groupBy("district", "url", "date").agg(F.min("price").alias("price")))
    monthly = (per_day.groupBy("district", "url", F.substring("date", 1, 7).alias("month"))
               .agg(F.max(F.struct("date", "price")).getField("price").alias("price")))
    by_month = Window.partitionBy("district", "url").orderBy("month")
    month_before = F.date_format(F.add_months(F.try_to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    before = F.when(F.lag("month").over(by_month) == month_before, F.lag("price").over(by_month))
    ratios = monthly.withColumn("before", before).withColumn(
        "growth", F.when(F.col("before") != F.col("price"), F.log(F.col("price") / F.col("before"))))
    moves = ratios.groupBy("district", "month").agg(
        F.count("growth").alias("changed_listings"), F.coalesce(F.avg("growth"), F.lit(0.0)).alias("growth"))
    so_far = F.sum("growth").over(Window.partitionBy("district").orderBy("month"))
    return moves.select("district", "month", "changed_listings", (100 * F.exp(so_far)).alias("price_index"))


SOLD_WITHIN_DAYS = 30


def price_band_turnover(raw: DataFrame, within_days: int = SOLD_WITHIN_DAYS,
                        gone_after: int = EXIT_AFTER_DAYS) -> DataFrame:
    """Per district, price band (as ``district_price_histogram`` bands the kept
    price) and month of first valid sighting: new listings, how many were gone
    within ``within_days`` days of first being seen, and that share.

    Only listings first seen at least ``within_days + gone_after`` days before
    the latest crawl day count, so every outcome is observable.
    """
    latest = raw.select(F.max("date")).scalar()
    spans = lifespans(raw)
    first, last = F.try_to_date(F.col("first_date")), F.try_to_date(F.col("last_date"))
    observable = F.datediff(F.try_to_date(latest), first) >= within_days + gone_after
    gone = F.datediff(F.try_to_date(latest), last) > gone_after
    sold = gone & (F.datediff(last, first) < within_days)
    band = F.least(F.floor(rounded_price() / F.lit(float(PRICE_BAND_VND))),
                   F.lit(PRICE_TOP_BAND)).cast("int")
    counted = (spans.where(observable)
               .groupBy("district", band.alias("band"),
                        F.substring("first_date", 1, 7).alias("month"))
               .agg(F.count(F.lit(1)).alias("new_listings"),
                    F.count(F.when(sold, 1)).alias("sold_within_month")))
    return counted.withColumn("share", F.col("sold_within_month") / F.col("new_listings"))


# DuckDB statements of the same results, used by the tests.
LISTING_PRICE_CHANGES_SQL = f"""
SELECT url, date, previous_date, previous_price, price, price - previous_price AS change FROM (
  SELECT url, date, price,
    lag(date) OVER (PARTITION BY url ORDER BY date) AS previous_date,
    lag(price) OVER (PARTITION BY url ORDER BY date) AS previous_price
  FROM (SELECT url, date, min(price) AS price FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY url, date)
) WHERE previous_date IS NOT NULL AND price <> previous_price"""

LISTING_RELISTS_SQL = f"""
SELECT url, gone_after, back_on, days_missed, price_before, price_after FROM (
  SELECT url, date AS back_on, price AS price_after,
    lag(date) OVER (PARTITION BY url ORDER BY date) AS gone_after,
    lag(price) OVER (PARTITION BY url ORDER BY date) AS price_before,
    (date::DATE - (lag(date) OVER (PARTITION BY url ORDER BY date))::DATE - 1)::INTEGER AS days_missed
  FROM (SELECT url, date, min(price) AS price FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY url, date)
) WHERE days_missed >= {RELIST_GAP_DAYS}"""

_STATE = [c for c in CURATED_COLUMNS if c not in ("url", "date")]

LISTING_VERSIONS_SQL = f"""
WITH sightings AS (
  SELECT {', '.join(CURATED_COLUMNS)} FROM listing_history
  UNION ALL SELECT {', '.join(CURATED_COLUMNS)} FROM ({CURATED_PROJECTION_BODY_SQL})
), daily AS (
  SELECT *, row({', '.join(_STATE)}) AS state FROM sightings
  QUALIFY row_number() OVER (PARTITION BY url, date ORDER BY {', '.join(f"{c} NULLS FIRST" for c in _STATE)}) = 1
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY url ORDER BY date) AS version FROM (
    SELECT *, CASE WHEN state IS NOT DISTINCT FROM lag(state) OVER (PARTITION BY url ORDER BY date)
      THEN 0 ELSE 1 END AS changed FROM daily)
), versions AS (
  SELECT url, version, {', '.join(f"(array_agg({c} ORDER BY date))[1] AS {c}" for c in _STATE)},
    min(date) AS valid_from, max(date) AS last_seen FROM numbered GROUP BY url, version
)
SELECT {', '.join(c for c in CURATED_COLUMNS if c != "date")}, valid_from, last_seen,
  lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to FROM versions"""

DISTRICT_WEEKLY_PRICE_TREND_SQL = f"""
SELECT district, isoyear(date::DATE)::INTEGER AS iso_year, week(date::DATE)::INTEGER AS iso_week,
  count(*)::BIGINT AS new_listings, {percentile_sql("round(price)", 0.5)} AS median_price
FROM ({CURATE_LISTINGS_SQL}) GROUP BY ALL"""

_LIFESPANS_SQL = f"""
SELECT k.url, k.district, k.price, k.date AS first_date, l.last_date
FROM ({CURATE_LISTINGS_SQL}) k
JOIN (SELECT url, max(date) AS last_date FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY url) l
USING (url)"""

_LATEST_SQL = "(SELECT max(date) FROM raw_listings)::DATE"

DISTRICT_ABSORPTION_SQL = f"""
WITH spans AS ({_LIFESPANS_SQL}),
entries AS (
  SELECT district, isoyear(first_date::DATE)::INTEGER AS iso_year,
         week(first_date::DATE)::INTEGER AS iso_week, count(*)::BIGINT AS new_listings
  FROM spans GROUP BY ALL),
exits AS (
  SELECT district, isoyear(last_date::DATE)::INTEGER AS iso_year,
         week(last_date::DATE)::INTEGER AS iso_week, count(*)::BIGINT AS exited_listings
  FROM spans WHERE {_LATEST_SQL} - last_date::DATE > {EXIT_AFTER_DAYS} GROUP BY ALL)
SELECT coalesce(e.district, x.district) AS district, coalesce(e.iso_year, x.iso_year) AS iso_year,
  coalesce(e.iso_week, x.iso_week) AS iso_week, coalesce(new_listings, 0)::BIGINT AS new_listings,
  coalesce(exited_listings, 0)::BIGINT AS exited_listings
FROM entries e FULL OUTER JOIN exits x
  ON e.district IS NOT DISTINCT FROM x.district AND e.iso_year = x.iso_year
  AND e.iso_week = x.iso_week"""

PRICE_CUT_BEFORE_EXIT_SQL = f"""
WITH spans AS (
  SELECT * FROM ({_LIFESPANS_SQL}) WHERE {_LATEST_SQL} - last_date::DATE > {EXIT_AFTER_DAYS}),
daily AS (SELECT url, date, min(price) AS day_price FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY url, date)
SELECT url, district, last_date AS last_seen, count(*)::BIGINT AS days_seen,
  arg_min(day_price, date) AS price_before, arg_max(day_price, date) AS final_price,
  arg_max(day_price, date) - arg_min(day_price, date) AS change
FROM daily JOIN spans USING (url)
WHERE last_date::DATE - date::DATE < {EXIT_WINDOW_DAYS}
GROUP BY url, district, last_date"""

DISTRICT_TIME_ON_MARKET_SQL = f"""
WITH days AS (
  SELECT district, (last_date::DATE - first_date::DATE + 1)::DOUBLE AS days
  FROM ({_LIFESPANS_SQL}) WHERE {_LATEST_SQL} - last_date::DATE > {EXIT_AFTER_DAYS})
SELECT district, count(*)::BIGINT AS listings, {percentile_sql("days", 0.25)} AS p25_days,
  {percentile_sql("days", 0.5)} AS median_days, {percentile_sql("days", 0.75)} AS p75_days,
  avg(days) AS mean_days
FROM days GROUP BY district"""

REPOST_DETECTION_SQL = f"""
WITH per_url AS (
  SELECT url, title, area, district, price, date AS first_date, last_date FROM (
    SELECT *, max(date) OVER (PARTITION BY url) AS last_date,
      row_number() OVER (PARTITION BY url ORDER BY date NULLS FIRST,
        {', '.join(c + ' NULLS FIRST' for c in TIE_BREAK)}, title NULLS FIRST) AS rn
    FROM ({VALID_SIGHTINGS_SQL})) WHERE rn = 1
), named AS (SELECT * FROM per_url WHERE trim(title, ' ') <> '')
SELECT url, (reposted).url AS reposted_from,
  (first_date::DATE - (reposted).last_date::DATE)::INTEGER AS gap_days, first_date, title, area, district, price
FROM (
  SELECT n.url, n.first_date, n.title, n.area, n.district, n.price,
    max({{'last_date': o.last_date, 'url': o.url}}) AS reposted
  FROM named n JOIN named o ON n.title = o.title AND n.area = o.area AND n.price = o.price
    AND n.district IS NOT DISTINCT FROM o.district AND o.last_date < n.first_date
  GROUP BY ALL)
WHERE first_date::DATE - (reposted).last_date::DATE <= {REPOST_WITHIN_DAYS}"""

_KEPT_WITH_TITLE_SQL = f"""
SELECT url, title, area, district, price, date AS first_date, last_date FROM (
  SELECT *, max(date) OVER (PARTITION BY url) AS last_date,
    row_number() OVER (PARTITION BY url ORDER BY date NULLS FIRST,
      {', '.join(c + ' NULLS FIRST' for c in TIE_BREAK)}, title NULLS FIRST) AS rn
  FROM ({VALID_SIGHTINGS_SQL})) WHERE rn = 1"""

AGENT_CONCENTRATION_SQL = f"""
WITH listings AS (
  SELECT district, regexp_replace(title, '[0-9]+', '#', 'g') AS template
  FROM ({_KEPT_WITH_TITLE_SQL})),
counted AS (SELECT district, template, count(*) AS n FROM listings GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY n DESC, template) AS rnk
           FROM counted),
top AS (SELECT district, sum(n)::BIGINT AS top_template_listings FROM ranked
        WHERE rnk <= {TOP_TEMPLATES} GROUP BY district),
totals AS (SELECT district, count(*)::BIGINT AS listings FROM listings GROUP BY district)
SELECT t.district, t.listings, p.top_template_listings,
  p.top_template_listings / t.listings AS share
FROM totals t JOIN top p ON t.district IS NOT DISTINCT FROM p.district"""

PRICE_BAND_TURNOVER_SQL = f"""
WITH spans AS ({_LIFESPANS_SQL})
SELECT district,
  least(floor(round(price) / {PRICE_BAND_VND}.0), {PRICE_TOP_BAND})::INTEGER AS band,
  substr(first_date, 1, 7) AS month, count(*)::BIGINT AS new_listings,
  count(*) FILTER (WHERE {_LATEST_SQL} - last_date::DATE > {EXIT_AFTER_DAYS}
                   AND last_date::DATE - first_date::DATE < {SOLD_WITHIN_DAYS})::BIGINT
    AS sold_within_month,
  count(*) FILTER (WHERE {_LATEST_SQL} - last_date::DATE > {EXIT_AFTER_DAYS}
                   AND last_date::DATE - first_date::DATE < {SOLD_WITHIN_DAYS}) / count(*) AS share
FROM spans
WHERE {_LATEST_SQL} - first_date::DATE >= {SOLD_WITHIN_DAYS + EXIT_AFTER_DAYS}
GROUP BY ALL"""
