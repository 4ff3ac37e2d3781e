"""Market analytics over the published listings.

Every measure first rounds the price to whole VND (halves away from zero) and
keeps a NULL district as a group of its own.  Sums are exact decimals, and
percentiles are exact (see ``functions.quantiles``) unless a name says
``approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.quantiles import (
    exact_percentiles,
    percentile_column_name,
    percentile_sql,
)

PRICE_BAND_VND = 5_000_000_000   # width of a price band
PRICE_TOP_BAND = 10              # bands from this one up are merged (50 billion and more)
AREA_BAND_M2 = 25                # width of an area band
APPROX_FRACTIONS = [0.1, 0.25, 0.5, 0.75, 0.9]
INVENTORY_ATTRIBUTES = ["floors", "rooms", "direction", "road_width"]


def rounded_price(price: Column | None = None) -> Column:
    """Price rounded to whole VND, halves away from zero."""
    return F.round(F.col("price") if price is None else price, 0)


def _mean_of_rounded(price: Column) -> Column:
    """Mean of rounded prices from an exact decimal sum."""
    exact = F.sum(price.try_cast("decimal(38,0)"))
    return exact.cast("double") / F.count(price)


def district_price_summary(listings: DataFrame) -> DataFrame:
    """Per district: listings, min, exact quartiles, max and mean of the price."""
    priced = listings.select("district", rounded_price().alias("price"))
    extra = [F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"),
             F.max("price").alias("max_price"),
             _mean_of_rounded(F.col("price")).alias("mean_price")]
    summary = exact_percentiles(priced, ["district"], "price", [0.25, 0.5, 0.75], extra=extra)
    q = {f: percentile_column_name("p", f) for f in (0.25, 0.5, 0.75)}
    return summary.select("district", "listings", "min_price", F.col(q[0.25]).alias("p25"),
                          F.col(q[0.5]).alias("p50"), F.col(q[0.75]).alias("p75"),
                          "max_price", "mean_price")


def district_price_histogram(listings: DataFrame, band_vnd: int = PRICE_BAND_VND,
                             top_band: int = PRICE_TOP_BAND) -> DataFrame:
    """Listings per district and price band; the top band is open-ended."""
    band = F.least(F.floor(rounded_price() / F.lit(float(band_vnd))),
                   F.lit(top_band)).cast("int")
    counted = (listings.select("district", band.alias("band"))
               .groupBy("district", "band").agg(F.count(F.lit(1)).alias("listings")))
    low = F.col("band").cast("long") * F.lit(band_vnd)
    return counted.select(
        "district", "band", low.alias("band_low"),
        F.when(F.col("band") < top_band, low + F.lit(band_vnd)).alias("band_high"),
        "listings")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def area_price_fit(listings: DataFrame) -> DataFrame:
    """Correlation and least-squares line of price (billions VND) on area (m²),
    per district and overall (``is_total``); NULL where undefined."""
    xy = listings.select("district", F.col("area").alias("x"),
                         (rounded_price() / F.lit(1e9)).alias("y"))
    fit = xy.rollup("district").agg(
        F.grouping("district").alias("__total"),
        F.count(F.lit(1)).alias("listings"),
        F.try_divide(F.covar_samp("x", "y"),
                     F.stddev_samp("x") * F.stddev_samp("y")).alias("corr"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.select("district", (F.col("__total") == 1).alias("is_total"), "listings",
                      _finite(F.col("corr")).alias("corr"), _finite(F.col("slope")).alias("slope"),
                      _finite(F.col("intercept")).alias("intercept"))


def area_price_bands(listings: DataFrame, band_m2: int = AREA_BAND_M2) -> DataFrame:
    """Per area band: listings, median price and median price per m² (area > 0)."""
    banded = listings.select(
        F.floor(F.col("area") / F.lit(float(band_m2))).try_cast("int").alias("band"),
        rounded_price().alias("price"),
        F.when(F.col("area") > 0, rounded_price() / F.col("area")).alias("unit"))
    price_median = exact_percentiles(banded, ["band"], "price", [0.5], prefix="price_",
                                     extra=[F.count(F.lit(1)).alias("listings")])
    unit_median = exact_percentiles(banded, ["band"], "unit", [0.5], prefix="unit_")
    return (price_median.join(unit_median, price_median["band"].eqNullSafe(unit_median["band"]))
            .select(price_median["band"],
                    (price_median["band"] * F.lit(float(band_m2))).alias("band_low_m2"),
                    "listings",
                    F.col(percentile_column_name("price_", 0.5)).alias("median_price"),
                    F.col(percentile_column_name("unit_", 0.5)).alias("median_price_per_m2")))


def road_premium(listings: DataFrame) -> DataFrame:
    """Per district, over listings with an area: how many stand on a named road and
    how many don't, the median price per m² of each, and how much dearer the
    former are (0.2: 20 %).  A road that repeats the city's name is a misread
    address, not a road."""
    on_road = F.coalesce((F.trim("road") != "") & (F.col("road") != F.col("city")), F.lit(False))
    unit = rounded_price() / F.col("area")
    units = listings.where(F.col("area") > 0).select(
        "district", F.when(on_road, unit).alias("road"), F.when(~on_road, unit).alias("other"))
    road = exact_percentiles(units, ["district"], "road", [0.5], prefix="road_", extra=[
        F.count("road").alias("road_listings"), F.count("other").alias("other_listings")])
    other = exact_percentiles(units, ["district"], "other", [0.5], prefix="other_")
    medians = (F.col(percentile_column_name("road_", 0.5)), F.col(percentile_column_name("other_", 0.5)))
    return (road.join(other, road["district"].eqNullSafe(other["district"]))
            .select(road["district"], "road_listings", "other_listings", medians[0].alias("road_median_unit"),
                    medians[1].alias("other_median_unit"), (F.try_divide(*medians) - 1).alias("premium")))


def inventory_mix(listings: DataFrame, attributes=INVENTORY_ATTRIBUTES) -> DataFrame:
    """Count and share of each value of each attribute; NULL and -1 stay apart."""
    pairs = ", ".join(f"'{a}', CAST(`{a}` AS STRING)" for a in attributes)
    long = listings.select(F.expr(f"stack({len(attributes)}, {pairs}) AS (attribute, value)"))
    counted = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("attribute"))
    return counted.select("attribute", "value", "listings",
                          (F.col("listings") / total).alias("share"))


def district_unit_price(listings: DataFrame) -> DataFrame:
    """Per district, over listings with area > 0: median and mean VND per m²."""
    units = (listings.where(F.col("area") > 0)
             .select("district", (rounded_price() / F.col("area")).alias("unit")))
    stats = exact_percentiles(units, ["district"], "unit", [0.5],
                              extra=[F.count(F.lit(1)).alias("listings"),
                                     F.avg("unit").alias("mean_unit")])
    return stats.select("district", "listings",
                        F.col(percentile_column_name("p", 0.5)).alias("median_unit"), "mean_unit")


def district_price_quantiles_approx(listings: DataFrame, fractions=APPROX_FRACTIONS,
                                    accuracy: int = 10_000) -> DataFrame:
    """Per district: exact count and approximate price percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group) and returns actual values, non-decreasing in q.
    """
    priced = listings.select("district", rounded_price().alias("price"))
    agg = priced.groupBy("district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", list(fractions), accuracy).alias("__q"))
    names = [f"p{int(round(q * 100))}" for q in fractions]
    return agg.select("district", "listings",
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


# DuckDB statements of the same results, used by the tests.
_ROUNDED = "round(price)"

DISTRICT_PRICE_SUMMARY_SQL = f"""
SELECT district, count(*)::BIGINT AS listings, min({_ROUNDED}) AS min_price,
  {percentile_sql(_ROUNDED, 0.25)} AS p25, {percentile_sql(_ROUNDED, 0.5)} AS p50,
  {percentile_sql(_ROUNDED, 0.75)} AS p75, max({_ROUNDED}) AS max_price,
  sum({_ROUNDED}::DECIMAL(38,0))::DOUBLE / count(*) AS mean_price
FROM listing_history GROUP BY district"""

DISTRICT_PRICE_HISTOGRAM_SQL = f"""
SELECT district, band::INTEGER AS band, band * {PRICE_BAND_VND} AS band_low,
  CASE WHEN band < {PRICE_TOP_BAND} THEN band * {PRICE_BAND_VND} + {PRICE_BAND_VND} END AS band_high,
  count(*)::BIGINT AS listings
FROM (SELECT district, least(floor({_ROUNDED} / {PRICE_BAND_VND}.0), {PRICE_TOP_BAND})::INTEGER::BIGINT AS band
      FROM listing_history)
GROUP BY district, band"""

AREA_PRICE_BANDS_SQL = f"""
SELECT band, (band * {AREA_BAND_M2})::DOUBLE AS band_low_m2, count(*)::BIGINT AS listings,
  {percentile_sql(_ROUNDED, 0.5)} AS median_price,
  {percentile_sql(f"CASE WHEN area > 0 THEN {_ROUNDED} / area END", 0.5)} AS median_price_per_m2
FROM (SELECT *, TRY_CAST(floor(area / {AREA_BAND_M2}.0) AS INTEGER) AS band FROM listing_history)
GROUP BY band"""

INVENTORY_MIX_SQL = """
SELECT attribute, value, count(*)::BIGINT AS listings,
  count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM (
  SELECT 'floors' AS attribute, CAST(floors AS VARCHAR) AS value FROM listing_history
  UNION ALL SELECT 'rooms', CAST(rooms AS VARCHAR) FROM listing_history
  UNION ALL SELECT 'direction', direction FROM listing_history
  UNION ALL SELECT 'road_width', CAST(road_width AS VARCHAR) FROM listing_history
) GROUP BY attribute, value"""

DISTRICT_UNIT_PRICE_SQL = f"""
SELECT district, count(*)::BIGINT AS listings, {percentile_sql("unit", 0.5)} AS median_unit,
  avg(unit) AS mean_unit
FROM (SELECT district, {_ROUNDED} / area AS unit FROM listing_history WHERE area > 0)
GROUP BY district"""

ROAD_PREMIUM_SQL = f"""
WITH units AS (
  SELECT district, round(price) / area AS unit,
    coalesce(trim(road, ' ') <> '' AND road <> city, false) AS on_road
  FROM listing_history WHERE area > 0
), medians AS (
  SELECT district, count(*) FILTER (WHERE on_road) AS road_listings,
    count(*) FILTER (WHERE NOT on_road) AS other_listings,
    {percentile_sql("CASE WHEN on_road THEN unit END", 0.5)} AS road_median_unit,
    {percentile_sql("CASE WHEN NOT on_road THEN unit END", 0.5)} AS other_median_unit
  FROM units GROUP BY district)
SELECT *, road_median_unit / nullif(other_median_unit, 0) - 1 AS premium FROM medians"""
