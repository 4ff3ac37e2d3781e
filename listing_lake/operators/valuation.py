"""What a new listing should cost, judged by published ones."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.quantiles import exact_percentiles, percentile_column_name, percentile_sql
from listing_lake.operators.market import rounded_price
from listing_lake.operators.merge import INCREMENTAL_MERGE_SQL, NEW_LISTINGS_SQL
from listing_lake.session import shared_dir

COMPARABLES = 5
# Listings' worth of the overall price level that a district's own level is mixed with.
DISTRICT_PRIOR = 20.0
# Square metres below which an area is more likely misread (1.042 for 1,042) than real, and above which it counts as this much.
LEAST_AREA, MOST_AREA = 5.0, 2000.0
# Estimate in VND while nothing has been published to learn from.
UNINFORMED_PRICE = 5e9

# Times the district's median price per m² beyond which, or fraction below which, a price is hardly real.
IMPLAUSIBLE_RATIO = 10.0


def implausible_prices(listings: DataFrame, ratio: float = IMPLAUSIBLE_RATIO) -> DataFrame:
    """Listings whose price per m² is over ``ratio`` times their district's median, or
    under one ``ratio``-th of it: mostly misread price or area texts.

    Prices are rounded to whole VND.  Listings without an area or price above 0
    take no part, repeated rows count once, and no district is a district too.
    """
    shared_dir(listings.sparkSession)
    # read for the medians and again for the listings
    priced = (listings.select("url", "district", "area", rounded_price().alias("price")).where("area > 0 and price > 0")
              .distinct().withColumn("unit_price", F.col("price") / F.col("area")).checkpoint())
    medians = exact_percentiles(priced.select("district", "unit_price"), ["district"], "unit_price", [0.5]).select(
        F.col("district").alias("__district"), F.col(percentile_column_name("p", 0.5)).alias("district_median"))
    return (priced.join(medians, F.col("district").eqNullSafe(F.col("__district"))).drop("__district")
            .withColumn("ratio", F.col("unit_price") / F.col("district_median"))
            .where((F.col("ratio") > ratio) | (F.col("ratio") < 1 / ratio)))


def listing_comparables(new: DataFrame, published: DataFrame, count: int = COMPARABLES) -> DataFrame:
    """For each new listing, the ``count`` published ones of its district whose area is closest.

    Ties go to the later date, then to the smaller URL.  Listings without a
    district or with no area above 0 take no part on either side.

    No listing is compared with a whole district.  Published listings of equal
    district and area form a step, of which the first ``count`` are enough.
    Steps are numbered by area within their district, over range partitions, so
    that one large district spreads over many tasks.  A new listing then looks
    up the ``count`` steps on each side of its own area by number.
    """
    shared_dir(new.sparkSession)
    usable = (F.col("area") > 0) & F.col("district").isNotNull()
    new = new.where(usable).select("url", "district", "area")
    preferred = Window.partitionBy("district", "area").orderBy(F.desc("date"), "url")
    listing = F.struct("area", "date", "url", "price")
    steps = (published.where(usable).select("district", "area", "date", "url", "price")
             .withColumn("place", F.row_number().over(preferred)).where(F.col("place") <= count)
             .groupBy("district", "area").agg(F.collect_list(listing).alias("listings")))
    asked = new.select("district", "area").distinct()

    # how many steps of the district lie at or below each area
    points = (steps.withColumn("asked", F.lit(False))
              .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
              .repartitionByRange("district", "area").withColumn("part", F.spark_partition_id()))
    step = F.when(F.col("asked"), 0).otherwise(1)
    upwards = Window.partitionBy("part", "district").orderBy("area").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    # range bounds are sampled anew by each run, so the numbers are kept
    points = points.withColumn("number", F.sum(step).over(upwards)).checkpoint()
    earlier = Window.partitionBy("district").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (points.groupBy("part", "district").agg(F.sum(step).alias("steps"))
               .select("part", "district", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("offset")))
    numbered = (points.join(offsets, ["part", "district"])
                .withColumn("number", F.col("number") + F.col("offset")))

    near = (numbered.where("asked").select("district", F.col("area").alias("own_area"), F.explode(
                F.sequence(F.col("number") - (count - 1), F.col("number") + count)).alias("number"))
            .join(numbered.where("not asked").select("district", "number", "listings"), ["district", "number"])
            .select("district", "own_area", F.inline("listings")))
    closest = Window.partitionBy("district", "own_area").orderBy(
        F.abs(F.col("area") - F.col("own_area")), F.desc("date"), "url")
    found = (near.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= count)
             .groupBy("district", "own_area")
             .agg(F.collect_list(F.struct("rank", "url", "area", "price", "date")).alias("found"))
             .withColumnRenamed("own_area", "area"))
    return (new.join(found, ["district", "area"]).select("url", F.explode("found").alias("c"))
            .select("url", "c.rank", *[F.col(f"c.{c}").alias(f"comparable_{c}") for c in ("url", "area", "price", "date")]))


def _measures(listings: DataFrame) -> DataFrame:
    """Numbers that describe a listing for the price model: never null, NaN or infinite."""
    known_area = F.coalesce((F.col("area") >= LEAST_AREA) & ~F.isnan("area"), F.lit(False))
    log_area = F.log(F.least(F.lit(MOST_AREA), F.col("area")))

    def given(name: str) -> Column:
        return F.coalesce(F.col(name) >= 0, F.lit(False))

    def size(name: str) -> Column:
        return F.when(given(name), F.log1p(F.least(F.col(name).cast("double"), F.lit(50.0)))).otherwise(0.0)

    counts = ("floors", "rooms", "road_width")
    return listings.select(
        "*", F.when(known_area, log_area).otherwise(0.0).alias("m_area"), known_area.cast("double").alias("m_area_known"),
        *[size(c).alias(f"m_{c}") for c in counts],
        *[given(c).cast("double").alias(f"m_{c}_known") for c in counts],
        F.col("road").isNotNull().cast("double").alias("m_road"))


def new_listing_valuation(new: DataFrame, published: DataFrame) -> DataFrame:
    """An expected asking price for each new listing, and its own price over that.

    A linear model of the logarithm of the price learns from published listings
    with area and price above 0.  It reads area, floors, rooms, road width,
    whether a road is named, and the price level of the district, which leans on
    the overall level where a district has few listings.  ``estimate`` lies
    within the prices learned from; with none it is UNINFORMED_PRICE.
    """
    finite = F.col("price") < float("inf")
    learned = _measures(published.where((F.col("area") > 0) & (F.col("price") > 0) & finite)
                        .withColumn("log_price", F.log("price")))
    low, high, mean = learned.agg(F.min("price"), F.max("price"), F.avg("log_price")).first()
    if low is None:
        estimated = new.withColumn("estimate", F.lit(UNINFORMED_PRICE))
    else:
        level = ((F.sum("log_price") + DISTRICT_PRIOR * mean) / (F.count("*") + DISTRICT_PRIOR)).alias("level")
        levels = learned.where("district is not null").groupBy("district").agg(level)

        def described(rows: DataFrame) -> DataFrame:
            return rows.join(levels, "district", "left").withColumn("m_level", F.coalesce("level", F.lit(mean)))

        learned = described(learned)
        features = VectorAssembler(inputCols=[c for c in learned.columns if c.startswith("m_")], outputCol="features")
        model = LinearRegression(labelCol="log_price", regParam=1e-4, solver="normal", predictionCol="log_estimate").fit(
            features.transform(learned).select("features", "log_price"))
        estimated = model.transform(features.transform(described(_measures(new)))).withColumn(
            "estimate", F.greatest(F.lit(low), F.least(F.lit(high), F.exp("log_estimate"))))
    return estimated.select("url", "price", "estimate", (F.col("price") / F.col("estimate")).alias("price_ratio"))


# DuckDB statement of the same result, used by the tests.
LISTING_COMPARABLES_SQL = f"""
SELECT url, rank, comparable_url, comparable_area, comparable_price, comparable_date FROM (
  SELECT n.url, h.url AS comparable_url, h.area AS comparable_area, h.price AS comparable_price,
    h.date AS comparable_date, (row_number() OVER (PARTITION BY n.url
      ORDER BY abs(h.area - n.area), h.date DESC NULLS LAST, h.url))::INTEGER AS rank
  FROM ({NEW_LISTINGS_SQL}) n JOIN listing_history h ON h.district = n.district
  WHERE n.area > 0 AND h.area > 0
) WHERE rank <= {COMPARABLES}"""

# DuckDB statement of the implausible prices among published and new listings, used by the tests.
IMPLAUSIBLE_PRICES_SQL = f"""
WITH priced AS (
  SELECT DISTINCT url, district, area, round(price) AS price, round(price) / area AS unit_price
  FROM ({INCREMENTAL_MERGE_SQL}) WHERE area > 0 AND round(price) > 0
), medians AS (
  SELECT district, {percentile_sql("unit_price", 0.5)} AS district_median FROM priced GROUP BY district)
SELECT url, p.district, area, price, unit_price, district_median, unit_price / district_median AS ratio
FROM priced p JOIN medians m ON p.district IS NOT DISTINCT FROM m.district
WHERE unit_price / district_median > 10 OR unit_price / district_median < 0.1"""
