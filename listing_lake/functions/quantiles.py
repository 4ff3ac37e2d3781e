"""Exact percentiles per group that stay distributed when a group is huge.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task's memory.  A district or a crawl day can hold a third of all rows, so
percentiles are found by rank instead:

1. count rows per group and turn each wanted fraction into the one or two ranks
   it interpolates between (position ``q × (n − 1)``, counted from 0);
2. collapse values into ``(group, value, count)`` runs, a partial aggregate that
   shrinks repeated values before they are shuffled;
3. range-partition the runs by ``(group, value)`` so that one hot group spreads
   over many tasks, sum the run counts within each task, and offset each task's
   part of a group by the rows of that group in earlier tasks;
4. send each wanted rank to the task and run that cover it, and interpolate.

Only per-task and per-group counts are gathered together, bounded by the number
of tasks and groups, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.session import shared_dir


def percentile_column_name(prefix: str, q: float) -> str:
    return f"{prefix}{str(q).replace('.', '_')}"


def exact_percentiles(df: DataFrame, keys: list[str], value: Column | str,
                      fractions: list[float], prefix: str = "p", extra: list[Column] = (),
                      materialize: bool = False) -> DataFrame:
    """One row per group of ``keys`` (NULL keys form their own groups) with a
    column per fraction, named by ``percentile_column_name``: the exact
    percentile of ``value`` with linear interpolation between neighbours (the
    rule of SQL's ``quantile_cont``), computed operand for operand as Spark's
    ``percentile`` computes it.  NULL values are
    ignored; a group with no value gets NULL.

    ``extra`` aggregate columns over ``df`` are computed per group as well.

    ``df`` is read more than once (group sizes, then the values).  When
    it is expensive to compute, such as parsed raw sightings, pass
    ``materialize`` and select only the needed columns: it is then computed
    once and checkpointed to the shared folder.
    """
    value = F.col(value) if isinstance(value, str) else value
    names = [percentile_column_name(prefix, q) for q in fractions]
    with_value = df.withColumn("__v", value)
    if materialize:
        shared_dir(df.sparkSession)
        with_value = with_value.checkpoint(eager=True)

    by_rank = _percentiles_by_rank(with_value.select(*keys, "__v"), keys, fractions, names)
    if not extra:
        return by_rank
    others = with_value.groupBy(*keys).agg(*extra)
    same = [F.col(f"o.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return (others.alias("o").join(by_rank.alias("b"), same)
            .select("o.*", *[F.col(f"b.{n}").alias(n) for n in names]))


def _percentiles_by_rank(vals: DataFrame, keys: list[str], fractions: list[float],
                         names: list[str]) -> DataFrame:
    # 1. group sizes and the ranks each fraction needs
    sizes = vals.groupBy(*keys).agg(F.count("__v").alias("__n"))
    wanted = [F.struct(F.lit(i).alias("qi"),
                       ((F.col("__n") - 1) * F.lit(q)).alias("pos"))
              for i, q in enumerate(fractions)]
    targets = (sizes.where(F.col("__n") > 0)
               .select(*keys, F.explode(F.array(*wanted)).alias("t"))
               .select(*keys, "t.qi", "t.pos", F.floor("t.pos").alias("lo"),
                       F.ceil("t.pos").alias("hi")))
    ranks = (targets.select(*keys, F.col("lo").alias("__rank"))
             .unionByName(targets.select(*keys, F.col("hi").alias("__rank")))
             .distinct())

    # 2. runs of equal values
    runs = (vals.where(F.col("__v").isNotNull())
            .groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c")))

    # 3. position of each run within its group
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("__v").asc()]
    spread = runs.repartitionByRange(*order).withColumn("__part", F.spark_partition_id())
    in_part = (Window.partitionBy("__part", *keys).orderBy("__v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Range bounds are sampled when the exchange runs, so the numbered runs are
    # written once to the shared checkpoint folder and both uses below read the
    # same copy.
    shared_dir(vals.sparkSession)
    spread = spread.withColumn("__end", F.sum("__c").over(in_part)).checkpoint(eager=True)
    per_part = spread.groupBy("__part", *keys).agg(F.sum("__c").alias("__rows"))
    earlier = (Window.partitionBy(*keys).orderBy("__part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.withColumn(
        "__offset", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))

    # 4. the task holding each wanted rank, then the run holding it
    def same_keys(left, right):
        return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]

    def keys_of(alias):
        return [F.col(f"{alias}.{k}").alias(k) for k in keys]

    located = (ranks.alias("r").join(offsets.alias("o"), same_keys("r", "o") + [
        F.col("r.__rank") >= F.col("o.__offset"),
        F.col("r.__rank") < F.col("o.__offset") + F.col("o.__rows")])
        .select(*keys_of("r"), F.col("r.__rank").alias("__rank"), F.col("o.__part").alias("__part"),
                (F.col("r.__rank") - F.col("o.__offset")).alias("__local")))
    at_rank = (located.alias("l").join(spread.alias("s"), same_keys("l", "s") + [
        F.col("l.__part") == F.col("s.__part"),
        F.col("l.__local") >= F.col("s.__end") - F.col("s.__c"),
        F.col("l.__local") < F.col("s.__end")])
        .select(*keys_of("l"), F.col("l.__rank").alias("__rank"), F.col("s.__v").alias("__v")))

    picked = (targets.alias("t")
              .join(at_rank.alias("lo"),
                    same_keys("t", "lo") + [F.col("t.lo") == F.col("lo.__rank")])
              .join(at_rank.alias("hi"),
                    same_keys("t", "hi") + [F.col("t.hi") == F.col("hi.__rank")])
              .select(*keys_of("t"), F.col("t.qi").alias("qi"),
                      # the same interpolation, operand for operand, as Spark's percentile
                      F.when(F.col("t.lo") == F.col("t.hi"), F.col("lo.__v"))
                      .otherwise((F.col("t.hi") - F.col("t.pos")) * F.col("lo.__v")
                                 + (F.col("t.pos") - F.col("t.lo")) * F.col("hi.__v"))
                      .alias("__p")))
    wide = picked.groupBy(*keys).agg(*[
        F.max(F.when(F.col("qi") == i, F.col("__p"))).alias(name) for i, name in enumerate(names)])
    return (sizes.alias("z").join(wide.alias("w"), same_keys("z", "w"), "left")
            .select(*keys_of("z"), *[F.col(f"w.{n}").alias(n) for n in names]))


def percentile_sql(values: str, q: float) -> str:
    """The same exact percentile as a DuckDB aggregate expression over ``values``,
    for tests: NULLs dropped, values sorted, and the neighbours around position
    ``q × (n − 1)`` interpolated operand for operand as above."""
    ordered = f"list_sort(list({values}) FILTER (WHERE ({values}) IS NOT NULL))"
    pos = f"((len({ordered}) - 1) * {q})"
    lo, hi = f"floor({pos})::BIGINT", f"ceil({pos})::BIGINT"
    return (f"(CASE WHEN len({ordered}) = 0 THEN NULL WHEN {lo} = {hi} THEN {ordered}[{lo} + 1] "
            f"ELSE ({hi} - {pos}) * {ordered}[{lo} + 1] "
            f"+ ({pos} - {lo}) * {ordered}[{hi} + 1] END)")
