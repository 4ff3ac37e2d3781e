"""Mix sources to target weights, up to two epochs of each.

Every document gets an exponential random key divided by its quality weight
(Efraimidis and Spirakis): taking a source's documents in key order is a weighted
sample without replacement.  Complete epochs take every document; what is left of
a source's target is filled from the front of the key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Shares of the sources in order of their names, again and again.
SOURCE_WEIGHTS = (3, 1, 2)
# Size of the mix in percent of all sources, and the most epochs of one source.
MIX_PERCENT, MOST_EPOCHS = 150, 2
# Weights of labelled documents by quality; others weigh 1.
QUALITY_WEIGHTS = {0: 0.5, 1: 2.0}
LEAST_WEIGHT = 0.5
# Rows that one range of keys holds on average.
RANGE_ROWS = 20_000


def target_sizes(sizes: list[int]) -> list[float]:
    """Words to take of each source, given the sources' sizes in order: shares by
    weight, but at most MOST_EPOCHS times a source's size, with the excess shared
    again by weight among the others until none is above."""
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sizes))]
    targets, left = [0.0] * len(sizes), sum(sizes) * MIX_PERCENT / 100
    open_ = set(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= MOST_EPOCHS * sizes[i]}
        for i in full or open_:
            targets[i] = float(MOST_EPOCHS * sizes[i]) if full else share * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def quality_weights(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``weight`` of labelled documents, by their quality."""
    weight = F.lit(1.0)
    for quality, value in QUALITY_WEIGHTS.items():
        weight = F.when(F.col("quality") == quality, F.lit(value)).otherwise(weight)
    return labels.select("doc_id", weight.alias("weight"))


def _uniform(*key: Column) -> Column:
    """A number in (0, 1) that depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often each document is in the mix.

    Reads ``doc_id``, ``source`` and ``text``, and from ``weights`` a ``doc_id``
    and its ``weight``: at least 0.5, the least of repeated ones, and 1 if null or
    not given.  Other columns are ignored.  One row per input row:
    ``size``, words of the text (null: 0); ``source_size`` and ``target``, words
    that its source has and should give; ``copies``, times the document is taken;
    ``taken``, words that makes.  A null source is a source of its own, after all
    others.  A source gives its target up to half of one document.  The same
    documents and seed give the same mix.  Rows that share a doc_id count and are
    taken one by one, and so are rows without one.  Columns named in ``carry`` are
    passed through; they must not clash with those above.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(LEAST_WEIGHT))
    # texts are counted where they are read, so that only their sizes are shuffled
    sized = (documents.select("doc_id", "source", *carry, F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
             .join(weights.groupBy("doc_id").agg(F.min("weight").alias("weight")), "doc_id", "left")
             .withColumn("weight", weight)
             .withColumn("key", -F.log(_uniform(F.lit(seed), F.col("doc_id"), F.col("unnamed"))) / F.col("weight"))
             .checkpoint())
    # one row per source
    sources = (sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
               .orderBy(F.col("source").asc_nulls_last()).collect())
    targets = target_sizes([row["size"] for row in sources])
    plan = documents.sparkSession.createDataFrame(
        [(row["source"], row["size"], target, *(map(int, divmod(target, row["size"])) if row["size"] else (0, 0)),
          -(-row["rows"] // RANGE_ROWS)) for row, target in zip(sources, targets)],
        "source string, source_size long, target double, epochs long, rest long, ranges long")
    # keys cut into ranges that hold about equally many documents
    planned = (sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
               .withColumn("range", F.floor((1 - F.exp(-F.col("key") * LEAST_WEIGHT)) * F.col("ranges"))))
    in_order = Window.partitionBy("source").orderBy("range")
    cuts = (planned.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
            .where("rest > 0 and before <= rest").groupBy("source")
            .agg(F.max(F.struct("range", "before")).alias("cut"))
            .select(F.col("source").alias("cut_source"), F.col("cut.range").alias("cut"), F.col("cut.before").alias("before")))
    placed = planned.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    # only the range that holds the end of the selection is put in order
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size", *carry)
    middle = F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2
    chosen = (placed.where("range = cut").withColumn("more", (middle <= F.col("rest")).cast("long"))
              .unionByName(placed.where("range <> cut or cut is null")
                           .withColumn("more", F.coalesce((F.col("range") < F.col("cut")).cast("long"), F.lit(0)))))
    return (chosen.withColumn("copies", F.col("epochs") + F.col("more"))
            .select("doc_id", *carry, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(documents: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``documents``, each as often as :func:`mix_sources` takes it, with all their columns.

    Rows are told apart by their id, source and text, not by id alone.  The copies of rows
    that agree in all three are dealt out among them evenly.
    """
    name = F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                             F.coalesce(F.octet_length("source"), F.lit(-1)).cast("string"), "source", "text"))
    taken = (mix_sources(documents.select("doc_id", "source", "text", name.alias("name")), weights, seed, ("name",))
             .groupBy("name").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0"))
    number = F.row_number().over(Window.partitionBy("name").orderBy("name"))
    own = F.expr("copies div rows") + (F.col("number") <= F.expr("copies % rows")).cast("long")
    return (documents.select(name.alias("name"), F.struct("*").alias("row")).join(taken, "name")
            .withColumn("number", number).withColumn("own", own).where("own > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "own"))).select("row.*"))
