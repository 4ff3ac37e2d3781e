"""Groups of near copies among documents, by SuperMinHash signatures.

1. Each text becomes a set of hashed word shingles.  Texts with the same set
   form a class at once, with one aggregation, however many they are.
2. Classes whose signatures agree in a band are compared by short sketches;
   similar ones form a region.
3. Within a region, pairs are confirmed on the full sets.  Confirmed links give
   the groups: the connected components.

A large bucket or region is dealt into blocks, and each pair of blocks is a
task of its own, so no task holds more than two blocks.  Tasks give back a
spanning forest of their links, never all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm import superminhash, words
from listing_lake.operators.components import connected_components

# Bands of a signature and slots in a band.  Sets at similarity 0.8 miss every
# band once in 60,000 times, at 0.85 once in 80 million times.
BANDS, ROWS = 47, 7
# Sketches estimate similarity with a standard error of 0.03 near the threshold; leave five of them.
SKETCH_MARGIN = 0.15
# Members of a bucket or region that one block holds.
BLOCK_ROWS = 2000


def shingle_sets(column: pa.Array, width: int, short_texts: bool) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes: runs of ``width``
    words, A-Z lower-cased; with ``short_texts``, a text of fewer words is one
    shingle as a whole.  Without words the set is empty."""
    texts = words.texts_of(column)
    data = words.ASCII_LOWER[texts.data]
    found = words.words_of(texts)
    hashes = words.span_hashes(data, found.starts, found.ends)
    shingles, first = words.shingles_of(hashes, found.text, width)
    cuts = np.searchsorted(found.text[first], np.arange(len(column) + 1))
    ends = np.searchsorted(found.text, np.arange(len(column) + 1))
    sets = []
    for i in range(len(column)):
        own = shingles[cuts[i]:cuts[i + 1]]
        if not len(own) and short_texts and ends[i + 1] > ends[i]:
            own = words.mixed(np.array([functools.reduce(
                lambda total, h: (total * 0x9FB21C651E98DF25 + h + 1) % (1 << 64),
                hashes[ends[i]:ends[i + 1]].tolist(), 0)], np.uint64))
        if len(own):
            own = np.sort(own)
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        sets.append(own)
    return sets


def _sign(batches: Iterator[pa.RecordBatch], width: int, short_texts: bool) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), width, short_texts)
        seen: dict[bytes, tuple[np.ndarray, bytes]] = {}
        prints, bands, sketches = [], [], []
        for own in sets:
            if not len(own):
                prints.append(None), bands.append(None), sketches.append(None)
                continue
            # two sums of differently scrambled keys identify the set
            name = np.array([words.mixed(own).sum(), words.mixed(own ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes()
            if name not in seen:
                low = superminhash.signature(own)
                seen[name] = (superminhash.band_keys(low, BANDS, ROWS).view(np.int64),
                              superminhash.sketch(low).tobytes())
            prints.append(name), bands.append(seen[name][0]), sketches.append(seen[name][1])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("document"), pa.array([len(own) for own in sets], pa.int64()),
            pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            names=["doc_id", "document", "n_shingles", "fingerprint", "bands", "sketch"])


def in_block_pairs(members: DataFrame, group: str, member: str) -> DataFrame:
    """Deal each group's members into blocks, and copy each block to every pair
    of blocks it is in.  Adds ``i`` and ``j``: rows with equal group, i and j
    belong together, and every two members of a group meet in one such pair."""
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    block = F.pmod(F.xxhash64(member), F.col("blocks"))
    return (members.join(sizes, group)
            .withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS))
            .withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
            .drop("size", "blocks", "block", "other"))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that each hold whole groups of rows with equal ``keys``, from
    batches sorted by them, with the row at which each group starts."""
    held: list[pa.RecordBatch] = []

    def table_and_starts() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return table, np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table, starts = table_and_starts()
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
            held = table.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        yield table_and_starts()


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking rows a and b: each row's label is the first row of its component."""
    while True:
        low = np.minimum(labels[a], labels[b])
        roots = labels.copy()
        np.minimum.at(roots, labels[a], low)
        np.minimum.at(roots, labels[b], low)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        labels = roots[labels]
        if np.array_equal(labels[a], labels[b]):
            return labels


def _similar(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Link the members of each bucket whose sketches are similar enough."""
    for table, starts in _whole_groups(batches, ["key", "i", "j"]):
        n = table.num_rows
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(n, -1)
        end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
        labels, rows, shift = np.arange(n), np.arange(n), 1
        while len(rows := rows[rows + shift < end[rows]]):
            apart = rows[labels[rows] != labels[rows + shift]]
            alike = apart[superminhash.similarity(sketches[apart], sketches[apart + shift]) >= least]
            if len(alike):
                labels = _joined(labels, alike, alike + shift)
            shift += 1
        yield _links(table.column("vertex").to_numpy(), labels)


def _links(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    linked = labels != np.arange(len(labels))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked], pa.int64()), pa.array(ids[labels[linked]], pa.int64())],
                                      names=["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Link the members of each region whose full sets are similar enough."""
    for table, starts in _whole_groups(batches, ["region", "i", "j"]):
        ids = table.column("vertex").to_numpy()
        sets = [np.frombuffer(own, np.uint64) for own in table.column("shingles").to_pylist()]
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            yield _links(ids[start:end], _linked_sets(sets[start:end], percent))


def _linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component labels of sets linked where 100 * intersection >= percent * union."""
    sizes = np.array([len(own) for own in sets])
    keys, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # members by shingle; shingles of one member only can't be in any intersection
    by_code = np.argsort(code, kind="stable")
    members, first = owner[by_code], np.cumsum(count) - count
    shared = count[code] > 1
    cuts = np.cumsum(sizes) - sizes
    labels = np.arange(len(sets))
    for row in range(len(sets)):
        own = code[cuts[row]:cuts[row] + sizes[row]]
        own = own[shared[cuts[row]:cuts[row] + sizes[row]]]
        if 100 * len(own) < percent * sizes[row] or np.all(labels == labels[row]):
            continue
        # positions in `members` of every shingle's members, end to end
        lengths = count[own]
        at = np.repeat(first[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        common = np.bincount(members[at], minlength=len(sets))
        linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[row] - common)) & (labels != labels[row]))
        if len(linked):
            labels = _joined(labels, np.full(len(linked), row), linked)
    return labels


def _sets(batches: Iterator[pa.RecordBatch], width: int, short_texts: bool) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), width, short_texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vertex"), batch.column("region"), pa.array([own.tobytes() for own in sets], pa.binary())],
            names=["vertex", "region", "shingles"])


def _document() -> Column:
    """Names a row by its doc_id and text, as a doc_id may be missing or stand for several texts."""
    return F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))))


def _grouped(documents: DataFrame, shingle_words: int, percent: int, short_texts: bool) -> DataFrame:
    """The rows of near_copy_groups, with the name of each as ``document``."""
    texts = documents.select("doc_id", _document().alias("document"), "text")
    signed = (texts.mapInArrow(functools.partial(_sign, width=shingle_words, short_texts=short_texts),
                               "doc_id long, document string, n_shingles long, fingerprint binary, bands array<long>, sketch binary")
              .checkpoint())
    classes = (signed.where("fingerprint is not null").groupBy("fingerprint")
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document")).alias("first"),
                    F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
               .withColumn("vertex", F.monotonically_increasing_id())
               .checkpoint())
    buckets = in_block_pairs(classes.select("vertex", F.explode("bands").alias("key")), "key", "vertex")
    alike = (buckets.join(classes.select("vertex", "sketch"), "vertex")
             .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
             .select("key", "i", "j", "vertex", "sketch")
             .mapInArrow(functools.partial(_similar, least=percent / 100 - SKETCH_MARGIN), "a long, b long"))
    regions = (connected_components(alike).withColumnRenamed("component", "region")
               .join(classes.select("vertex", "first.document"), "vertex"))
    sets = (texts.select("document", "text").join(regions, "document").dropDuplicates(["document"])
            .mapInArrow(functools.partial(_sets, width=shingle_words, short_texts=short_texts),
                        "vertex long, region long, shingles binary"))
    links = (in_block_pairs(sets.checkpoint(), "region", "vertex")
             .repartition("region", "i", "j").sortWithinPartitions("region", "i", "j")
             .select("region", "i", "j", "vertex", "shingles")
             .mapInArrow(functools.partial(_confirmed, percent=percent), "a long, b long"))
    groups = connected_components(links)
    by_class = (classes.select("fingerprint", "vertex", "first").join(groups, "vertex", "left")
                .withColumn("component", F.coalesce("component", "vertex")))
    kept = by_class.groupBy("component").agg(F.min("first").alias("kept"))
    by_class = by_class.select("fingerprint", "component").join(kept, "component").select("fingerprint", "kept")
    return (signed.select("doc_id", "document", "n_shingles", "fingerprint").join(by_class, "fingerprint", "left")
            .select("doc_id", "document", "n_shingles",
                    F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("kept.doc_id")).alias("component_id"),
                    F.coalesce(F.col("document") == F.col("kept.document"), F.lit(True)).alias("kept")))


def near_copy_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                     short_texts: bool = True) -> DataFrame:
    """Documents with the group of near copies each belongs to.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (A-Z lower-cased) have ``100 * intersection >= percent * union``; a group is
    everything that links connect.  Reads ``doc_id`` and ``text``; other columns
    are ignored.  Returns one row per row:

    - ``n_shingles``: size of the document's set,
    - ``component_id``: the smallest doc_id of its group, its own if alone,
    - ``kept``: whether it is that one; of its texts, if it has several in the group, one is kept.

    A null text, or one without words, has an empty set and is linked with
    nothing; a text with fewer words than a shingle is one shingle as a whole,
    or, without ``short_texts``, an empty set.  Different texts
    with the same doc_id are documents of their own, and so are texts without one;
    a group of only such has a null component_id.
    """
    return _grouped(documents, shingle_words, percent, short_texts).drop("document")


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The documents that near_copy_groups keeps, each once, with all their columns."""
    kept = _grouped(documents, 5, 80, True).where("kept").select("document")
    return (documents.withColumn("document", _document()).join(kept, "document", "left_semi")
            .dropDuplicates(["document"]).select(documents.columns))
