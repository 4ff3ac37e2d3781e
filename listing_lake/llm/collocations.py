"""Phrases whose words stand together more often than each alone would suggest.

Phrases are mined as Toivonen did.  A sample proposes phrases that may be frequent.
One pass over all documents counts these and their negative border exactly: every
phrase whose parts are all proposed.  If one of the border turns out frequent, longer
phrases may have been missed; a further pass counts the phrases that this adds, and
those that they may add in turn, so that no frequent phrase is left outside.

Proposed phrases are kept as bits of a fixed number (a Bloom filter), so what goes to
every executor does not grow with the corpus.  A phrase found there by mistake is
counted in vain, never missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.llm import words

# Phrases end at these, words at spaces and tabs too.
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_APART = _BREAKS | np.isin(np.arange(256), list(b" \t"))
# Language of documents that name none.
NO_LANGUAGE = "und"
# Share of documents in the sample, and how often a phrase must occur there to be proposed.
SAMPLE_SHARE, SAMPLE_TIMES = 0.125, 2
# Bits of the filter as a power of two, and where in a phrase's hash the places of its bits begin.
FILTER_POWER, FILTER_SHIFTS = 26, (0, 19, 38)
# Text counted at once, in bytes.
COUNTED_BYTES = 2 << 20


class PhraseFilter:
    """A set of phrases, by their hashes."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    def __getstate__(self) -> bytes:
        return pa.compress(self.blocks.tobytes(), "zstd", asbytes=True)

    def __setstate__(self, packed: bytes) -> None:
        self.blocks = np.frombuffer(pa.decompress(packed, 1 << (FILTER_POWER - 3), "zstd"), np.uint64)

    @classmethod
    def of(cls, names: DataFrame) -> PhraseFilter:
        """The filter of a column ``name`` of hashes."""
        places = F.array(*[F.shiftrightunsigned("name", shift).bitwiseAND((1 << FILTER_POWER) - 1) for shift in FILTER_SHIFTS])
        # at most one row per 64 bits of the filter, whatever the number of phrases
        rows = (names.select(F.explode(places).alias("place"))
                .groupBy(F.shiftright("place", 6).cast("int").alias("block"))
                .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")).toArrow())
        blocks = np.zeros(1 << (FILTER_POWER - 6), np.uint64)
        blocks[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(blocks)

    def holds(self, names: np.ndarray) -> np.ndarray:
        found = np.ones(len(names), bool)
        for shift in FILTER_SHIFTS:
            place = names >> np.uint64(shift) & np.uint64((1 << FILTER_POWER) - 1)
            found &= (self.blocks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


class _Words:
    """The words of a batch of texts, lower-cased, each followed by one space; phrases are runs of that buffer."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = words.texts_of(batch.column("text"))
        data = words.ASCII_LOWER[data]
        inside = ~_APART[data]
        found = words.runs_of(inside, offsets)
        self.text = found.text
        # grows with every text and every break, so words with equal numbers lie in one piece
        self.piece = np.cumsum(_BREAKS[data])[found.starts] + found.text if len(found.starts) else found.text
        self.langs = batch.column("lang").dictionary_encode()
        names = words.texts_of(self.langs.dictionary)
        languages = words.span_hashes(names.data, names.offsets[:-1], names.offsets[1:])
        lengths = found.ends - found.starts
        self.hashes = words.mixed(words.span_hashes(data, found.starts, found.ends)
                                  ^ languages[self.langs.indices.to_numpy()[found.text]])
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.buffer = np.full(len(lengths) + lengths.sum(), 0x20, np.uint8)
        self.buffer[np.repeat(self.starts - found.starts, lengths) + np.flatnonzero(inside)] = data[inside]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all phrases of ``size`` words, by first word, and which of them lie in one piece."""
        count = max(0, len(self.hashes) - size + 1)
        names = np.zeros(count, np.uint64)
        for step in range(size):
            names = names * np.uint64(0xD6E8FEB86659FD93) + self.hashes[step:step + count]
        return words.mixed(names), self.piece[:count] == self.piece[size - 1:]

    def strings(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at the words ``at``."""
        starts, lengths = self.starts[at], self.ends[at + size - 1] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self.buffer[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _counted(batches: Iterator[pa.RecordBatch], longest: int, proposed: PhraseFilter | None = None) -> Iterator[pa.RecordBatch]:
    """Count, by hash, all phrases whose parts are ``proposed``; every phrase if nothing is proposed yet."""
    for batch in words.slices(batches, "text", COUNTED_BYTES):
        seen, known = _Words(batch), None
        for size in range(1, longest + 1):
            names, chosen = seen.phrases(size)
            if known is not None:
                chosen &= known[:-1] & known[1:]
            known = proposed.holds(names) if proposed and size < longest else None
            names, times = np.unique(names[chosen], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(times)], names=["name", "times"])


def _spelled(batches: Iterator[pa.RecordBatch], longest: int, proposed: PhraseFilter,
             frequent: PhraseFilter) -> Iterator[pa.RecordBatch]:
    """Count, by text, the ``frequent`` phrases and those that these add to the border of the ``proposed`` ones."""
    for batch in words.slices(batches, "text", COUNTED_BYTES):
        seen, possible, counted = _Words(batch), None, None
        for size in range(longest + 1):
            if size:
                names, chosen = seen.phrases(size)
                found = frequent.holds(names)
                if size > 1:
                    # parts that are counted in this very pass may turn out frequent too, so no further pass is needed
                    found |= possible[:-1] & possible[1:] & ~(counted[:-1] & counted[1:])
                possible, counted = found & chosen, proposed.holds(names)
                at = np.flatnonzero(possible)
                _, first, times = np.unique(names[at], return_index=True, return_counts=True)
                first = at[first]
                phrases = seen.strings(first, size)
            else:  # all words of a language
                _, first, times = np.unique(seen.langs.indices.to_numpy()[seen.text], return_index=True, return_counts=True)
                phrases = pa.array([""] * len(first), pa.string())
            langs = seen.langs.take(pa.array(seen.text[first])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(first), size, np.int32)), phrases, pa.array(times)],
                                             names=["lang", "size", "phrase", "times"])


def frequent_phrases(documents: DataFrame, least: int, longest: int) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns ``lang``, ``size`` (words), ``phrase`` and ``times``; a row of size 0 holds the number of
    all words of a language.  The border is counted by hash, which moves little; frequent phrases are
    then counted by their text.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")

    def counted(rows: DataFrame, longest: int, least: int, proposed: PhraseFilter | None = None) -> PhraseFilter:
        return PhraseFilter.of(rows.mapInArrow(functools.partial(_counted, longest=longest, proposed=proposed), "name long, times long")
                               .groupBy("name").agg(F.sum("times").alias("times")).where(F.col("times") >= least))

    proposed = counted(texts.sample(SAMPLE_SHARE, seed=0), longest - 1, SAMPLE_TIMES)
    frequent = counted(texts, longest, least, proposed)
    return (texts.mapInArrow(functools.partial(_spelled, longest=longest, proposed=proposed, frequent=frequent),
                             "lang string, size int, phrase string, times long")
            .groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times"))
            .where((F.col("times") >= least) | (F.col("size") == 0)).checkpoint())


def find_collocations(documents: DataFrame, least: int = 10, longest: int = 3, top: int = 2000,
                      covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Reads ``lang`` and ``text``; other columns are ignored.  A null language reads as
    ``und``; a null or empty text has no words; repeated rows count again.  Case of A
    to Z is ignored, and phrases don't reach over ``.,;:!?`` or line breaks.  Candidates
    have 2 to ``longest`` words and occur ``a >= least`` times.  Cutting one in two
    parts that occur ``l`` and ``r`` times scores floor(1000000 * a * a / (l * r)); the
    lowest score of all cuts counts, with ties to the shortest first part.  A candidate is left
    out if a longer one holds it and has ``covered_percent`` of its occurrences.  ``n`` counts
    all words of the language.  Ties in rank go to more frequent phrases, then by text.
    """
    counts = frequent_phrases(documents, least, longest)
    phrases = counts.where("size > 0").select("lang", "size", "phrase", F.col("times").alias("a"))
    candidates = phrases.where("size > 1")

    parts = phrases.where(F.col("size") < longest).select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    cuts = (candidates.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
            .join(parts.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
            # decimals of 38 digits hold these products exactly
            .withColumn("score", F.expr("1000000 * CAST(a AS DECIMAL(38, 0)) * a div (CAST(l AS DECIMAL(38, 0)) * r)")))
    scored = (cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    # a longer phrase that covers this one has a part of one word more that does, so these suffice
    covers = (candidates.where("size > 2")
              .select("lang", "a", F.explode(F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))"))
                      .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
            .withColumn("rank", rank).where(F.col("rank") <= top))
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
