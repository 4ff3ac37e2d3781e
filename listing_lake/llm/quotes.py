"""Conversations out of messages that quote each other, as in mail and forums.

Each message is parsed into its own text and the passages it quotes, with their
nesting level.  A quoted passage is traced by hashes of its normalised text to
the message that wrote it.  Many messages write the same greeting or thanks, so
passages are also hashed together with those around them, and only what a single
message wrote counts.  Replies then hang together as conversations, and the
quotes are left out.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.llm import words

_PREFIX = re.compile(r"[ \t]{0,3}>(?:[ \t]?>)*[ \t]?")
# Lines that introduce a quote, in the languages of common mail programs.
_ATTRIBUTION = re.compile(r"^\s*(?:On|Am|Le|El)\b.{3,200}\b(?:wrote|schrieb.{0,80}|a écrit|escribió)\s*:\s*$")

# Where one sentence ends and the next begins.
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])")


def _digest(*parts: object) -> bytes:
    return hashlib.blake2b(b"".join(part if isinstance(part, bytes) else f"{part} ".encode() for part in parts),
                           digest_size=16).digest()


def _reach(levels: list[int]) -> list[int]:
    """How many passages from each one on are quoted as deeply or deeper, itself included."""
    reach, waiting = [len(levels) - at for at in range(len(levels))], []
    for at, level in enumerate(levels):
        while waiting and levels[waiting[-1]] > level:
            last = waiting.pop()
            reach[last] = at - last
        waiting.append(at)
    return reach


def _sizes(most: int) -> list[int]:
    return sorted({size for size in (2, 3, most, *(1 << k for k in range(2, most.bit_length()))) if 1 < size <= most})


def _traces(passages: list[tuple[int, str]]) -> list[dict]:
    """Hashes by which each passage can be traced: alone, with passages after or before
    it that are quoted as deeply or deeper, and by each of its sentences and lines, as
    a reply may quote only some of them.

    Levels count relative to each other, so a quote has the hashes of its original.
    """
    # case, white space and line breaks may change when a passage is quoted
    texts, levels = [" ".join(part.lower().split()) for _, part in passages], [level for level, _ in passages]
    chars = [0, *itertools.accumulate(map(len, texts))]
    # doubled[k][i] stands for the 2**k passages from i on; any stretch is two of these
    doubled = [[_digest(text.encode()) for text in texts]]
    while 2 << len(doubled) - 1 <= len(texts):
        half, known = 1 << len(doubled) - 1, doubled[-1]
        doubled.append([_digest(known[i], levels[i + half] - levels[i], known[i + half]) for i in range(len(known) - half)])

    def stretch(start: int, size: int, at: int) -> dict:
        power = size.bit_length() - 1
        other = start + size - (1 << power)
        return {"hash": _digest(size, at - start, levels[start] - levels[at], levels[other] - levels[start],
                                doubled[power][start], doubled[power][other]),
                "covered": chars[start + size] - chars[start]}

    rows, after, before = [], _reach(levels), _reach(levels[::-1])[::-1]
    for at, level in enumerate(levels):
        found = [{"hash": doubled[0][at], "covered": len(texts[at])},
                 *(stretch(at, size, at) for size in _sizes(after[at])),
                 *(stretch(at - size + 1, size, at) for size in _sizes(before[at]))]
        rows += [{"level": level, "at": at, "length": len(texts[at]), **row} for row in found]
        pieces = {*_SENTENCE_END.split(texts[at]), *(" ".join(line.lower().split()) for line in passages[at][1].split("\n"))}
        rows += [{"level": level, "at": at, "length": len(piece), "hash": _digest(piece.encode()), "covered": len(piece)}
                 for piece in sorted(pieces - {"", texts[at]})]
    return rows


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and all its passages with their quote level (0: its own).

    A passage is a run of lines of one level without an empty one.  Lines that
    introduce a quote belong to neither.
    """
    lines = []
    for line in text.splitlines():
        quoted = _PREFIX.match(line)
        lines.append((quoted[0].count(">"), line[quoted.end():]) if quoted else (0, line))
    own, passages, open_level = [], [], None
    for i, (level, line) in enumerate(lines):
        following = next((deeper for deeper, rest in lines[i + 1:i + 3] if rest.strip()), level)
        if following > level and _ATTRIBUTION.match(line):
            open_level = None
            continue
        if level == 0:
            own.append(line)
        if not line.strip():
            open_level = None
        elif level == open_level:
            passages[-1][1].append(line)
        else:
            passages.append((level, [line]))
            open_level = level
    return "\n".join(own).strip(), [(level, "\n".join(part)) for level, part in passages]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trace = pa.list_(pa.struct([("level", pa.int32()), ("at", pa.int32()), ("hash", pa.binary()), ("length", pa.int64()),
                                ("covered", pa.int64())]))
    for batch in words.slices(batches, "text"):
        parsed = [split_quotes(text or "") for text in batch.column("text").to_pylist()]
        rows = [_traces(passages) for _, passages in parsed]
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), pa.array([own for own, _ in parsed], pa.string()),
                                          pa.array(rows, trace)], names=["message_id", "text", "traces"])


def link_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, placed in conversations.

    Reads ``message_id``, ascending in time, and ``text``.  Returns one row per
    row with a message_id:

    - ``conversation_id``: the message that began the conversation,
    - ``depth``: replies between that one and this, so that ordering by
      conversation_id, depth and message_id puts every message after the one it answers,
    - ``parent_id``: the message it answers, null if none was found,
    - ``text``: its own words.

    A message answers the earlier message that wrote most of what it quotes at
    the lowest level that can be traced.  Each passage is traced with as much of
    its surroundings as an earlier message has in common; what several earlier
    messages wrote alike tells nothing.  A null or empty text quotes nothing.
    """
    parsed = (messages.where("message_id is not null").select("message_id", "text")
              .mapInArrow(_parse, "message_id long, text string, "
                                  "traces array<struct<level: int, at: int, hash: binary, length: long, covered: long>>")
              .checkpoint())
    traces = parsed.select("message_id", F.explode("traces").alias("t")).select("message_id", "t.*")
    # the first two writers tell whether there was a single one when a message quoted it
    order = Window.partitionBy("hash").orderBy("message_id")
    writers = (traces.where("level = 0").select("hash", "message_id")
               .withColumn("place", F.dense_rank().over(order)).where("place <= 2")
               .groupBy("hash").agg(F.min("message_id").alias("writer"), F.max("message_id").alias("second")))
    traced = (traces.where("level > 0").join(writers, "hash")
              .where("writer < message_id and (second = writer or second >= message_id)")
              .groupBy("message_id", "level", "at")
              .agg(F.max_by(F.struct("writer", "length"), F.struct("covered", "length", -F.col("writer"))).alias("best")))
    votes = (traced.groupBy("message_id", "level", F.col("best.writer").alias("writer"))
             .agg(F.sum("best.length").alias("length")))
    parents = (votes.groupBy("message_id")
               .agg(F.max_by("writer", F.struct(-F.col("level"), "length", -F.col("writer"))).alias("parent_id")))
    steps = (parsed.select("message_id").distinct().join(parents, "message_id", "left")
             .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
                     F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNotNull().alias("open"))
             .checkpoint())
    # every round doubles the reach of "top" for messages that don't know their first one yet;
    # parents are older, so it ends
    while steps.where("open").limit(1).count():
        above = steps.select(F.col("message_id").alias("top"), F.col("top").alias("next"),
                             F.col("depth").alias("more"), F.col("open").alias("on"))
        steps = (steps.where("open").join(above, "top")
                 .select("message_id", "parent_id", F.col("next").alias("top"),
                         (F.col("depth") + F.col("more")).alias("depth"), F.col("on").alias("open"))
                 .unionByName(steps.where("not open"))
                 .checkpoint())
    steps = steps.drop("open")
    return (parsed.select("message_id", "text").join(steps, "message_id")
            .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text"))
