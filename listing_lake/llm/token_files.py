"""Tokenized corpora as compact files that can be read block by block.

Files hold one row per block of whole documents: their ids and lengths, and
their token ids in one canonical Huffman code, made from the counts of all ids
in the corpus.  Blocks are independent, and checkpoints of bit offsets within
one let it be decoded at many places at once.  The code lengths lie beside the
blocks and determine the code.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from listing_lake.llm import huffman, words
from listing_lake.llm.pieces import PieceCodec

# Ids from which a block is full; the document that fills it stays whole.
BLOCK_IDS = 1 << 18


def _piece_encoder(tokenizer: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encode distinct pieces without white space: their ids end to end, and how many each has."""
    library = Tokenizer.from_str(tokenizer)
    stored = json.loads(tokenizer)
    steps = [step["type"] for step in (stored["normalizer"] or {}).get("normalizers", [])]
    suffix = stored["model"].get("end_of_word_suffix")
    # Pieces of letters only are one word each.  Normalised here, they need no search for
    # words, and all go in one call: the last token of each is known by its suffix.
    by_suffix = (steps == ["NFC", "Replace", "Lowercase"] and bool(suffix)
                 and all(byte + suffix in stored["model"]["vocab"] for byte in ByteLevel.alphabet()))
    if by_suffix:
        last = np.zeros(max(stored["model"]["vocab"].values()) + 1, bool)
        last[[i for token, i in stored["model"]["vocab"].items() if token.endswith(suffix)]] = True
        stored["normalizer"] = None
        stored["pre_tokenizer"]["pretokenizers"] = [
            step for step in stored["pre_tokenizer"]["pretokenizers"] if step["type"] != "Split"]
        of_words = Tokenizer.from_str(json.dumps(stored))

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # letter by letter, as the library does: a capital sigma at the end is no exception
        names = [unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower() for piece in pieces] if by_suffix else pieces
        lone = np.array([by_suffix and name.isalpha() for name in names], bool)
        others = library.encode_batch_fast(list(compress(pieces, ~lone)), add_special_tokens=False)
        ids = np.array([i for own in others for i in own.ids], np.uint32)
        counts = np.zeros(len(pieces), np.int64)
        counts[~lone] = [len(own.ids) for own in others]
        if lone.any():
            found = of_words.encode_batch_fast([list(compress(names, lone))], is_pretokenized=True, add_special_tokens=False)
            of_lone = np.array(found[0].ids, np.uint32)
            counts[lone] = np.diff(np.flatnonzero(last[of_lone]), prepend=-1)
            ids = np.concatenate([ids, of_lone])
        piece = np.concatenate([np.repeat(np.flatnonzero(kind), counts[kind]) for kind in (~lone, lone)])
        return ids[np.argsort(piece, kind="stable")], counts

    return encode


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, id_type: str) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    special = [token.content for token in Tokenizer.from_str(tokenizer).get_added_tokens_decoder().values()]
    codec = PieceCodec(_piece_encoder(tokenizer))
    for batch in words.slices(batches, "text", 2 * words.SLICE_BYTES):
        texts = words.texts_of(batch.column("text"))
        pieces = words.cut_before_marks(texts.data, words.words_of(texts), special)
        ids, starts = codec.ids(texts.data, pieces, batch.num_rows)
        ids = np.insert(ids, starts[1:], end_id)
        if ids.max() > np.iinfo(id_type).max:
            raise ValueError(f"token id {ids.max()} doesn't fit {id_type}")
        cuts = ((starts + np.arange(len(starts))) * np.dtype(id_type).itemsize).tolist()
        raw = ids.astype(id_type).tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["doc_id", "ids"])


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int, id_type: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids`` (integers of ``id_type``, end to end) of every whole
    text, ``end_id`` last.  The tokenizer must drop white space and treat the words
    between independently of each other.  A null or empty text has the end id only."""
    with open(tokenizer_path, encoding="utf-8") as file:
        stored = file.read()
    return documents.select("doc_id", "text").mapInArrow(
        functools.partial(_tokenize, tokenizer=stored, end_id=end_id, id_type=id_type), "doc_id long, ids binary")


def _count(batches: Iterator[pa.RecordBatch], id_type: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), id_type))
        total = np.pad(total, (0, max(0, len(own) - len(total))))
        total[:len(own)] += own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], names=["id", "count"])


def _pack(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, id_type: str) -> Iterator[pa.RecordBatch]:
    code, part, number = huffman.canonical(lengths), None, 0
    docs: list[int | None] = []
    held: list[bytes] = []
    size, width = 0, np.dtype(id_type).itemsize

    def block() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), id_type)
        payload, checkpoints = huffman.encode_block(ids, code)
        values = {"part": part, "block": number, "n_ids": len(ids), "doc_ids": list(docs),
                  "doc_lengths": [len(own) // width for own in held], "checkpoints": checkpoints, "payload": payload}
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values.values(), (
            pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
            names=list(values))

    for batch in batches:
        for part, doc, ids in zip(*[batch.column(name).to_pylist() for name in ("part", "doc_id", "ids")]):
            docs.append(doc), held.append(ids)
            size += len(ids) // width
            if size >= BLOCK_IDS:
                yield block()
                docs, held, size, number = [], [], 0, number + 1
    if docs:
        yield block()


def write_token_files(tokenized: DataFrame, path: str, id_type: str = "<u4") -> None:
    """Write ``doc_id`` and ``ids``, integers of ``id_type``, to a new folder, in ascending order of doc_id."""
    # one row per id of the vocabulary that occurs
    counts = (tokenized.select("ids").mapInArrow(functools.partial(_count, id_type=id_type), "id long, count long")
              .groupBy("id").agg(F.sum("count").alias("count")).collect())
    sizes = np.zeros(max((row["id"] for row in counts), default=-1) + 1, np.int64)
    for row in counts:
        sizes[row["id"]] = row["count"]
    lengths = huffman.code_lengths(sizes)
    tokenized.sparkSession.createDataFrame([(lengths.tolist(),)], "lengths array<long>").coalesce(1).write.parquet(f"{path}/code")
    (tokenized.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .select(F.spark_partition_id().alias("part"), "doc_id", "ids")
     .mapInArrow(functools.partial(_pack, lengths=lengths, id_type=id_type),
                 "part int, block long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                 "checkpoints array<long>, payload binary")
     .write.parquet(f"{path}/blocks"))


def _unpack(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = huffman.decoding_table(huffman.canonical(lengths))
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            ids = huffman.decode_block(block["payload"].as_py(), block["checkpoints"].values.to_numpy(),
                                       block["n_ids"].as_py(), table)
            own = block["doc_lengths"].values.to_numpy()
            ends = np.cumsum(own)
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [block["doc_ids"].values, pa.array(block["start"].as_py() + ends - own), pa.array(own),
                 pa.array([raw[4 * (b - n):4 * b] for n, b in zip(own.tolist(), ends.tolist())], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder that :func:`write_token_files` wrote: ``doc_id``; ``start``,
    the ids of all documents before it; ``n_tokens``; and ``ids``, as unsigned 32-bit integers."""
    lengths = np.array(spark.read.parquet(f"{path}/code").first()["lengths"], np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    # ids before each block: within its part, and in the parts before
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("earlier"))
    places = blocks.select("part", "block", "n_ids").join(parts, "part").select(
        "part", "block", (F.col("earlier") + F.sum("n_ids").over(Window.partitionBy("part").orderBy("block"))
                          - F.col("n_ids")).alias("start"))
    return (blocks.join(places, ["part", "block"])
            .select("start", "n_ids", "doc_ids", "doc_lengths", "checkpoints", "payload")
            .mapInArrow(functools.partial(_unpack, lengths=lengths), "doc_id long, start long, n_tokens long, ids binary"))
