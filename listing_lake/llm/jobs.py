"""The operators of this package as jobs over a data folder.

Each takes a session and a folder that holds the tables ``documents``, ``pages``,
``embeddings`` and ``labels``, works on a whole table, and returns one row per
document, page or match, with digests in place of long outputs.  Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm import bpe, mixing, near_copies, neighbours, quality, secrets, sharding, token_files
from listing_lake.llm.collocations import find_collocations
from listing_lake.llm.fill_in_middle import fill_in_middle, restored_text
from listing_lake.llm.licenses import scan_licenses
from listing_lake.llm.main_text import extract_main_text
from listing_lake.session import read_table, run_dir, shared_dir

SHARDS = 16
NEIGHBOURS = 5
# The end of a document in token files, and the integers that hold ids of a vocabulary below 65,536.
END_ID, ID_TYPE = 1, "<u2"


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are prose worth keeping, with the counts behind it."""
    documents = read_table(spark, data_dir, "documents")
    return quality.judge_quality(documents, quality.train_line_model(documents, read_table(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    shared_dir(spark)
    weights = mixing.quality_weights(read_table(spark, data_dir, "labels"))
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), weights).drop("copies")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, in a uniformly random order."""
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (sharding.shuffle_into_shards(documents, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector among all others."""
    shared_dir(spark)
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS)


def coded_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus, write it as compact files, and describe each document as read back."""
    path = run_dir(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    tokenized = token_files.tokenize(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID, ID_TYPE)
    token_files.write_token_files(tokenized.checkpoint(), path, ID_TYPE)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; digests of both."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    shared_dir(spark)
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"))


def middles_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at two line ends with its middle moved last; digests of that and of the text put together again."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"), "line", seed=7)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or copied in every document, and where fixed phrases name them."""
    def listed(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")

    phrases = F.filter("matches", lambda match: match["is_phrase"])
    first_words = F.transform(phrases, lambda match: match["first_word"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(first_words).alias("first_word"),
        F.array_max(first_words).alias("last_word"), listed(phrases).alias("base_labels"), listed(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda match: match["share"])), F.lit(0.0)).alias("score"))


def firm_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    shared_dir(spark)
    return find_collocations(read_table(spark, data_dir, "documents"))
