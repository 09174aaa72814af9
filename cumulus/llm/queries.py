"""Corpus queries: each applies one operator to the tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import read_table
from cumulus.llm import (
    filter_audit,
    jaccard_join,
    lexical_search,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    packing,
    private_data,
    quality,
    repeated_bytes,
    sharding,
)
from cumulus.llm.frames import saved

VOCABULARY = "byte_bpe_50k"


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), vocabulary)
    digests = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "packed_pieces")
    return packing.pack_pieces(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in shuffled order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of near equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")
    )
    return sharding.shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "distance")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document's shingle set and the group of near duplicates that it is in."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched in all of them."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the format spans, and all spans."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    digest = F.sha2(F.array_join("base", ","), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, private_data.KINDS), digest, F.array_join("spans", ",").alias("spans"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order that they can be applied in."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the bytes of long strings that occur elsewhere, as a digest."""
    cut = repeated_bytes.drop_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
