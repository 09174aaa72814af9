"""Prepare a document corpus for training, from raw documents to packed sequences.

Quality rules, removal of repeated passages, near-duplicate removal, source
mixing and packing run in this order over the table ``documents``.  Each stage
writes Parquet under the cluster's shared folder and the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import read_table
from cumulus.llm import jaccard_join, line_dedup, mixing, packing, quality, queries
from cumulus.llm.frames import saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.drop_poor(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages seen earlier; those of which nothing stays go."""
    cut = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 OR text != ''")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to the sources' target weights, shuffled."""
    return mixing.mixed_copies(docs).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    return packing.pack_pieces(saved(pieces.drop("ids"), "packed_pieces"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
