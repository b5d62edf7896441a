"""Prepares a training corpus: five stages, each written as Parquet and read by the next.

Toxic documents go, one document of each group of near copies stays, documents with benchmark
items go, personal data is replaced, and what is left is packed into training sequences. All
stages but the last return the columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_leaks
from ledgerflow.llm.jaccard_join import similar_groups
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.pseudonyms import pseudonym_key, pseudonymise
from ledgerflow.llm.queries import TOKENIZER_FILE
from ledgerflow.llm.text import staged
from ledgerflow.llm.toxicity import toxicity_model, without_toxic
from ledgerflow.sources.tables import read_table

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model learned from the labelled ones."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return without_toxic(docs, model, TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 percent of its five-word sequences."""
    groups = similar_groups(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(staged(copies, "near-copies"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    leaked = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(staged(leaked, "leaked"), "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, addresses and dates."""
    return pseudonymise(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
