"""Jobs over the text tables: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.archives import read_records, write_archives
from ledgerflow.llm.decontamination import find_leaks
from ledgerflow.llm.jaccard_join import similar_groups
from ledgerflow.llm.licences import find_licences, licence_model
from ledgerflow.llm.line_quality import line_quality_model, score_quality
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.periodic_runs import collapse_runs
from ledgerflow.llm.pseudonyms import pseudonym_key, pseudonymise
from ledgerflow.llm.quality_rules import learn_rules, text_statistics
from ledgerflow.llm.sharding import assign_shards, even_topology, numbered
from ledgerflow.llm.substring_dedup import remove_repeated_passages
from ledgerflow.llm.text import staged
from ledgerflow.llm.toxicity import score_toxicity, toxicity_model
from ledgerflow.llm.whitening import whiten
from ledgerflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 24
#: One document in so many is held out from learning, by a hash of its id.
HELD_OUT = 5


def held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string")) % HELD_OUT == 0


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited, with the passage."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece, with checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents with their family."""
    documents = read_table(spark, tables_dir, "documents")
    return find_licences(documents, licence_model(documents))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word sequences."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, its place there, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(documents, even_topology(SHARDS), grown=even_topology(SHARDS + 1))
    return numbered(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _verdicts(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its lines, learned from labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return _verdicts(score_quality(documents, line_quality_model(documents, labels)), 0.3)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return _verdicts(score_toxicity(documents, toxicity_model(documents, labels)), 0.5)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, addresses and dates replaced."""
    return pseudonymise(read_table(spark, tables_dir, "documents"), pseudonym_key(spark),
                        count_column="n_replaced")


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document passes fixed limits and the learned quality rules."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    statistics = staged(text_statistics(documents), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", F.col("quality").alias("accepted"))
    rules = learn_rules(statistics.join(labels, "doc_id"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.keeps()).alias("kept"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document its longest run of a repeated sequence, and checksums of all runs and of the
    text that is left once each run keeps one period."""
    found = collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]),
        F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / (-F.col("longest.period")))
        .alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back: their payload's size and digest, and for
    repeated contents the page that holds them."""
    records = read_records(write_archives(read_table(spark, tables_dir, "pages")))
    stored = F.col("payload").isNotNull()
    return records.select(
        "page_id",
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes"))
        .cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All complete embeddings, in steps of 1/64, on their 16 leading components."""
    # a null or non-finite entry, or a null vector, doesn't pass
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c)
                      & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id", x.alias("x"))
    return whiten(vectors)
