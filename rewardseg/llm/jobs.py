"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardseg.llm import binary, decontamination, divergence, exactdedup, linededup, lmscore, packing, quality, secrets, simhash, toxicity, urlfilter


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by repetition limits and distance from its language."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark windows in every document by suffix arrays."""
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_match"]
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(columns)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by up to 4 differing bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as can be found."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that match an earlier line, and the numbers of those."""
    kept = linededup.remove_repeated_lines(_table(spark, tables_dir, "documents"), removed="removed_lines")
    return kept.select("doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and what its aliases inherit."""
    return urlfilter.judge_pages(_table(spark, tables_dir, "pages"))


def target_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by cross-entropy difference, with those labelled good as the target."""
    good = _table(spark, tables_dir, "labels").where("quality = 1")
    return lmscore.score_documents(_table(spark, tables_dir, "documents"), good)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, and list what the files hold."""
    return binary.write_and_read(_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose texts are equal up to white space."""
    return exactdedup.exact_copies(_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the words of all sources of a language, and list those that mark each source."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
