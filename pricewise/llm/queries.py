"""The operations of this package over the tables of one folder.

Each function takes (spark, data_dir), reads `<data_dir>/<table>.parquet` whole
and returns one small row per document, conversation or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.compression import quality
from pricewise.llm.decontamination import leaked_passages
from pricewise.llm.hyperminhash import similar_documents
from pricewise.llm.importance import resample
from pricewise.llm.licenses import find_templates, license_notices
from pricewise.llm.lines import drop_shared_lines
from pricewise.llm.mixing import mix, repeating_weights
from pricewise.llm.repeats import drop_repeats
from pricewise.llm.secrets import FORMS, find_secrets, span_list
from pricewise.llm.simhash import near_duplicates


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression ratio and verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", quality(F.col("text")).alias("quality")).select("doc_id", "quality.*")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses as copies of other documents' lines, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("doc").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest id among the documents that share 85% of their runs of five words with each document."""
    found = similar_documents(_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                        F.col("doc").eqNullSafe(F.col("component")).alias("kept"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighing 5, 2, 1 in turn."""
    mixed = mix(_table(spark, data_dir, "documents"), repeating_weights(), share=1.5, limit=2)
    return mixed.select(F.col("doc").alias("doc_id"), "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the longest overlap of each pair."""
    found = leaked_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "start", "words", "equal_words")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of passwords, keys and random strings in every document."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    kinds = F.col("known.kind")
    number = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in FORMS]
    return found.select(F.col("doc").alias("doc_id"), *number, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
                        span_list(F.sort_array(F.concat("known", "random"))).alias("spans"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's weight against texts labelled good, and whether the sample keeps it."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    found = resample(_table(spark, data_dir, "documents"), good)
    return found.select(F.col("doc").alias("doc_id"), "log_weight", "kept")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices that documents hold, with the share of each notice's word runs that was found."""
    found = find_templates(_table(spark, data_dir, "documents"), license_notices(spark))
    return found.select(F.col("doc").alias("doc_id"), F.col("name").alias("license"), "containment", "start", "words")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes each document loses to passages of 400 bytes that stand elsewhere too."""
    found = drop_repeats(_table(spark, data_dir, "documents"), keep_as=lambda kept: F.sha2(kept, 256))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(F.col("doc").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.col("kept").alias("kept_sha256"))
