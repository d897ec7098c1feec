"""From raw documents to a training mix.

STAGES are applied in order. Each takes (spark, docs, data_dir), where docs
has the columns of the documents table, and works on all that its predecessor
kept. Between stages the documents are written as Parquet and read again, so a
lost executor costs one stage at most.

Every stage accepts null and repeated ids, null and empty texts, equal rows,
empty tables and further columns, which it passes on. Documents whose texts
are null or empty fail the first stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.compression import quality
from pricewise.llm.decontamination import drop_contaminated
from pricewise.llm.lines import drop_shared_lines
from pricewise.llm.mixing import mix, repeating_weights
from pricewise.llm.simhash import keep_one_of_each
from pricewise.sources.store import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the word statistics and compression bands."""
    return docs.where(quality(F.col("text"))["kept"])


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that other documents hold too.

    n_chars, where there is such a column, follows the text. Documents that
    lose all their lines stay as empty texts, of which the next stage keeps one.
    """
    found = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*[f"`{c}`" for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return keep_one_of_each(docs, shingle=3, distance=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix: how often each document is taken, with its source and size in words.

    The texts stay where the previous stage wrote them; a training job joins
    them by doc_id.
    """
    return mix(docs, repeating_weights(), share=1.5, limit=2).select(
        F.col("doc").alias("doc_id"), "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `<data_dir>/documents.parquet`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
