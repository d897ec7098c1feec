"""Headed UTF-8 CSV export of result tables, and reading such an export back."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quotes inside quoted fields are doubled, padding is kept, and the empty
# string is written as "" so that it reads back distinct from null.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as one CSV text in part files into a new folder `path`.

    The first file holds the header and the others the rows in the DataFrame's
    order, so the files joined by name are one CSV file with one header. All
    tasks write; no single one gets the whole table. The folder must not exist
    yet; replacing an earlier export means writing a new version next to it
    (see TableStore.new_version).
    """
    names = F.struct(*[F.lit(c).alias(c) for c in df.columns])
    header = df.sparkSession.range(0, 1, 1, 1).select(F.to_csv(names, _CSV_OPTIONS).alias("value"))
    rows = df.select(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns]), _CSV_OPTIONS).alias("value"))
    header.union(rows).write.mode("errorifexists").text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by `write_csv` with the given schema.

    An unquoted empty field is null and a quoted "" is the empty string. The
    reader's null marker is set to a character that never occurs in text,
    because with the default ("") a quoted "" would also read as null.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    is_header = F.col("_metadata.file_name").startswith("part-00000")
    for name in schema.names:
        is_header &= F.col(f"`{name}`").eqNullSafe(F.lit(name))
    return (spark.read.schema(texts).options(**_CSV_OPTIONS)
            .option("nullValue", "\u0000").option("multiLine", True)
            .option("mode", "FAILFAST").csv(path)
            .where(~is_header)
            .select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]))


def write_csv_file(df: DataFrame, path: str, order: list[Column]) -> None:
    """Write `df` by `order` as one headed CSV file at `path`, in place of an earlier one.

    One task writes the file, so this is for reports with a row per product or
    fewer. It is written next to `path` and renamed when complete; readers see
    the old file or the new one, never a part.
    """
    jvm, gateway = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._gateway
    work = os.path.join(os.path.dirname(path), f"_{os.path.basename(path)}-{uuid.uuid4().hex}")
    df.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists").options(header=True, **_CSV_OPTIONS).csv(work)
    made = jvm.org.apache.hadoop.fs.Path(work)
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    fs = made.getFileSystem(conf)
    part = next(f.getPath() for f in fs.listStatus(made) if f.getPath().getName().startswith("part-"))
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(part, target, replace)
    fs.delete(made, True)


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file written by `write_csv_file` with the given schema; null and empty text stay apart."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return (spark.read.schema(texts).options(header=True, enforceSchema=False, nullValue="\u0000", multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
            .csv(path).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]))
