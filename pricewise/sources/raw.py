"""Read the five raw pricing inputs with their declared schemas.

Inputs may be Parquet (the default) or headed CSV, whose columns are found by
their names in the header, in any order. A file's own schema is checked against the declared one before anything is read, so a
missing or retyped column fails the job instead of silently turning into
nulls. Nothing is cleaned here: padding, case, empty strings and repeated
rows all pass through untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import schemas
from pricewise.sources.store import path_exists


class SchemaMismatch(ValueError):
    """A raw input lacks a declared column or stores it with another type."""


def _check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _typed(table: str, field: T.StructField) -> Column:
    """A text column with its declared type; text that doesn't fit fails the job."""
    text = F.col(f"`{field.name}`")
    if field.dataType == T.StringType():
        return text
    value = text.try_cast(field.dataType)
    unfit = F.raise_error(F.concat(F.lit(f"{table}: {field.name} can't be "), text)).cast(field.dataType)
    return F.when(text.isNotNull() & value.isNull(), unfit).otherwise(value).alias(field.name)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def input_format(spark: SparkSession, data_dir: str) -> str:
    """csv for a folder that has its orders as transactions.csv only, else parquet."""
    found = [fmt for fmt in ("parquet", "csv") if path_exists(spark, table_path(data_dir, "transactions", fmt))]
    return found[0] if found else "parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw input with its declared column names and types, in declared order."""
    declared = schemas.RAW_TABLES[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        found = spark.read.parquet(path)
        _check_schema(name, found.schema, declared)
        return found.select(*[f.name for f in declared.fields])
    if fmt == "csv":
        # Quoted fields may hold commas and line breaks; padding is kept; empty fields are null.
        found = (spark.read.option("header", True)
                 .option("enforceSchema", False)
                 .option("multiLine", True)
                 .option("escape", '"')
                 .option("mode", "FAILFAST")
                 .option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False)
                 .csv(path))
        _check_schema(name, found.schema, T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields]))
        return found.select(*[_typed(name, f) for f in declared.fields])
    raise ValueError(f"unsupported input format {fmt!r}")


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All five raw inputs keyed by table name."""
    return {name: read_raw_table(spark, data_dir, name, fmt) for name in schemas.RAW_TABLES}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV file or folder: quoted fields may hold commas, padding is kept,
    empty fields are null. Column types are inferred when no schema is given
    (one extra pass over the input); pass a schema for production inputs."""
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
