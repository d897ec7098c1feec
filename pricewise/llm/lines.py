"""Removing lines that many documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.sources.store import cut_lineage

_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    line = F.btrim(line, F.lit(_SPACE))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """`docs` with `text` rid of shared lines, and the columns n_lines and n_dropped.

    Lines are told apart by `line_key`. A key of at least `min_chars`
    characters that at least `min_docs` documents hold loses all its lines,
    except in the document with the largest id. The other lines keep their
    order.

    A null or empty text is one empty line. Each row counts as a document,
    also when its id repeats; rows with the largest id all keep the line. Ids
    that are null rank below all others. Columns named n_lines or n_dropped
    are replaced.

    The shared keys are stored before they are joined, so that a line which
    stands in a third of all documents is split over many tasks.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keys = F.transform(F.split(whole, "\n"), lambda line: F.transform(
        F.array(line_key(line)), lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))[0])
    keyed = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(whole).alias("body"), keys.alias("keys"))
    shared = cut_lineage(keyed.select("doc", F.explode(F.array_distinct("keys")).alias("key"))
                         .where("key is not null").groupBy("key")
                         .agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("keeper"))
                         .where(F.col("docs") >= min_docs).select("key", "keeper"))
    dropped = (keyed.select("doc", "body", F.posexplode("keys").alias("place", "key"))
               .where("key is not null").join(shared, "key")
               .where(~F.col("doc").eqNullSafe(F.col("keeper")))
               .groupBy("doc", "body").agg(F.sort_array(F.collect_set("place")).alias("places")))

    def rest(part: Column) -> Column:
        """The lines between the dropped ones, as slices, so that the work is linear."""
        ends = F.concat(part["places"], F.array(F.size(part["lines"])))
        starts = F.concat(F.array(F.lit(-1)), part["places"])
        gaps = F.arrays_zip(starts.alias("start"), ends.alias("end"))
        return F.array_join(F.flatten(F.transform(gaps, lambda gap: F.slice(
            part["lines"], gap["start"] + 2, gap["end"] - gap["start"] - 1))), "\n")

    left, right = docs.alias("left"), dropped.alias("right")
    body = F.coalesce(F.col(f"left.{text}"), F.lit(""))
    part = F.array(F.struct(F.split(body, "\n").alias("lines"), F.col("right.places").alias("places")))
    kept = F.when(F.col("right.places").isNull(), F.col(f"left.{text}")).otherwise(F.transform(part, rest)[0])
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return left.join(right, F.col(f"left.{doc_id}").eqNullSafe(F.col("right.doc"))
                     & (F.xxhash64(body) == F.col("right.body")), "left").select(
        *[kept.alias(text) if c == text else F.col(f"left.`{c}`") for c in own],
        (F.octet_length(body) - F.octet_length(F.translate(body, "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("right.places"), F.lit(0)).cast("long").alias("n_dropped"))
