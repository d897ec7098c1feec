"""Writing small hand-made input folders for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pricewise import schemas

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def write_inputs(spark, tables: dict[str, list[tuple]]) -> str:
    """A fresh folder with the five raw tables (missing ones empty) as Parquet."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in schemas.RAW_TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def order(oid, pid, price, qty, ts=T0, user="U1", channel="web"):
    """One raw transaction row in declared column order."""
    return (oid, user, pid, price, qty, ts, channel)


def product(pid, category="Protein Bar", claims=None, tags="oats", pack="Single"):
    return (pid, category, claims, tags, pack)
