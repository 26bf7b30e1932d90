"""Validation and upsert of delivered trip batches.

A batch is validated row by row: rows failing a rule go to a quarantine with the first reason
they fail, the rest are staged. The clean trip table is then one row per order id over all
staged rows, the row of the latest batch winning, so a corrected re-send replaces the earlier
values and exact repeats collapse. The choice is one ``max`` over a struct led by the batch name
and a hash of the row: partial aggregation keeps an id repeated many times to one state per
task, and the result is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Validation rules in the order they are checked: (reason, condition that makes a row invalid).
REQUIRED = ["id", "create_date", "create_hour", "start_geo_id", "end_geo_id"]


def invalid_reason(df: DataFrame) -> Column:
    """The first rule a row breaks, or null for a valid row."""
    reason = F.lit(None).cast("string")
    checks = [(f"missing {c}", F.col(c).isNull()) for c in REQUIRED]
    checks.append(("create_hour outside 0..23", ~F.col("create_hour").between(0, 23)))
    for text, bad in reversed(checks):
        reason = F.when(bad, F.lit(text)).otherwise(reason)
    return reason


def latest_per_id(rows: DataFrame, id_col: str = "id", batch_col: str = "batch") -> DataFrame:
    """One row per id: the row of the latest batch; among equal batches the row with the
    largest content hash, so the pick is the same on every run."""
    cols = [c for c in rows.columns if c != id_col]
    best = F.max(F.struct(F.col(batch_col).alias("_b"), F.xxhash64(*rows.columns).alias("_h"), *[F.col(c) for c in cols]))
    return rows.groupBy(id_col).agg(best.alias("_best")).select(id_col, *[F.col(f"_best.{c}").alias(c) for c in cols]).select(
        *rows.columns
    )
