"""Null-key cleaning of the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.schema import KEY_COLUMNS


def key_missing(df: DataFrame) -> F.Column:
    """True for a line missing any of the four key values."""
    cond = F.lit(False)
    for c in KEY_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def clean_history(history: DataFrame) -> DataFrame:
    """Drop lines missing a sale date, customer, product or quantity; keep all others as is.

    Repeated lines, returns and zero quantities stay, as do quantities that are no
    number (NaN); text is not normalised.
    """
    for name in KEY_COLUMNS:
        history = history.where(F.col(name).isNotNull())
    return history


def clean_stats(history: DataFrame) -> DataFrame:
    """Rows read, removed and kept by :func:`clean_history`, in one pass over the feed."""
    return history.agg(
        F.count(F.lit(1)).alias("filas_leidas"),
        F.count_if(key_missing(history)).alias("filas_eliminadas"),
    ).select(
        "filas_leidas",
        "filas_eliminadas",
        (F.col("filas_leidas") - F.col("filas_eliminadas")).alias("filas_utiles"),
    )
