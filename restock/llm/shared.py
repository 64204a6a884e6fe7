"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.session import materialize

# The six ASCII white-space characters, as a class for regular expressions and as text.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"
#: The column that tells rows apart; no input is expected to have one of this name.
ROW = "__row_number"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def hashed_share(key: Column) -> Column:
    """A number in [0, 1) that depends on ``key`` alone, to draw repeatable samples."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the place where each row is stored, its file and number there, as ``ROW``.

    It tells rows apart even where ids repeat or are null, and a task that runs again
    cannot change it. A table as read from Parquet is used where it lies; any other
    result is written first.
    """
    stored = docs._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation" and docs.inputFiles()
    rows = docs if stored and stored[0].endswith(".parquet") else materialize(docs, "rows")
    return rows.withColumn(ROW, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number")))


def keep_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of a :func:`numbered` table that are in ``chosen``, without ``ROW``."""
    return rows.join(chosen.select(ROW), ROW, "left_semi").drop(ROW)
