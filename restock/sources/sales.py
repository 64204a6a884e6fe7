"""Sales-history sources: Parquet table, CSV files, relational database by query.

Every source returns the history under its internal column names and types
(:data:`restock.schema.HISTORY_SCHEMA`); columns a source lacks come out null.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.schema import HISTORY_COLUMNS, HISTORY_TYPES, SOURCE_RENAMES
from restock.sources.tables import read_table

# Text tokens a CSV feed uses for a missing value.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NaN", "null", "NULL", "None"]

# Timestamp layouts accepted in text feeds, tried in order.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd"]

SOURCE_TYPES = ["csv", "sqlserver"]


def rename_source_columns(df: DataFrame) -> DataFrame:
    """Rename feed columns to internal names; columns the feed lacks are ignored."""
    present = {c: SOURCE_RENAMES[c] for c in df.columns if c in SOURCE_RENAMES}
    return df.withColumnsRenamed(present)


def conform(df: DataFrame) -> DataFrame:
    """Select the history columns in order with their types; absent ones as typed nulls."""
    cols = []
    for name in HISTORY_COLUMNS:
        dtype = HISTORY_TYPES[name]
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_sales_table(spark: SparkSession, data_dir: str, name: str = "historial_ventas") -> DataFrame:
    """The raw feed stored as a Parquet table, renamed and typed."""
    return conform(rename_source_columns(read_table(spark, data_dir, name)))


def _text_to_type(col: Column, name: str) -> Column:
    dtype = HISTORY_TYPES[name]
    if name == "fecha_venta":
        return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])
    if dtype.typeName() == "string":
        return col
    return col.try_cast(dtype)


def typed_from_text(df: DataFrame, null_tokens: list[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Turn an all-text frame with source column names into typed history rows.

    Values equal to a null token become null; other text is kept byte for byte.
    A number or time that does not parse becomes null (the cleaning step then
    drops the line if it was a key and reports it).
    """
    renamed = rename_source_columns(df)
    cols = []
    for name in HISTORY_COLUMNS:
        if name in renamed.columns:
            raw = F.col(f"`{name}`")
            text = F.when(raw.isin(null_tokens), F.lit(None).cast("string")).otherwise(raw)
            cols.append(_text_to_type(text, name).alias(name))
        else:
            cols.append(F.lit(None).cast(HISTORY_TYPES[name]).alias(name))
    return renamed.select(*cols)


def load_sales_csv(
    spark: SparkSession, path: str, separator: str = ",", encoding: str = "utf-8", multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header of source column names.

    Every column is read as text (no type inference) and then typed explicitly
    by :func:`typed_from_text`. Quotes are doubled inside quoted text. Files are split
    across tasks by Spark, unless ``multi_line`` allows line breaks inside quotes.
    """
    raw = (
        spark.read.option("header", "true")
        .option("sep", separator)
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return typed_from_text(raw)


def load_sales_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the history from a database by a query text.

    With ``partition_column`` (a numeric column of the query's result) the read is
    split into ``num_partitions`` range slices read in parallel; missing bounds are
    taken from one ``min``/``max`` query over the same text.
    """
    if not query or not query.strip():
        raise ValueError("the sqlserver source needs a non-empty query")
    opts = dict(properties or {})
    if partition_column is None:
        raw = spark.read.format("jdbc").options(**opts).option("url", url).option("query", query).load()
    else:
        subquery = f"({query}) restock_src"
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc")
                .options(**opts)
                .option("url", url)
                .option(
                    "query",
                    f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {subquery}",
                )
                .load()
                .first()
            )
            lower_bound = int(bounds[0]) if bounds[0] is not None else 0
            upper_bound = int(bounds[1]) if bounds[1] is not None else 0
        raw = (
            spark.read.format("jdbc")
            .options(**opts)
            .option("url", url)
            .option("dbtable", subquery)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound + 1))
            .option("numPartitions", str(num_partitions))
            .load()
        )
    # Databases may change the case of unquoted names: match source names case-blind.
    by_lower = {k.lower(): k for k in SOURCE_RENAMES}
    renamed = raw.withColumnsRenamed(
        {c: by_lower[c.lower()] for c in raw.columns if c.lower() in by_lower and c not in SOURCE_RENAMES}
    )
    return conform(rename_source_columns(renamed))


def load_sales_by_type(
    spark: SparkSession,
    params: Mapping[str, str],
    *,
    base_dir: str = "",
    default_connection: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pick the sales source named by ``params['data_source_type']`` and read it.

    ``csv`` reads ``data_source_path`` (joined to ``base_dir``) with ``separator`` and
    ``encoding``; ``sqlserver`` runs ``query`` on ``connection_string`` (or the default
    connection). Keys match exactly; any other type is an error naming the options.
    """
    source_type = params.get("data_source_type")
    if not isinstance(source_type, str) or source_type not in SOURCE_TYPES:
        raise ValueError(f"invalid data_source_type {source_type!r}; options: {SOURCE_TYPES}")
    if source_type == "csv":
        rel = params.get("data_source_path") or ""
        if not rel:
            raise ValueError("the csv source needs data_source_path")
        path = os.path.join(base_dir, rel.lstrip("/")) if base_dir else rel
        return load_sales_csv(
            spark,
            path,
            separator=params.get("separator") or ",",
            encoding=params.get("encoding") or "utf-8",
        )
    url = params.get("connection_string") or default_connection
    if not url:
        raise ValueError("the sqlserver source needs connection_string")
    partition_column = params.get("partition_column")
    return load_sales_jdbc(
        spark,
        url,
        params.get("query") or "",
        partition_column=partition_column,
        num_partitions=int(params.get("num_partitions") or 8),
        properties=jdbc_properties,
    )
