"""Scans of raw and mart tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.schemas import TABLE_DDL, schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    ddl = TABLE_DDL.get(name)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(schema_of(ddl))
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
