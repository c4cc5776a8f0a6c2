"""Catalog tables and views: create schemas, overwrite or append, register existing files, publish queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"


def ensure_schema(spark: SparkSession, schema: str, path: str | None = None) -> None:
    """Create the schema when absent, at `path` or else in the session's warehouse."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`" + (f" LOCATION '{path}'" if path else ""))


def write_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    path: str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Write `df` as catalog table `schema.table` in one call.

    `overwrite` replaces rows and schema; `append` matches columns by name;
    `ignore` and `error` are passed through.  With `path` the table is external
    at that location, otherwise it is managed by the session's warehouse.  The
    schema is created when absent.  Spark refuses to overwrite a table that the
    same query reads, so jobs always write to the next layer.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_schema(spark, name.split(".", 1)[0])
    writer = df.write.format(fmt).mode(mode)
    if path:
        writer = writer.option("path", path)
    if mode == "append" and spark.catalog.tableExists(name):
        # saveAsTable appends by name; insertInto would go by position.
        writer.saveAsTable(name)
        return
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.saveAsTable(name)


def drop_entry(spark: SparkSession, name: str) -> None:
    """Take a table or view out of the catalog; the files of tables that have a location of their own stay."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def register_table(
    spark: SparkSession, name: str, path: str, fmt: str = DEFAULT_FORMAT, schema: StructType | None = None
) -> DataFrame:
    """Register files that already exist at `path` as table `name`; without `schema`, their own is looked up."""
    if "." in name:
        ensure_schema(spark, name.split(".", 1)[0])
    drop_entry(spark, name)
    return spark.catalog.createTable(name, path=path, source=fmt, schema=schema)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish a query over stored tables as a view that every session on the catalog can read.

    The catalog keeps the query's text, no rows, so the view shows what its tables hold when it is
    read.  An older view or table entry of that name is replaced.
    """
    if "." in name:
        ensure_schema(spark, name.split(".", 1)[0])
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        drop_entry(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
