"""Writers and readers for published tables and document collections.

Tables are replaced, never appended to, unless a job is explicitly an
append; a replaced relational table keeps its definition (truncate and
refill). Catalog tables give the same behaviour without an external
database; JDBC targets use Spark's JDBC writer with the same modes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as read back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def read_table_or_none(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None
) -> DataFrame | None:
    """The table at ``path``, or None when nothing was published there yet."""
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        # Anything else, such as an unreadable file, must not pass for an empty table.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def document_overwrite(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Replace a document collection, keeping nested structs and maps (JSON, Parquet or a connector)."""
    df.write.mode("overwrite").format(fmt).save(path)


def document_scan(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    return spark.read.format(fmt).load(path)


def catalog_table_refresh(spark: SparkSession, df: DataFrame, table: str, location: str) -> DataFrame:
    """Empty and refill a catalog table, creating it with ``df``'s schema when absent.

    The definition (columns, types, location) is kept across refreshes; the
    refreshed table is returned as read back from the catalog.
    """
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=df.schema)
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = "id",
    lower_bound: int = 1,
    upper_bound: int = 1,
    partitions: int = 1,
) -> DataFrame:
    """Read a relational table, split on a numeric column when bounds are given."""
    if partition_column and partitions > 1:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Drop and recreate the table from ``df``'s schema, then fill it."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def jdbc_refresh(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Empty and refill the table, keeping its definition and grants."""
    df.write.option("truncate", True).jdbc(url, table, mode="overwrite", properties=properties)
