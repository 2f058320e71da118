"""The warehouse layout: five tables stored partitioned by ``dt`` and declared in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schemas import INPUT_TABLES, WAREHOUSE_TABLES


def _ddl_columns(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in INPUT_TABLES[name].fields)


def store_partitioned(df: DataFrame, path: str) -> None:
    """Store a warehouse table partitioned by ``dt``, unless it is stored there already."""
    df.hint("rebalance", "dt").write.mode("ignore").partitionBy("dt").parquet(path)


def declare_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Declare the table over its folder if absent, then discover new partition folders."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl_columns(name)}) "
              f"USING parquet PARTITIONED BY (dt) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"`{database}`.`{name}`")


def read_warehouse(spark: SparkSession, root: str, name: str, dates: list[str] | None = None) -> DataFrame:
    """All ``dt`` partitions of one stored warehouse table, with ``dt`` kept as a column.

    Reading the table folder (not a glob below it) keeps the partition
    column; a ``dates`` list becomes a partition filter, so only those
    folders are listed and read.
    """
    df = spark.read.schema(INPUT_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}")
    if dates is not None:
        df = df.filter(F.col("dt").isin(dates))
    return df.select(*INPUT_TABLES[name].names)


def register_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                       database: str = "quote_warehouse") -> DataFrame:
    """Store and declare the five warehouse tables; count rows per table and ``dt``.

    Declaring again when the tables exist changes nothing; partition folders
    added since are found by partition discovery. Filters on ``dt`` prune
    partitions.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        path = f"{root.rstrip('/')}/{name}"
        store_partitioned(tables[name], path)
        declare_table(spark, database, name, path)
        parts.append(spark.table(f"`{database}`.`{name}`").filter(F.col("dt").isNotNull())
                     .groupBy("dt").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "dt", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect): rows per warehouse table and dt.
REGISTER_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, dt, count(*)::BIGINT AS row_count FROM {t} "
    f"WHERE dt IS NOT NULL GROUP BY dt" for t in WAREHOUSE_TABLES)
