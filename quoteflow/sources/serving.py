"""Keyed serving tables on Parquet, and the set-based upsert that maintains them.

Each table has a key and is stored with three hidden version columns
``(version_ts, version_seq, version_sub)``. An upsert reduces its updates to
the newest per key, merges them with the stored rows of the touched
partitions only, and refuses any update older than the stored row. So
upserts are idempotent, and batches applied in any order give the same
table; late or replayed data can never replace newer data.

Parquet has no MERGE statement and a job must not overwrite what it is
reading. A partitioned table therefore first checkpoints the merged partitions
to the shared checkpoint folder, which cuts the read from the plan, and then
replaces exactly the partitions they cover. Any other table is replaced as a
whole in one atomic step (see ``versioned``).
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow import schemas
from quoteflow.sources import files
from quoteflow.sources import versioned

VERSION_COLUMNS = ["version_ts", "version_seq", "version_sub"]
_VERSION_FIELDS = [T.StructField("version_ts", schemas.TS), T.StructField("version_seq", schemas.L),
                   T.StructField("version_sub", schemas.L)]


@dataclass(frozen=True)
class ServingTable:
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + _VERSION_FIELDS)


SERVING_TABLES = {
    t.name: t for t in [
        ServingTable("stock_company_info", schemas.STOCK_COMPANY_INFO, ("stock_code",)),
        ServingTable("stock_daily_quote", schemas.STOCK_DAILY_QUOTE, ("stock_code", "trade_date"),
                     "trade_date"),
        ServingTable("stock_realtime", schemas.STOCK_REALTIME, ("stock_code",)),
        ServingTable("stock_prediction", schemas.STOCK_PREDICTION, ("stock_code", "predict_date"),
                     "predict_date"),
        ServingTable("daily_statistics", schemas.DAILY_STATISTICS, ("stat_date",)),
    ]
}


#: Daily bars in the layout of the warehouse, which the batch jobs read.
CLOSING_BARS = ServingTable("daily_quote", schemas.DAILY_QUOTE, ("stock_code", "trade_date"), "dt")


def table_path(root: str, name: str) -> str:
    """Where a serving table lies. Tables restored from a backup lie in a folder of their own, which the root names."""
    restored = versioned.in_use(SparkSession.builder.getOrCreate(), root)
    return f"{root.rstrip('/')}/{restored}/{name}" if restored else f"{root.rstrip('/')}/{name}"


def create_table(spark: SparkSession, path: str, table: ServingTable) -> None:
    """Create an empty keyed table at ``path`` unless one exists there already."""
    create_empty(spark, path, table.stored_schema, [table.partition] if table.partition else None)


def create_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the five serving tables below ``root`` if absent; describe them."""
    rows = []
    for t in SERVING_TABLES.values():
        create_table(spark, table_path(root, t.name), t)
        rows.append((t.name, list(t.keys), t.columns, t.partition))
    return spark.createDataFrame(
        rows, "table_name string, key_columns array<string>, column_names array<string>, "
              "partition_column string")


def read_stored(spark: SparkSession, path: str, table: ServingTable) -> DataFrame:
    """The stored rows with their version columns."""
    if table.partition:
        stored = spark.read.schema(table.stored_schema).parquet(path)
    else:
        stored = versioned.read_table(spark, path, table.stored_schema)
    return stored.select(*[f.name for f in table.stored_schema.fields])


def read_serving(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A serving table's public columns."""
    t = SERVING_TABLES[name]
    return read_stored(spark, table_path(root, name), t).select(*t.columns)


@contextmanager
def computed_once(rows: DataFrame):
    """Keep rows that several jobs read, in memory or on disk, until the context is left."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def newest_per_key(updates: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The update with the greatest version per key."""
    best = updates.groupBy(*keys).agg(F.max(F.struct(*VERSION_COLUMNS, *cols)).alias("_u"))
    return best.select(*keys, *[F.col("_u")[c].alias(c) for c in VERSION_COLUMNS + cols])


def merge_updates(stored: DataFrame, updates: DataFrame, keys: list[str], written: list[str],
                  columns: list[str]) -> DataFrame:
    """Stored rows merged with updates, of which there is one per key (see ``newest_per_key``).

    For each key the update wins when its version is not older than the
    stored one; columns the update does not write keep their stored values.
    An incoming null overwrites, unlike ``coalesce``.
    """
    s, n = stored.alias("s"), updates.alias("u")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"u.{k}"))
        cond = c if cond is None else cond & c
    j = s.join(n, cond, "full_outer")
    # Version columns are never null in a stored row or an update, so they
    # tell which side of the outer join is present.
    has_u = F.col(f"u.{VERSION_COLUMNS[1]}").isNotNull()
    has_s = F.col(f"s.{VERSION_COLUMNS[1]}").isNotNull()
    newer = F.struct(*[F.col(f"u.{v}") for v in VERSION_COLUMNS]) >= \
        F.struct(*[F.col(f"s.{v}") for v in VERSION_COLUMNS])
    take = has_u & (~has_s | newer)
    out = []
    for c in columns + VERSION_COLUMNS:
        if c in keys:
            out.append(F.coalesce(F.col(f"u.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in written or c in VERSION_COLUMNS:
            out.append(F.when(take, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return j.select(*out)


def upsert(spark: SparkSession, path: str, table: ServingTable, updates: DataFrame,
           written: list[str] | None = None, skip_empty: bool = True) -> None:
    """Merge ``updates`` (table columns plus version columns) into the table at ``path``.

    Only partitions the updates touch are read and rewritten. An empty batch
    writes nothing; a caller that knows its updates are not empty can pass
    ``skip_empty=False`` to save the check.
    """
    written = written or [c for c in table.columns if c not in table.keys]
    with computed_once(newest_per_key(updates, list(table.keys), written)) as newest:
        if skip_empty and newest.isEmpty():
            return
        stored = read_stored(spark, path, table)
        if table.partition:
            stored = stored.filter(in_partitions(table.partition, newest))
        merged = merge_updates(stored, newest, list(table.keys), written, table.columns)
        if table.partition:
            (merged.checkpoint(eager=True).hint("rebalance", table.partition).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(table.partition).parquet(path))
        else:
            versioned.replace_table(merged, path)


def in_partitions(partition: str, rows: DataFrame) -> Column:
    """Condition that a stored row lies in a partition that ``rows`` touch.

    The partition values (dates, so few) are literals in the condition, which
    lets the scan leave out all other folders.
    """
    values = [v for (v,) in rows.select(partition).distinct().collect()]
    known = F.col(partition).isin([v for v in values if v is not None])
    return known | F.col(partition).isNull() if None in values else known


def create_empty(spark: SparkSession, path: str, schema: T.StructType,
                 partition: list[str] | None = None) -> None:
    """Create an empty Parquet table at ``path`` unless one exists there already."""
    if partition:
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition).parquet(path)
    else:
        versioned.create_table(spark, path, schema)


def replace_groups(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame,
                   groups: DataFrame, group_cols: list[str], partition: str,
                   skip_empty: bool = True) -> None:
    """Replace every stored row of the given groups with ``rows``; read the table with ``read_groups``.

    ``groups`` lists the recomputed groups (for example the snapshots a
    micro-batch touched). ``partition`` must be determined by the group, so
    only partitions holding touched groups are read and rewritten. Each of
    them also gets a blank row, so that one left without groups is rewritten
    too.
    """
    if skip_empty and groups.isEmpty():
        return
    cols = [f.name for f in schema.fields]
    stored = read_groups(spark, path, schema, partition)
    kept = (stored.filter(in_partitions(partition, groups))
            .join(groups.select(*group_cols).distinct(), group_cols, "left_anti"))
    blank = groups.select(partition).distinct().select(
        *[F.col(f.name) if f.name == partition else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    merged = kept.select(*cols).unionByName(rows.select(*cols)).unionByName(blank).checkpoint(eager=True)
    (merged.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))


def read_groups(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> DataFrame:
    """A table kept by ``replace_groups``, without its blank rows."""
    filled = [F.col(f.name).isNotNull() for f in schema.fields if f.name != partition]
    return spark.read.schema(schema).parquet(path).select(*schema.names).filter(reduce(or_, filled))


def row_versions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Key and version of every stored row, which a backup keeps beside the tables."""
    return {name: read_stored(spark, table_path(root, name), t).select(*t.keys, *VERSION_COLUMNS) for name, t in SERVING_TABLES.items()}


def restore_tables(spark: SparkSession, backup: str, root: str) -> None:
    """Make a complete backup folder the content of all serving tables below ``root``.

    The tables are built in a new folder and checked against the backup's list
    of row counts; only then are all of them put into use, in one atomic
    step. If anything is missing or unreadable the job fails and the tables in
    use stay as they are. A table that the backup lacks is restored empty.
    """
    counts = dict(spark.read.parquet(files.backup_listing(backup)).collect())
    folder = f"restored-{uuid.uuid4().hex[:12]}"
    for name, t in SERVING_TABLES.items():
        path = f"{root.rstrip('/')}/{folder}/{name}"
        create_table(spark, path, t)
        if name not in counts:
            continue
        text = files.read_backup(spark, backup, name)
        if text.columns != t.columns:
            raise ValueError(f"the backup of {name} has other columns: {text.columns}")
        rows = text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in t.schema.fields])
        rows = rows.join(spark.read.parquet(files.backup_versions(backup, name)), list(t.keys)).select(*t.stored_schema.names)
        if t.partition:
            rows.hint("rebalance", t.partition).write.mode("append").partitionBy(t.partition).parquet(path)
        else:
            versioned.replace_table(rows, path)
        found = read_stored(spark, path, t).count()
        if found != counts[name]:
            raise ValueError(f"the backup of {name} has {found} rows instead of {counts[name]}")
    versioned.use_folder(spark, root, folder)
