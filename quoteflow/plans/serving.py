"""Serving-table jobs: create, upsert, publish forecasts, look up and back up.

The upsert jobs merge into stored tables below a serving root. The lookup
jobs need only a table's current content: given a ``root`` they read the stored
table there; without one they compute what a single load of the inputs would
store, which is the newest update per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import clean as cl
from quoteflow.operators import lookup as lk
from quoteflow.operators import market as mk
from quoteflow.operators import serving as sv
from quoteflow.plans import ticks as pt
from quoteflow.session import new_work_dir
from quoteflow.sources import feeds
from quoteflow.sources import files
from quoteflow.sources import serving as st
from quoteflow.sources.tables import read_table


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.decode_delimited_quotes(read_table(spark, data_dir, "quote_feed"))


def snapshot_statistics(decoded: DataFrame) -> DataFrame:
    """Statistics, breadth and movers of each cleaned poll, as one record per poll."""
    return mk.snapshot_statistics(cl.clean_quotes(cl.snapshot_quotes(decoded)))


def _current(table: str, updates: DataFrame, written: list[str] | None = None) -> DataFrame:
    t = st.SERVING_TABLES[table]
    cols = written or [c for c in t.columns if c not in t.keys]
    newest = st.newest_per_key(updates, list(t.keys), cols)
    return newest.select(*[c if c in newest.columns else F.lit(None).alias(c) for c in t.columns])


def company_table(decoded: DataFrame) -> DataFrame:
    """The company table as one load of the feed records leaves it."""
    t = st.SERVING_TABLES["stock_company_info"]
    cur = _current("stock_company_info", sv.company_updates(decoded), sv.COMPANY_WRITTEN)
    return cur.select(*[F.col(c).cast(t.schema[c].dataType) for c in t.columns])


def realtime_table(decoded: DataFrame) -> DataFrame:
    """The latest-quote table as one load of the feed records leaves it."""
    return _current("stock_realtime", sv.realtime_updates(decoded))


def statistics_table(decoded: DataFrame) -> DataFrame:
    """The daily statistics table as one load of the feed records leaves it."""
    return _current("daily_statistics", sv.statistics_updates(snapshot_statistics(decoded)))


def _root(spark: SparkSession, root: str | None) -> str:
    root = root or new_work_dir(spark, "serving")
    st.create_serving_tables(spark, root)
    return root


def create_serving_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the five keyed serving tables if absent, load them from the inputs, describe them.

    Creating is idempotent: existing tables keep their rows. The description
    lists each table's key, columns and partition column with its row count
    after the load.
    """
    root = root or new_work_dir(spark, "serving")
    described = st.create_serving_tables(spark, root)
    build_serving_tables(spark, data_dir, root)
    counts = None
    for name in st.SERVING_TABLES:
        c = (st.read_serving(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return described.join(counts, "table_name")


def _upsert(spark, root, name, updates, written=None) -> DataFrame:
    t = st.SERVING_TABLES[name]
    st.upsert(spark, st.table_path(root, name), t, updates, written)
    return st.read_serving(spark, root, name)


def upsert_company(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every feed record's name and exchange into the company table."""
    root = _root(spark, root)
    return _upsert(spark, root, "stock_company_info", sv.company_updates(_decoded(spark, data_dir)),
                   sv.COMPANY_WRITTEN)


def upsert_daily_quote(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every tick into the daily quote table; the day's newest tick wins."""
    root = _root(spark, root)
    return _upsert(spark, root, "stock_daily_quote", sv.daily_quote_updates(pt.ticks(spark, data_dir)))


def upsert_realtime(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every feed record into the latest-quote table."""
    root = _root(spark, root)
    return _upsert(spark, root, "stock_realtime", sv.realtime_updates(_decoded(spark, data_dir)))


def upsert_statistics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge each cleaned poll's statistics into the table keyed by date; the last poll wins."""
    root = _root(spark, root)
    stats = snapshot_statistics(_decoded(spark, data_dir))
    return _upsert(spark, root, "daily_statistics", sv.statistics_updates(stats))


def forecast_publish(spark: SparkSession, data_dir: str, root: str | None = None, days: int = 5,
                     seed: int = 0, noise: bool = True) -> DataFrame:
    """Forecast every symbol and upsert the flattened steps into the prediction table."""
    root = _root(spark, root)
    # Histories and the newest tick time both read the decoded ticks.
    with st.computed_once(pt.ticks(spark, data_dir)):
        nested = pt.forecast_all(spark, data_dir, days, seed, noise)
        created = pt.newest_tick_time(spark, data_dir)
        return _upsert(spark, root, "stock_prediction", sv.prediction_updates(nested, created))


def _realtime(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    return st.read_serving(spark, root, "stock_realtime") if root else realtime_table(_decoded(spark, data_dir))


def _company(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    return st.read_serving(spark, root, "stock_company_info") if root else company_table(_decoded(spark, data_dir))


def realtime_quotes(spark: SparkSession, data_dir: str, stock_code: str | None = None, root: str | None = None) -> DataFrame:
    """The latest-quote table, or one symbol's row."""
    return lk.realtime_quotes(_realtime(spark, data_dir, root), stock_code).select(
        "stock_code", "stock_name", "price", "change_percent", "volume", "market_cap", "update_time")


def statistics_on_date(spark: SparkSession, data_dir: str, date=None, root: str | None = None) -> DataFrame:
    """The stored statistics row of a date (default: the latest stored date)."""
    table = st.read_serving(spark, root, "daily_statistics") if root else statistics_table(_decoded(spark, data_dir))
    day = date if date is not None else table.select(F.max("stat_date")).scalar()
    return lk.statistics_on_date(table, day).select(
        "stat_date", "total_stocks", "avg_close_price", "avg_change_percent", "up_count",
        "down_count", "flat_count", "top_growth_stock", "bottom_growth_stock")


def search_company(spark: SparkSession, data_dir: str, text: str = "农", root: str | None = None) -> DataFrame:
    """Latest quotes of companies whose name contains ``text`` (default: the character for farming)."""
    return lk.search_company(_realtime(spark, data_dir, root), _company(spark, data_dir, root), text).select(
        "stock_code", "stock_name", "price", "change_percent", "volume", "update_time")


def stock_list(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Code, name and exchange of every company, ordered by code."""
    return lk.stock_list(_company(spark, data_dir, root))


def build_serving_tables(spark: SparkSession, data_dir: str, root: str) -> None:
    """Fill all five serving tables below ``root`` from the input tables."""
    st.create_serving_tables(spark, root)
    # All five tables are built from feed and ticks decoded once.
    with st.computed_once(_decoded(spark, data_dir)) as decoded, st.computed_once(pt.ticks(spark, data_dir)) as tick_rows:
        loads = {
            "stock_company_info": (sv.company_updates(decoded), sv.COMPANY_WRITTEN),
            "stock_daily_quote": (sv.daily_quote_updates(tick_rows), None),
            "stock_realtime": (sv.realtime_updates(decoded), None),
            "stock_prediction": (sv.prediction_updates(pt.forecast_all(spark, data_dir),
                                                       pt.newest_tick_time(spark, data_dir)), None),
            "daily_statistics": (sv.statistics_updates(snapshot_statistics(decoded)), None),
        }
        for name, (updates, written) in loads.items():
            st.upsert(spark, st.table_path(root, name), st.SERVING_TABLES[name], updates, written)


def backup_tables(spark: SparkSession, data_dir: str, root: str | None = None,
                  backup_root: str | None = None, run_time: _dt.datetime | None = None) -> DataFrame:
    """Build the serving tables, then dump each non-empty one as gzip CSV with a header."""
    root = root or new_work_dir(spark, "serving")
    build_serving_tables(spark, data_dir, root)
    tables = {name: st.read_serving(spark, root, name) for name in st.SERVING_TABLES}
    backup_root = backup_root or new_work_dir(spark, "backups")
    return files.backup_tables(spark, tables, backup_root, run_time or _dt.datetime.now(), st.row_versions(spark, root))


def restore_backup(spark: SparkSession, data_dir: str, root: str | None = None, backup_root: str | None = None) -> DataFrame:
    """Restore all serving tables from the newest backup; return the latest-quote table.

    Without a ``backup_root`` the tables are first built from the inputs and backed up.
    """
    root = root or new_work_dir(spark, "serving")
    if backup_root is None:
        backup_root = new_work_dir(spark, "backups")
        backup_tables(spark, data_dir, root, backup_root)
    st.restore_tables(spark, files.newest_backup(spark, backup_root), root)
    return st.read_serving(spark, root, "stock_realtime")
