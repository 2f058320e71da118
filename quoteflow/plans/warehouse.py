"""Warehouse jobs: loaders, the industry report and bar lookups."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import audit as au
from quoteflow.operators import forecast as fc
from quoteflow.operators import holders as hd
from quoteflow.operators import indicators as it
from quoteflow.operators import industry as ind
from quoteflow.operators import lookup as lk
from quoteflow.operators import valuation as va
from quoteflow.operators import warehouse as wh
from quoteflow.schemas import WAREHOUSE_TABLES
from quoteflow.session import new_work_dir
from quoteflow.sources import feeds
from quoteflow.sources import files
from quoteflow.sources import serving as st
from quoteflow.sources import warehouse as store
from quoteflow.sources.tables import read_table


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars, one per symbol and date, with a positive close and volume."""
    return wh.valid_bars(read_table(spark, data_dir, "daily_quote"))


def latest_company_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's row from its latest snapshot."""
    return wh.latest_company_info(read_table(spark, data_dir, "company_info"))


def enrich_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bars with their company's latest name and industry."""
    return ind.enrich_bars(read_table(spark, data_dir, "daily_quote"),
                           read_table(spark, data_dir, "company_info"))


def industry_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and trade date: mean change and total traded amount."""
    return ind.industry_daily_change(enrich_bars(spark, data_dir))


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and symbol: mean change and total volume."""
    return ind.stock_performance(enrich_bars(spark, data_dir))


def price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid bar marked as a rise or not against the previous valid bar."""
    return ind.price_direction(enrich_bars(spark, data_dir))


def longest_up_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's longest run of rising bars and whether it ever rose."""
    return ind.longest_up_streak(price_direction(spark, data_dir))


def top_stocks_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stocks with the highest mean change per industry, ties sharing a rank."""
    return ind.top_stocks_per_industry(stock_performance(spark, data_dir))


def load_financial_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current quarterly figures per company and period; rows without a readable period go to a quarantine table below the work folder."""
    rows = read_table(spark, data_dir, "financial_indicators")
    wh.financial_indicator_rejects(rows).write.parquet(new_work_dir(spark, "indicator-rejects"))
    return wh.load_financial_indicators(rows)


def load_industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One industry index row per industry and trade date."""
    return wh.load_industry_index(read_table(spark, data_dir, "industry_index"))


def load_shareholder_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top holders from the newest publication per company and report date."""
    return wh.load_shareholder_structure(read_table(spark, data_dir, "shareholder_structure"))


REPORT_OUTPUTS = ("industry_daily_change", "consecutive_up_days", "top3_stocks")


def write_industry_report(daily_quote: DataFrame, company_info: DataFrame, out_root: str) -> None:
    """Write the three report outputs under ``out_root``, replacing earlier runs.

    The enriched bars feed all three branches, so they are persisted once
    instead of being recomputed per output.
    """
    enriched = ind.enrich_bars(daily_quote, company_info).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        perf = ind.stock_performance(enriched)
        outputs = {
            "industry_daily_change": ind.industry_daily_change(enriched),
            "consecutive_up_days": ind.longest_up_streak(ind.price_direction(enriched)),
            "top3_stocks": ind.top_stocks_per_industry(perf),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    finally:
        enriched.unpersist()


def read_industry_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Row counts of the three written report outputs."""
    counts = [spark.read.parquet(f"{out_root}/{name}")
              .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("output"), "row_count")
              for name in REPORT_OUTPUTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def industry_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The warehouse batch report: writes three outputs and returns their row counts."""
    out_root = out_root or new_work_dir(spark, "industry_report")
    write_industry_report(read_table(spark, data_dir, "daily_quote"),
                          read_table(spark, data_dir, "company_info"), out_root)
    return read_industry_report(spark, out_root)


BAR_COLUMNS = ["stock_code", "trade_date", "opening_price", "closing_price", "highest_price",
               "lowest_price", "trading_volume", "trading_amount", "change_percent"]


def quotes_on_date(spark: SparkSession, data_dir: str, date: str | _dt.date | None = None,
                   stock_code: str | None = None) -> DataFrame:
    """Daily bars of one trade date (default: the latest present), optionally one symbol."""
    bars = wh.daily_bars(read_table(spark, data_dir, "daily_quote"))
    return lk.quotes_on_date(bars, date, stock_code).select(*BAR_COLUMNS)


def symbol_history(spark: SparkSession, data_dir: str, stock_code: str | None = None,
                   start_date=None, end_date=None, limit: int = 100) -> DataFrame:
    """One symbol's bars newest first; without a symbol, the smallest code present."""
    bars = wh.daily_bars(read_table(spark, data_dir, "daily_quote"))
    return lk.symbol_history(bars, stock_code, start_date, end_date, limit).select(*BAR_COLUMNS)


def history_csv_export(spark: SparkSession, data_dir: str, path: str | None = None,
                       days: int = 30) -> DataFrame:
    """Export each symbol's latest ``days`` bars as history CSV and read the file back."""
    path = path or new_work_dir(spark, "history_csv")
    bars = wh.daily_bars(read_table(spark, data_dir, "daily_quote"))
    companies = wh.latest_company_info(read_table(spark, data_dir, "company_info"))
    files.write_history_csv(files.history_rows(bars, companies, days), path)
    return files.read_history_csv(spark, path)


def register_warehouse(spark: SparkSession, data_dir: str, root: str | None = None,
                       database: str | None = None) -> DataFrame:
    """Store the five warehouse tables partitioned by dt, declare them, count rows per dt."""
    root = root or new_work_dir(spark, "warehouse")
    database = database or "wh_" + root.rstrip("/").rsplit("-", 1)[-1]
    tables = {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    return store.register_warehouse(spark, tables, root, database)


PROFILED_TABLES = ("tick_stream", "quote_feed", "json_quotes", "watchlist", "company_info",
                   "daily_quote", "financial_indicators", "industry_index", "shareholder_structure")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and stored column names of every input table."""
    tables = {name: spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
              for name in PROFILED_TABLES}
    return files.table_profile(tables)


def valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bar with the company figures that were public on that day."""
    return va.valuation_history(read_table(spark, data_dir, "daily_quote"), read_table(spark, data_dir, "financial_indicators"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each forecasting rule over every symbol's past bars."""
    return fc.forecast_backtest(valid_bars(spark, data_dir))


def industry_relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess, days ahead and sensitivity of each stock against its industry's index."""
    return ind.industry_relative_performance(enrich_bars(spark, data_dir), load_industry_index(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number of delivered items per source, day and outcome.

    Every item is kept with its outcome in a table partitioned by outcome, so
    the folders other than ``accepted`` and ``redelivery`` are the quarantine.
    """
    path = path or new_work_dir(spark, "ingest-audit")
    tables = [read_table(spark, data_dir, t) for t in ("tick_stream", "quote_feed", "json_quotes", "watchlist", "financial_indicators")]
    au.delivered_items(*tables).write.partitionBy("outcome").parquet(path)
    return au.audit(spark.read.schema(au.ITEMS_SCHEMA).parquet(path))


def end_of_day_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the captured feed as daily bars in the warehouse table ``daily_quote`` below ``root``; return the table.

    Each bar keeps the version of its record, so captures can be loaded late,
    in any order or again. Only the dates loaded are rewritten.
    """
    path = f"{(root or new_work_dir(spark, 'end-of-day')).rstrip('/')}/{st.CLOSING_BARS.name}.parquet"
    st.create_table(spark, path, st.CLOSING_BARS)
    st.upsert(spark, path, st.CLOSING_BARS, wh.closing_bars(feeds.decode_delimited_quotes(read_table(spark, data_dir, "quote_feed"))))
    return st.read_stored(spark, path, st.CLOSING_BARS).select(*st.CLOSING_BARS.columns)


def holder_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and stake values of every large shareholder."""
    return hd.holder_portfolios(load_shareholder_structure(spark, data_dir), valid_bars(spark, data_dir))


def holder_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large shareholders that entered, left or changed their stake, report by report."""
    return hd.holder_changes(load_shareholder_structure(spark, data_dir))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages and MACD lines of every stock's daily closes."""
    return it.technical_indicators(valid_bars(spark, data_dir))
