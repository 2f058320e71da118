"""Jobs over the captured delimited quote feed, in batch.

The snapshot quotes of a poll are the decoded records reduced to one per
symbol and poll. The streaming jobs in ``quoteflow.streaming`` produce the
same results incrementally.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import clean as cl
from quoteflow.operators import forecast as fc
from quoteflow.operators import market as mk
from quoteflow.sources import feeds
from quoteflow.session import new_work_dir
from quoteflow.sources.tables import read_table


def decode_delimited_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote rows from every captured feed response."""
    return feeds.decode_delimited_quotes(read_table(spark, data_dir, "quote_feed"))


def delimited_quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused feed records per capture and reason; their text is kept in a quarantine table below the work folder."""
    path = new_work_dir(spark, "quote-rejects")
    feeds.delimited_quote_rejects(read_table(spark, data_dir, "quote_feed")).write.parquet(path)
    return feeds.delimited_reject_counts(spark.read.parquet(path))


def snapshot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded quote per poll and symbol."""
    return cl.snapshot_quotes(decode_delimited_quotes(spark, data_dir))


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot quotes within three sample deviations of their poll's mean change."""
    return cl.sigma_filter(snapshot_quotes(spark, data_dir)).select(
        "capture_id", "rec_no", "snapshot_ts", "stock_code", "change_percent")


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshot quotes."""
    return cl.clean_quotes(snapshot_quotes(spark, data_dir)).select(*cl.CLEAN_COLUMNS)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: quotes read, removed by each rule, and kept."""
    return cl.cleaning_report(snapshot_quotes(spark, data_dir))


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market statistics of each cleaned poll."""
    return mk.daily_statistics(clean_quotes(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising, falling and unchanged counts of each cleaned poll."""
    return mk.market_breadth(clean_quotes(spark, data_dir))


def extreme_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst mover of each cleaned poll."""
    return mk.extreme_movers(clean_quotes(spark, data_dir))


def exchange_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned poll and exchange: counts, ranges and totals."""
    return mk.exchange_statistics(clean_quotes(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard summary of each poll, cleaned when possible, else raw."""
    snap = snapshot_quotes(spark, data_dir)
    return mk.market_overview(snap, cl.clean_quotes(snap))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest gainers of each poll, uncleaned."""
    return mk.top_gainers(snapshot_quotes(spark, data_dir))


def top_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest market capitalisations of each poll, uncleaned."""
    return mk.top_market_cap(snapshot_quotes(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quotes of the newest poll that returned any."""
    poll = feeds.newest_poll(read_table(spark, data_dir, "quote_feed"))
    return mk.latest_snapshot(cl.snapshot_quotes(feeds.decode_delimited_quotes(poll)))


def changed_quotes(spark: SparkSession, data_dir: str, include_ts: bool = False) -> DataFrame:
    """Each symbol's quote whenever it differs from the symbol's previous one."""
    return mk.changed_quotes(snapshot_quotes(spark, data_dir), include_ts)


def forecast_compound(spark: SparkSession, data_dir: str, days: int = 5, seed: int = 0,
                      noise: bool = True) -> DataFrame:
    """Compound-change forecast from the newest poll."""
    return fc.forecast_compound(latest_snapshot(spark, data_dir), days, seed, noise)


def forecast_fixed_factor(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Fixed-factor heuristic forecast from the newest poll."""
    return fc.forecast_fixed_factor(latest_snapshot(spark, data_dir), days)


def forecast_on_date(spark: SparkSession, data_dir: str, stock_code: str | None = None,
                     date: str | _dt.date | None = None, days: int = 5) -> DataFrame:
    """One symbol's fixed-factor step on a date, or its available dates.

    Without arguments: the smallest code of the newest poll, two days after
    that poll's date.
    """
    snap = latest_snapshot(spark, data_dir)
    fixed = fc.forecast_fixed_factor(snap, days)
    if stock_code is None:
        stock_code = snap.select(F.min("stock_code")).scalar()
        code_col = stock_code
    else:
        code_col = F.lit(stock_code)
    day = (F.lit(_dt.date.fromisoformat(date) if isinstance(date, str) else date)
           if date is not None else F.date_add(snap.select(F.max(F.to_date("snapshot_ts"))).scalar(), 2))
    return fc.forecast_on_date(fixed, code_col, day)


def json_quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of watch-list symbols decoded from captured JSON responses."""
    return feeds.decode_json_quotes(read_table(spark, data_dir, "json_quotes"),
                                    read_table(spark, data_dir, "watchlist"))


def json_quote_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode captured JSON responses, quarantine refused rows, write the price table.

    Returns the price table read back. Responses stored twice stay separate
    rows, keyed by their capture id.
    """
    root = (root or new_work_dir(spark, "json_quotes")).rstrip("/")
    quotes = read_table(spark, data_dir, "json_quotes")
    watchlist = read_table(spark, data_dir, "watchlist")
    feeds.json_quote_rejects(quotes, watchlist).write.mode("overwrite").parquet(f"{root}/quarantine")
    feeds.decode_json_quotes(quotes, watchlist).write.mode("overwrite").parquet(f"{root}/prices")
    return spark.read.parquet(f"{root}/prices")
