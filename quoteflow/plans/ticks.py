"""Jobs over the quote topic, in batch: decoding, filters, histories and forecasts.

The typed ticks are the decoded messages with redeliveries dropped, exactly
what the streaming ingest appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import clean as cl
from quoteflow.operators import forecast as fc
from quoteflow.operators import history as hs
from quoteflow.operators import lookup as lk
from quoteflow.plans.live import latest_snapshot
from quoteflow.session import new_work_dir
from quoteflow.sources import feeds
from quoteflow.sources.tables import read_table


def read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks, one per delivered message, redeliveries kept; undecodable messages go to a quarantine table below the work folder."""
    messages = read_table(spark, data_dir, "tick_stream")
    feeds.tick_rejects(messages).write.parquet(new_work_dir(spark, "tick-rejects"))
    return feeds.decode_ticks(messages)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks without redeliveries."""
    return feeds.ingest_ticks(read_table(spark, data_dir, "tick_stream"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with price, volume, amount and change percent all present."""
    return cl.drop_missing(ticks(spark, data_dir))


def positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with a positive price."""
    return cl.positive_price(ticks(spark, data_dir)).select("seq", "stock_code", "price")


def positive_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with a positive volume."""
    return cl.positive_volume(ticks(spark, data_dir)).select("seq", "stock_code", "volume")


def attach_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every traded symbol."""
    return lk.attach_name(ticks(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def restrict_to_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of watch-list symbols."""
    return (lk.restrict_to_watchlist(ticks(spark, data_dir), read_table(spark, data_dir, "watchlist"))
            .select("seq", "stock_code", "ts", "price"))


def recent_history(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Each symbol's latest ``n`` valid ticks."""
    return hs.recent_history(ticks(spark, data_dir), n)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """History prices scaled to [0, 1] per symbol."""
    return hs.minmax_scale(recent_history(spark, data_dir))


def training_windows(spark: SparkSession, data_dir: str, w: int = 60) -> DataFrame:
    """Per-symbol training examples of ``w`` scaled prices and a label."""
    return hs.training_windows(minmax_scale(spark, data_dir), w)


def volatility_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast confidence from return volatility per symbol."""
    return hs.volatility_confidence(recent_history(spark, data_dir))


def trend_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent price trend per symbol."""
    return hs.trend_factor(recent_history(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each symbol's recent history."""
    return hs.history_summary(recent_history(spark, data_dir))


def forecast_trend(spark: SparkSession, data_dir: str, days: int = 5, seed: int = 0,
                   noise: bool = True, as_of=None) -> DataFrame:
    """Trend-plus-noise forecast from each symbol's history."""
    return fc.forecast_trend(recent_history(spark, data_dir), days, seed, noise, as_of)


def forecast_all(spark: SparkSession, data_dir: str, days: int = 5, seed: int = 0,
                 noise: bool = True) -> DataFrame:
    """Every symbol's forecast, trend first, compound as the per-symbol fallback."""
    return fc.forecast_all(recent_history(spark, data_dir), latest_snapshot(spark, data_dir),
                           read_table(spark, data_dir, "watchlist"), days, seed, noise)


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks encoded as topic messages keyed by the exchange-suffixed code."""
    return feeds.encode_ticks(ticks(spark, data_dir))


def newest_tick_time(spark: SparkSession, data_dir: str):
    """The newest tick time, as a scalar subquery column."""
    return ticks(spark, data_dir).select(F.max("ts")).scalar()
