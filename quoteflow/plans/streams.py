"""Streaming jobs over the input tables, run until the available input is drained.

Each job keeps its tables and checkpoints below a root folder (a fresh
folder under ``spark.checkpoint.dir`` by default) and returns its result
table once the stream has caught up. In production the same functions run
with a processing-time trigger instead of ``availableNow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import forecast as fc
from quoteflow.operators import lstm
from quoteflow.operators.history import recent_history
from quoteflow.plans.live import latest_snapshot
from quoteflow.session import new_work_dir
from quoteflow.sources import feeds
from quoteflow.sources import serving as st
from quoteflow.sources import versioned
from quoteflow.sources.tables import read_table, stream_table
from quoteflow.streaming import live_feed as lf
from quoteflow.streaming import ticks as tk
from quoteflow.streaming.common import AVAILABLE_NOW
from quoteflow.streaming.service import Service


def live_feed_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                     trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Stream the captured feed into the serving tables; return the latest-quote table."""
    layout = lf.LiveFeedLayout(root or new_work_dir(spark, "live_feed"))
    lf.start_live_feed(spark, stream_table(spark, data_dir, "quote_feed"), layout, trigger)
    return st.read_serving(spark, layout.serving, "stock_realtime")


def analyze_snapshots(spark: SparkSession, data_dir: str, root: str | None = None,
                      trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Stream the captured feed; return each cleaned snapshot's combined statistics record."""
    layout = lf.LiveFeedLayout(root or new_work_dir(spark, "snapshot_analysis"))
    lf.start_snapshot_analysis(spark, stream_table(spark, data_dir, "quote_feed"), layout, trigger)
    return lf.read_snapshot_statistics(spark, layout)


def exchange_statistics_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                               trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Stream the captured feed; return the exchange breakdown of every poll from its table."""
    layout = lf.LiveFeedLayout(root or new_work_dir(spark, "exchange_statistics"))
    lf.start_snapshot_analysis(spark, stream_table(spark, data_dir, "quote_feed"), layout, trigger)
    return lf.read_exchange_statistics(spark, layout)


def quote_history_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                         trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Stream the captured feed; return each symbol's newest 200 cleaned quotes."""
    layout = lf.LiveFeedLayout(root or new_work_dir(spark, "quote_history"))
    lf.start_snapshot_analysis(spark, stream_table(spark, data_dir, "quote_feed"), layout, trigger)
    return lf.read_quote_history(spark, layout)


def _ingested(spark: SparkSession, data_dir: str, root: str | None, name: str,
              trigger: str | None) -> tk.TickLayout:
    layout = tk.TickLayout(root or new_work_dir(spark, name))
    tk.start_tick_ingest(spark, stream_table(spark, data_dir, "tick_stream"), layout, trigger)
    return layout


def tick_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                       trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Stream the quote topic into the tick table; return the appended ticks."""
    layout = _ingested(spark, data_dir, root, "tick_ingest", trigger)
    return tk.read_ticks(spark, layout)


def rolling_history_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                           n: int = 200, trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Ingest the topic, then keep each symbol's latest ``n`` ticks."""
    layout = _ingested(spark, data_dir, root, "rolling_history", trigger)
    tk.start_rolling_history(spark, layout, n, trigger)
    return tk.read_history(spark, layout, n)


def intraday_bars_stream(spark: SparkSession, data_dir: str, root: str | None = None, minutes: int = 5,
                         trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Ingest the topic, then keep price bars of ``minutes`` per symbol."""
    layout = _ingested(spark, data_dir, root, "intraday_bars", trigger)
    tk.start_intraday_bars(spark, layout, minutes, trigger)
    return tk.read_bars(spark, layout)


def market_statistics_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                             trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Ingest the topic, then maintain market statistics per trade date."""
    layout = _ingested(spark, data_dir, root, "market_statistics", trigger)
    tk.start_market_statistics(spark, layout, trigger)
    return tk.read_market_statistics(spark, layout)


def train_lstm(spark: SparkSession, data_dir: str, model_path: str | None = None,
               cfg: lstm.LSTMConfig = lstm.LSTMConfig()) -> DataFrame:
    """Fit every symbol's model from its 200-point history, write the model table, return statuses."""
    model_path = model_path or new_work_dir(spark, "lstm_models")
    history = _history(spark, data_dir)
    versioned.replace_table(lstm.train_models(history, cfg), model_path)
    return lstm.training_status(history, cfg)


def forecast_lstm(spark: SparkSession, data_dir: str, model_path: str | None = None,
                  days: int = 5, cfg: lstm.LSTMConfig = lstm.LSTMConfig()) -> DataFrame:
    """Train (unless a model table is given) and forecast every symbol recursively."""
    history = _history(spark, data_dir)
    if model_path is None:
        model_path = new_work_dir(spark, "lstm_models")
        versioned.replace_table(lstm.train_models(history, cfg), model_path)
    models = versioned.read_table(spark, model_path, lstm.MODEL_SCHEMA)
    return lstm.forecast_lstm(models, history, days, cfg)


def _history(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return recent_history(feeds.ingest_ticks(read_table(spark, data_dir, "tick_stream")), n)


STATUS_SCHEMA = "stock_code string, success boolean, message string, data_points int"


def _train(history: DataFrame, layout: tk.TickLayout, cfg: lstm.LSTMConfig, tasks: int | None = None) -> None:
    """Fit every symbol's model from its history and replace the model and status tables."""
    versioned.replace_table(lstm.train_models(history, cfg, tasks), layout.path("models"))
    versioned.replace_table(lstm.training_status(history, cfg), layout.path("training_status"))


def _ingest_and_train(spark: SparkSession, data_dir: str, topic: tk.TickLayout, every: float, cfg: lstm.LSTMConfig,
                      feed: lf.LiveFeedLayout | None = None) -> DataFrame:
    """Read the inputs while models are trained every so many seconds; return the statuses of a last round on all of it.

    Meanwhile training takes half of the cores, as its long tasks would keep
    the streams waiting for all of a round. A round that is still running when
    the inputs have been read is broken off. Its batch is then repeated without
    training, and the last round trains once, on the complete histories.
    """
    half = max(1, spark.sparkContext.defaultParallelism // 2)
    statuses = topic.path("training_status")
    parts = {"ticks": tk.start_tick_ingest(spark, stream_table(spark, data_dir, "tick_stream"), topic, "0 seconds", wait=False)}
    with Service(**parts) as service:
        if feed:
            parts["feed"] = service.streams["feed"] = lf.start_live_feed(
                spark, stream_table(spark, data_dir, "quote_feed"), feed, "0 seconds", wait=False)
        service.streams["training"] = tk.start_retraining(
            spark, topic, lambda history, _: _train(history, topic, cfg, half), f"{every} seconds", wait=False)
        service.read_all(*parts)
    # Statuses of older histories are void; a restart that finds none trains, too.
    none = spark.createDataFrame([], STATUS_SCHEMA)
    tk.start_retraining(spark, topic, lambda *_: versioned.replace_table(none, statuses), AVAILABLE_NOW)
    versioned.create_table(spark, statuses, STATUS_SCHEMA)
    if versioned.read_table(spark, statuses, STATUS_SCHEMA).isEmpty():
        _train(tk.read_history(spark, topic, name="retrain_history"), topic, cfg)
    return versioned.read_table(spark, statuses, STATUS_SCHEMA)


def retrain_stream(spark: SparkSession, data_dir: str, root: str | None = None, every: float = 300,
                   cfg: lstm.LSTMConfig = lstm.LSTMConfig()) -> DataFrame:
    """Ingest the topic and refit every symbol's model each ``every`` seconds meanwhile; return the last statuses."""
    return _ingest_and_train(spark, data_dir, tk.TickLayout(root or new_work_dir(spark, "retrain")), every, cfg)


def live_service(spark: SparkSession, data_dir: str, root: str | None = None, every: float = 300,
                 cfg: lstm.LSTMConfig = lstm.LSTMConfig()) -> DataFrame:
    """Run quote feed, tick topic and model training side by side until the inputs are read.

    Returns each symbol's latest quote beside the status of its model.
    """
    root = root or new_work_dir(spark, "live_service")
    feed, topic = lf.LiveFeedLayout(f"{root}/feed"), tk.TickLayout(f"{root}/topic")
    status = _ingest_and_train(spark, data_dir, topic, every, cfg, feed)
    quotes = st.read_serving(spark, feed.serving, "stock_realtime").select("stock_code", "stock_name", "price", "change_percent", "update_time")
    return quotes.join(status.select("stock_code", "data_points", "success"), "stock_code", "full_outer")


def tick_publish(spark: SparkSession, data_dir: str, root: str | None = None,
                 trigger: str | None = AVAILABLE_NOW) -> DataFrame:
    """Ingest the topic, then publish the typed ticks as JSON messages keyed by suffixed code.

    Publishes to a Parquet message folder below ``root``; pass a Kafka sink to
    ``streaming.ticks.start_tick_publish`` to publish to a broker instead.
    """
    layout = _ingested(spark, data_dir, root, "tick_publish", trigger)
    tk.start_tick_publish(spark, layout, trigger=trigger)
    return tk.read_published(spark, layout)


def forecast_auto(spark: SparkSession, data_dir: str, model_path: str | None = None, days: int = 5,
                  seed: int = 0, noise: bool = True,
                  cfg: lstm.LSTMConfig = lstm.LSTMConfig()) -> DataFrame:
    """Every symbol's forecast: its recurrent model first, then the trend, then the compound forecast."""
    history = _history(spark, data_dir)
    preferred = forecast_lstm(spark, data_dir, model_path, days, cfg)
    return fc.forecast_all(history, latest_snapshot(spark, data_dir),
                           read_table(spark, data_dir, "watchlist"), days, seed, noise, preferred)
