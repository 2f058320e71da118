"""Rows for the serving tables, built from decoded feeds, ticks and statistics.

Each builder returns the table's columns plus the version columns an upsert
compares, so a newer record always wins whatever order batches arrive in.
Stored measures use the serving tables' fixed decimal scales, rounded half
away from zero; a value that does not fit is stored as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.expressions import fit_decimal
from quoteflow.operators.forecast import FORECAST_ALL_SQL
from quoteflow.operators.market import SNAPSHOT_STATISTICS_SQL
from quoteflow.sources.feeds import DECODE_DELIMITED_QUOTES_SQL, TICKS_SQL


def _version(ts, seq, sub=None):
    return [F.col(ts).alias("version_ts") if isinstance(ts, str) else ts.alias("version_ts"),
            (F.col(seq) if isinstance(seq, str) else seq).cast("bigint").alias("version_seq"),
            (F.col(sub) if isinstance(sub, str) else (sub if sub is not None else F.lit(0)))
            .cast("bigint").alias("version_sub")]


def company_updates(decoded: DataFrame) -> DataFrame:
    """Name and exchange per feed record; a missing exchange becomes ``unknown``.

    Industry and listing date are not written, so they keep stored values.
    """
    return decoded.select(
        "stock_code", "stock_name", F.coalesce("market", F.lit("unknown")).alias("market"),
        F.lit(None).cast("string").alias("industry"), F.lit(None).cast("date").alias("listing_date"),
        F.col("snapshot_ts").alias("updated_at"),
        *_version("snapshot_ts", "capture_id", "rec_no"))


COMPANY_WRITTEN = ["stock_name", "market", "updated_at"]


def realtime_updates(decoded: DataFrame) -> DataFrame:
    """Latest-quote rows from decoded, uncleaned feed records."""
    d2 = {"price": "price", "open_price": "open", "high_price": "high", "low_price": "low",
          "prev_close": "prev_close", "change": "change"}
    return decoded.select(
        "stock_code", "stock_name",
        *[fit_decimal(src, 10, 2).alias(dst) for dst, src in d2.items()],
        fit_decimal("change_percent", 10, 4).alias("change_percent"), "volume",
        fit_decimal("amount", 18, 2).alias("amount"),
        fit_decimal("turnover_rate", 10, 4).alias("turnover_rate"),
        fit_decimal("market_cap", 18, 2).alias("market_cap"),
        fit_decimal("pe_ratio", 10, 4).alias("pe_ratio"),
        F.col("snapshot_ts").alias("update_time"),
        *_version("snapshot_ts", "capture_id", "rec_no"))


def daily_quote_updates(ticks: DataFrame) -> DataFrame:
    """Daily rows from ticks: the day's newest tick replaces the stored values whole.

    ``closing_price`` is the tick price and ``prev_close`` is price minus the
    absolute change; values are replaced, never summed.
    """
    return ticks.select(
        "stock_code", "trade_date", fit_decimal("price", 10, 2).alias("closing_price"),
        fit_decimal(F.col("price") - F.col("change"), 10, 2).alias("prev_close"),
        fit_decimal("change", 10, 2).alias("change"),
        fit_decimal("change_percent", 10, 4).alias("change_percent"), "volume",
        fit_decimal("amount", 18, 2).alias("amount"),
        fit_decimal("market_cap", 18, 2).alias("market_cap"), F.col("ts").alias("tick_ts"),
        *_version("ts", "seq"))


def statistics_updates(snapshot_stats: DataFrame) -> DataFrame:
    """Daily statistics rows from per-snapshot statistics; a later snapshot of a date wins."""
    s = snapshot_stats
    return s.select(
        F.to_date("snapshot_ts").alias("stat_date"), F.col("total_stocks").cast("int"),
        fit_decimal("avg_close_price", 10, 2).alias("avg_close_price"), "total_volume",
        fit_decimal("total_amount", 18, 2).alias("total_amount"),
        fit_decimal("avg_change_percent", 10, 4).alias("avg_change_percent"),
        fit_decimal("max_price", 10, 2).alias("max_price"),
        fit_decimal("min_price", 10, 2).alias("min_price"),
        F.col("up_count").cast("int"), F.col("down_count").cast("int"),
        F.col("flat_count").cast("int"), "top_growth_stock",
        fit_decimal("top_growth_value", 10, 4).alias("top_growth_value"), "bottom_growth_stock",
        fit_decimal("bottom_growth_value", 10, 4).alias("bottom_growth_value"),
        *_version("snapshot_ts", F.lit(0)))


def prediction_updates(nested: DataFrame, created_at) -> DataFrame:
    """Flattened forecast steps keyed by symbol and date; ``created_at`` versions the run."""
    steps = nested.select("stock_code", "predictor_type", "current_price",
                          F.inline("predictions"))
    return steps.select(
        "stock_code", F.to_date("date").alias("predict_date"),
        fit_decimal("predicted_price", 10, 2).alias("predicted_price"),
        fit_decimal("confidence", 5, 4).alias("confidence"), "predictor_type",
        fit_decimal("current_price", 10, 2).alias("current_price"),
        created_at.alias("created_at"), *_version(created_at, F.lit(0)))


# Reference SQL (DuckDB dialect) for the serving tables as one load of the
# input tables leaves them.
def _dec(x: str, p: int, s: int) -> str:
    return f"TRY_CAST(round(CAST({x} AS DECIMAL(38,10)), {s}) AS DECIMAL({p},{s}))"


REALTIME_TABLE_SQL = f"""
SELECT stock_code, stock_name, {_dec('price', 10, 2)} AS price, {_dec('open', 10, 2)} AS open_price,
       {_dec('high', 10, 2)} AS high_price, {_dec('low', 10, 2)} AS low_price,
       {_dec('prev_close', 10, 2)} AS prev_close, {_dec('change', 10, 2)} AS change,
       {_dec('change_percent', 10, 4)} AS change_percent, volume, {_dec('amount', 18, 2)} AS amount,
       {_dec('turnover_rate', 10, 4)} AS turnover_rate, {_dec('market_cap', 18, 2)} AS market_cap,
       {_dec('pe_ratio', 10, 4)} AS pe_ratio, snapshot_ts AS update_time
FROM ({DECODE_DELIMITED_QUOTES_SQL})
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY snapshot_ts DESC, capture_id DESC,
                                                           rec_no DESC) = 1
"""

COMPANY_TABLE_SQL = f"""
SELECT stock_code, stock_name, coalesce(market, 'unknown') AS market, NULL::VARCHAR AS industry,
       NULL::DATE AS listing_date, snapshot_ts AS updated_at
FROM ({DECODE_DELIMITED_QUOTES_SQL})
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY snapshot_ts DESC, capture_id DESC,
                                                           rec_no DESC) = 1
"""

STATISTICS_TABLE_SQL = f"""
SELECT CAST(snapshot_ts AS DATE) AS stat_date, total_stocks::INTEGER AS total_stocks,
       {_dec('avg_close_price', 10, 2)} AS avg_close_price, total_volume,
       {_dec('total_amount', 18, 2)} AS total_amount,
       {_dec('avg_change_percent', 10, 4)} AS avg_change_percent,
       {_dec('max_price', 10, 2)} AS max_price, {_dec('min_price', 10, 2)} AS min_price,
       up_count::INTEGER AS up_count, down_count::INTEGER AS down_count,
       flat_count::INTEGER AS flat_count, top_growth_stock,
       {_dec('top_growth_value', 10, 4)} AS top_growth_value, bottom_growth_stock,
       {_dec('bottom_growth_value', 10, 4)} AS bottom_growth_value
FROM ({SNAPSHOT_STATISTICS_SQL})
QUALIFY row_number() OVER (PARTITION BY CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts DESC) = 1
"""

DAILY_QUOTE_TABLE_SQL = f"""
SELECT stock_code, trade_date, {_dec('price', 10, 2)} AS closing_price,
       {_dec('price - change', 10, 2)} AS prev_close, {_dec('change', 10, 2)} AS change,
       {_dec('change_percent', 10, 4)} AS change_percent, volume, {_dec('amount', 18, 2)} AS amount,
       {_dec('market_cap', 18, 2)} AS market_cap, ts AS tick_ts
FROM ({TICKS_SQL})
QUALIFY row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ts DESC, seq DESC) = 1
"""

PREDICTION_TABLE_SQL = f"""
SELECT stock_code, CAST(p.date AS DATE) AS predict_date,
       {_dec('p.predicted_price', 10, 2)} AS predicted_price,
       {_dec('p.confidence', 5, 4)} AS confidence, predictor_type,
       {_dec('current_price', 10, 2)} AS current_price,
       (SELECT max(ts) FROM ({TICKS_SQL})) AS created_at
FROM (SELECT stock_code, predictor_type, current_price, unnest(predictions) AS p
      FROM ({FORECAST_ALL_SQL}))
"""
