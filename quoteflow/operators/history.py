"""Per-symbol price histories and the statistics forecasters derive from them.

A history is a symbol's latest ``n`` valid ticks by (ts, seq), numbered by
``pos`` from 1 (newest). Every operator here partitions by ``stock_code`` and
so reuses the one shuffle that built the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import r2
from quoteflow.sources.feeds import TICKS_SQL

HISTORY_COLUMNS = ["seq", "stock_code", "ts", "price", "pos"]


def _valid_tick() -> Column:
    price, volume = F.col("price"), F.col("volume")
    return F.coalesce((price > 0) & ~F.isnan(price) & (volume > 0), F.lit(False))


def recent_history(ticks: DataFrame, n: int = 200) -> DataFrame:
    """Each symbol's latest ``n`` valid ticks (price > 0, volume > 0) by (ts, seq).

    A late tick takes its place by ``ts``, not by arrival. The row-number
    filter becomes a per-partition group limit ahead of the shuffle, so even a
    symbol holding a large share of all ticks sends at most ``n`` rows per map
    task.
    """
    w = Window.partitionBy("stock_code").orderBy(F.col("ts").desc(), F.col("seq").desc())
    return (ticks.filter(_valid_tick())
            .withColumn("pos", F.row_number().over(w).cast("int"))
            .filter(F.col("pos") <= n).select(*HISTORY_COLUMNS))


def minmax_scale(history: DataFrame) -> DataFrame:
    """Prices scaled to [0, 1] by the symbol's own bounds, which are kept on every row.

    A constant series scales to 0. The bounds let later prices be scaled and
    forecasts be mapped back to prices.
    """
    w = Window.partitionBy("stock_code")
    lo, hi = F.min("price").over(w), F.max("price").over(w)
    out = history.withColumn("min_price", lo).withColumn("max_price", hi)
    span = F.col("max_price") - F.col("min_price")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col("price") - F.col("min_price")) / span)
    return out.select("seq", "stock_code", "ts", "price", scaled.alias("scaled"), "min_price",
                      "max_price")


def training_windows(scaled: DataFrame, w: int = 60) -> DataFrame:
    """Examples per symbol: the previous ``w`` scaled prices as features, the current as label.

    A symbol with k rows gives max(0, k - w) examples, keyed by the label
    row's ``seq``; features run oldest first.
    """
    win = (Window.partitionBy("stock_code").orderBy("ts", "seq").rowsBetween(-w, -1))
    feats = F.collect_list("scaled").over(win)
    return (scaled.withColumn("features", feats)
            .filter(F.size("features") == w)
            .select("seq", "stock_code", "features", F.col("scaled").alias("label")))


def volatility_confidence(history: DataFrame, min_points: int = 10) -> DataFrame:
    """Confidence from the population deviation of simple returns, clamped to [0.3, 0.95].

    ``r2(min(0.95, max(0.3, 1 - 5 * sd)))``; fewer than ``min_points`` points
    give 0.5.
    """
    w = Window.partitionBy("stock_code").orderBy("ts", "seq")
    prev = F.lag("price").over(w)
    rets = history.withColumn("_ret", (F.col("price") - prev) / prev)
    agg = rets.groupBy("stock_code").agg(F.count(F.lit(1)).cast("int").alias("points"),
                                         F.stddev_pop("_ret").alias("_sd"))
    conf = F.when(F.col("points") < min_points, F.lit(0.5)).otherwise(
        r2(F.least(F.lit(0.95), F.greatest(F.lit(0.3), 1 - 5 * F.col("_sd")))))
    return agg.select("stock_code", "points", conf.alias("confidence"))


def trend_factor(history: DataFrame) -> DataFrame:
    """Mean of the last two price changes over the last price: ``(p - q) / 2 / p``.

    ``p`` is the newest price and ``q`` the one two rows before it; 0 when
    ``p`` is 0. Symbols with fewer than 3 points give no row.
    """
    agg = history.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.max(F.when(F.col("pos") == 1, F.col("price"))).alias("last_price"),
        F.max(F.when(F.col("pos") == 3, F.col("price"))).alias("_q"))
    p, q = F.col("last_price"), F.col("_q")
    trend = F.when(p == 0, F.lit(0.0)).otherwise((p - q) / 2 / p)
    return (agg.filter(F.col("points") >= 3)
            .select("stock_code", "points", "last_price", trend.alias("trend")))


def history_summary(history: DataFrame, tail: int = 5) -> DataFrame:
    """Per symbol: point count, first and last price, the last ``tail`` prices oldest first.

    ``symbols`` is the number of distinct symbols, the same on every row; it
    is a scalar subquery, not a collect.
    """
    pos = F.col("pos")
    recent = F.collect_list(F.when(pos <= tail, F.struct(pos.alias("p"), F.col("price").alias("v"))))
    agg = history.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.max_by("price", "pos").alias("first_price"),
        F.min_by("price", "pos").alias("last_price"),
        F.sort_array(recent, asc=False).alias("_tail"))
    symbols = history.select(F.countDistinct("stock_code").cast("bigint")).scalar()
    return agg.select("stock_code", "points", "first_price", "last_price",
                      F.transform("_tail", lambda x: x["v"]).alias("last5"),
                      symbols.alias("symbols"))


# Reference SQL (DuckDB dialect) for the history operators over the topic table.
_VALID_TICKS_SQL = f"""
SELECT * FROM ({TICKS_SQL}) WHERE price > 0 AND NOT isnan(price) AND volume > 0
"""

RECENT_HISTORY_SQL = f"""
SELECT seq, stock_code, ts, price, pos FROM (
  SELECT *, (row_number() OVER (PARTITION BY stock_code ORDER BY ts DESC, seq DESC))::INTEGER AS pos
  FROM ({_VALID_TICKS_SQL})) WHERE pos <= 200
"""

MINMAX_SCALE_SQL = f"""
SELECT seq, stock_code, ts, price,
       CASE WHEN hi = lo THEN 0.0 ELSE (price - lo) / (hi - lo) END AS scaled,
       lo AS min_price, hi AS max_price
FROM (SELECT *, min(price) OVER (PARTITION BY stock_code) AS lo,
             max(price) OVER (PARTITION BY stock_code) AS hi
      FROM ({RECENT_HISTORY_SQL}))
"""

TRAINING_WINDOWS_SQL = f"""
SELECT seq, stock_code, features, label FROM (
  SELECT seq, stock_code, scaled AS label,
         list(scaled) OVER (PARTITION BY stock_code ORDER BY ts, seq
                            ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS features
  FROM ({MINMAX_SCALE_SQL})) WHERE len(features) = 60
"""

VOLATILITY_CONFIDENCE_SQL = f"""
SELECT stock_code, count(*)::INTEGER AS points,
       CASE WHEN count(*) < 10 THEN 0.5
            ELSE floor(100 * least(0.95, greatest(0.3, 1 - 5 * stddev_pop(ret))) + 0.5) / 100 END
         AS confidence
FROM (SELECT stock_code, (price - lag(price) OVER w) / lag(price) OVER w AS ret
      FROM ({RECENT_HISTORY_SQL}) WINDOW w AS (PARTITION BY stock_code ORDER BY ts, seq))
GROUP BY stock_code
"""

TREND_FACTOR_SQL = f"""
SELECT stock_code, points, last_price,
       CASE WHEN last_price = 0 THEN 0.0 ELSE (last_price - q) / 2 / last_price END AS trend
FROM (SELECT stock_code, count(*)::INTEGER AS points, max(price) FILTER (pos = 1) AS last_price,
             max(price) FILTER (pos = 3) AS q
      FROM ({RECENT_HISTORY_SQL}) GROUP BY stock_code)
WHERE points >= 3
"""

HISTORY_SUMMARY_SQL = f"""
WITH h AS ({RECENT_HISTORY_SQL})
SELECT stock_code, count(*)::INTEGER AS points, arg_max(price, pos) AS first_price,
       arg_min(price, pos) AS last_price,
       list(price ORDER BY pos DESC) FILTER (pos <= 5) AS last5,
       (SELECT count(DISTINCT stock_code) FROM h)::BIGINT AS symbols
FROM h GROUP BY stock_code
"""
