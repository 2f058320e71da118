"""Moving averages and the MACD lines of every stock's daily closes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.warehouse import VALID_BARS_SQL

AVERAGED = (5, 10, 20, 60)


def _macd(bars: pd.DataFrame) -> pd.DataFrame:
    """Add the MACD lines to the bars of one stock."""
    bars = bars.sort_values("trade_date")
    smooth = lambda values, n: values.ewm(span=n, adjust=False).mean()
    close = bars["closing_price"].astype("float64")
    dif = smooth(close, 12) - smooth(close, 26)
    dea = smooth(dif, 9)
    return bars.assign(dif=dif, dea=dea, macd=2 * (dif - dea))


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Averages of the last 5 to 60 closes, and the lines ``dif``, ``dea`` and ``macd``, for each valid bar.

    An average is null until there are enough bars. An exponential average
    needs all earlier bars in order, so each stock's bars, one per trading
    day, meet in one group; missing days are not filled.
    """
    rows = bars.select("stock_code", "trade_date", "closing_price")
    lines = rows.groupBy("stock_code").applyInPandas(
        _macd, "stock_code string, trade_date date, closing_price decimal(10,2), dif double, dea double, macd double")
    by_date = Window.partitionBy("stock_code").orderBy("trade_date")

    def average(n: int):
        last = by_date.rowsBetween(1 - n, 0)
        mean = F.sum("closing_price").over(last).cast("double") / n
        return F.when(F.count("closing_price").over(last) == n, F.round(mean, 4)).alias(f"ma{n}")

    return lines.select("stock_code", "trade_date", "closing_price", *map(average, AVERAGED),
                        *[F.round(c, 4).alias(c) for c in ("dif", "dea", "macd")])


# Reference SQL (DuckDB dialect): the exponential averages advance one bar of every stock at a time.
TECHNICAL_INDICATORS_SQL = f"""
WITH RECURSIVE bars AS MATERIALIZED (
  SELECT stock_code, trade_date, closing_price, closing_price::DOUBLE AS x,
         row_number() OVER (PARTITION BY stock_code ORDER BY trade_date) AS i FROM ({VALID_BARS_SQL})),
lines AS (
  SELECT stock_code, i, x AS fast, x AS slow, 0.0::DOUBLE AS dea FROM bars WHERE i = 1
  UNION ALL
  SELECT stock_code, i, fast, slow, dea + (fast - slow - dea) * 2 / 10 FROM (
    SELECT b.stock_code, b.i, fast + (x - fast) * 2 / 13 AS fast, slow + (x - slow) * 2 / 27 AS slow, dea
    FROM lines l JOIN bars b ON b.stock_code = l.stock_code AND b.i = l.i + 1))
SELECT stock_code, trade_date, closing_price,
       {", ".join(f"CASE WHEN i >= {n} THEN round(sum(closing_price) OVER (PARTITION BY stock_code ORDER BY i ROWS {n - 1} PRECEDING)::DOUBLE / {n}, 4) END AS ma{n}" for n in AVERAGED)},
       round(fast - slow, 4) AS dif, round(dea, 4) AS dea, round(2 * (fast - slow - dea), 4) AS macd
FROM bars JOIN lines USING (stock_code, i)
"""
