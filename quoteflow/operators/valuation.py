"""Daily bars beside the company figures that were public on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.warehouse import VALID_BARS_SQL, financial_periods, valid_bars

#: Columns that decide which of several known publications counts, most important first.
FIGURES = ["report_period", "dt", "operating_revenue", "net_profit", "eps", "bps", "roe", "debt_ratio"]


def valuation_history(daily_quote: DataFrame, financial_indicators: DataFrame) -> DataFrame:
    """Every valid bar with the newest quarter's figures published by its date.

    A restatement counts from its own publication on, and one of an older
    quarter never replaces a newer quarter. Bars and publications of a stock
    are put in one row of time, where the greatest publication so far is the
    one known; so each is read once and no pairs of dates are formed. A bar
    before the first publication has null figures.
    """
    figures = (financial_periods(financial_indicators).filter("period is not null").withColumn("report_period", F.col("period"))
               .select("stock_code", F.col("dt").alias("day"), F.lit(False).alias("is_bar"), F.struct(*FIGURES).alias("figures")))
    bars = valid_bars(daily_quote).select(
        "stock_code", F.date_format("trade_date", "yyyy-MM-dd").alias("day"), F.lit(True).alias("is_bar"),
        "trade_date", "closing_price", "pe_ratio")
    so_far = Window.partitionBy("stock_code").orderBy("day", "is_bar").rowsBetween(Window.unboundedPreceding, 0)
    known = (bars.unionByName(figures, allowMissingColumns=True).withColumn("known", F.max("figures").over(so_far))
             .filter("is_bar"))
    bps = F.col("known.bps").cast("double")
    return known.select(
        "stock_code", "trade_date", "closing_price", "pe_ratio", "known.report_period", F.col("known.dt").alias("published"),
        "known.eps", "known.bps", "known.roe", "known.debt_ratio",
        F.when(bps > 0, F.col("closing_price").cast("double") / bps).alias("pb_ratio"))


# Reference SQL (DuckDB dialect): for each bar, a search among all publications.
VALUATION_HISTORY_SQL = f"""
WITH figures AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(report_period, '^[0-9]{{4}}Q[1-4]$') THEN report_period
    WHEN regexp_matches(report_period, '^[0-9]{{4}}-(03-31|06-30|09-30|12-31)$')
    THEN substr(report_period, 1, 4) || 'Q' || (CAST(substr(report_period, 6, 2) AS INTEGER) // 3) END AS report_period)
  FROM financial_indicators)
SELECT stock_code, trade_date, closing_price, pe_ratio, report_period, published, eps, bps, roe, debt_ratio,
       CASE WHEN bps > 0 THEN closing_price::DOUBLE / bps::DOUBLE END AS pb_ratio
FROM (
  SELECT b.stock_code, b.trade_date, b.closing_price, b.pe_ratio, f.report_period, f.dt AS published, f.eps, f.bps, f.roe,
         f.debt_ratio, row_number() OVER (PARTITION BY b.stock_code, b.trade_date ORDER BY f.report_period DESC NULLS LAST,
           f.dt DESC, f.operating_revenue DESC NULLS LAST, f.net_profit DESC NULLS LAST, f.eps DESC NULLS LAST,
           f.bps DESC NULLS LAST, f.roe DESC NULLS LAST, f.debt_ratio DESC NULLS LAST) AS place
  FROM ({VALID_BARS_SQL}) b LEFT JOIN figures f ON f.stock_code = b.stock_code AND f.report_period IS NOT NULL
    AND f.dt <= strftime(b.trade_date, '%Y-%m-%d'))
WHERE place = 1
"""
