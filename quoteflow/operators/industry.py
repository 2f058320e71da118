"""Industry report operators over daily bars joined to company info.

The batch report answers three questions from the warehouse: how each
industry moved per day, each symbol's longest rising streak, and which three
stocks rose most on average within each industry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import exact_mean
from quoteflow.operators.warehouse import (
    LATEST_COMPANY_INFO_SQL,
    LOAD_INDUSTRY_INDEX_SQL,
    VALID_BARS_SQL,
    latest_company_info,
    valid_bars,
)


def enrich_bars(daily_quote: DataFrame, company_info: DataFrame) -> DataFrame:
    """Valid bars joined to each company's latest name and industry.

    Inner join on the exact code: bars of unknown symbols drop out, and each
    bar appears once because the company side has one row per code. The
    company side is small; adaptive execution broadcasts it once its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    bars = valid_bars(daily_quote).select(
        "stock_code", "trade_date", "closing_price", "trading_volume", "trading_amount",
        "change_percent")
    companies = latest_company_info(company_info).select("stock_code", "company_name", "industry")
    return bars.join(companies, "stock_code", "inner")


def industry_daily_change(enriched: DataFrame) -> DataFrame:
    """Per industry and trade date: mean change percent (double) and total traded amount."""
    return (enriched.groupBy("industry", "trade_date")
            .agg(F.avg(F.col("change_percent").cast("double")).alias("avg_change_percent"),
                 F.sum("trading_amount").cast("decimal(28,2)").alias("total_trading_amount")))


def stock_performance(enriched: DataFrame) -> DataFrame:
    """Per industry and symbol over all valid bars: mean change and total volume."""
    return (enriched.groupBy("industry", "stock_code")
            .agg(F.avg(F.col("change_percent").cast("double")).alias("avg_change"),
                 F.sum("trading_volume").cast("bigint").alias("total_volume")))


def price_direction(enriched: DataFrame) -> DataFrame:
    """Each valid bar against the symbol's previous valid bar: ``prev_close`` and ``is_up``."""
    w = Window.partitionBy("stock_code").orderBy("trade_date")
    prev = F.lag("closing_price").over(w)
    return (enriched.select("stock_code", "trade_date", "closing_price")
            .withColumn("prev_close", prev)
            .withColumn("is_up", F.when(F.col("closing_price") > F.col("prev_close"), 1)
                        .otherwise(0).cast("int")))


def longest_up_streak(direction: DataFrame) -> DataFrame:
    """Longest run of consecutive rising bars per symbol, and whether it ever rose.

    Gaps and islands: a running count of non-rising bars numbers the runs, and
    the rising bars of a run are its streak. Calendar gaps do not break a run.
    Both windows share the symbol partitioning, and the two aggregates reuse it.
    """
    w = (Window.partitionBy("stock_code").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = direction.withColumn("_run", F.sum(1 - F.col("is_up")).over(w))
    per_run = runs.groupBy("stock_code", "_run").agg(F.sum("is_up").alias("_len"),
                                                     F.max("is_up").alias("_up"))
    return (per_run.groupBy("stock_code")
            .agg(F.max("_len").cast("int").alias("max_up_days"),
                 F.max("_up").cast("int").alias("any_up")))


def top_stocks_per_industry(performance: DataFrame, top: int = 3) -> DataFrame:
    """Stocks ranked by mean change within each industry, rank <= ``top``; ties share a rank.

    Spark turns the rank filter into a per-partition group limit before the
    shuffle, so a large industry sends only its leaders across the network.
    """
    w = Window.partitionBy("industry").orderBy(F.col("avg_change").desc_nulls_last())
    return (performance.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= top))



def industry_relative_performance(enriched: DataFrame, index: DataFrame) -> DataFrame:
    """Each stock's daily changes against those of its industry's index.

    ``index`` holds one row per industry code and date. Names are matched
    without outer spaces; of several codes with one name, the smallest counts.
    Days without a change on either side are left out. ``beta`` is the slope
    of the stock's change on the index's, null when the index never moves. All
    measures add up from parts, so a stock's bars need not meet in one task.
    """
    name = lambda c: F.expr(f"trim(BOTH ' ' FROM {c})")
    moves = (index.groupBy(name("industry_name").alias("industry"), "trade_date")
             .agg(F.min(F.struct("industry_code", F.col("change_percent").cast("double").alias("m"))).alias("x"))
             .select("industry", "trade_date", "x.m"))
    stocks = enriched.select("stock_code", name("industry").alias("industry"), "trade_date", F.col("change_percent").cast("double").alias("s"))
    pairs = stocks.join(moves, ["industry", "trade_date"]).filter("s is not null and m is not null")
    return pairs.groupBy("stock_code").agg(
        F.max("industry").alias("industry"), F.count("*").alias("days"), exact_mean(F.col("s") - F.col("m")).alias("avg_excess"),
        F.count_if(F.col("s") > F.col("m")).alias("days_ahead"),
        F.when(F.min("m") < F.max("m"), F.covar_pop("s", "m") / F.var_pop("m")).alias("beta"))


# Reference SQL (DuckDB dialect) for the operators above.
ENRICH_BARS_SQL = f"""
SELECT b.stock_code, b.trade_date, b.closing_price, b.trading_volume, b.trading_amount,
       b.change_percent, c.company_name, c.industry
FROM ({VALID_BARS_SQL}) b JOIN ({LATEST_COMPANY_INFO_SQL}) c ON b.stock_code = c.stock_code
"""

INDUSTRY_DAILY_CHANGE_SQL = f"""
SELECT industry, trade_date, avg(change_percent::DOUBLE) AS avg_change_percent,
       sum(trading_amount)::DECIMAL(28,2) AS total_trading_amount
FROM ({ENRICH_BARS_SQL}) GROUP BY industry, trade_date
"""

STOCK_PERFORMANCE_SQL = f"""
SELECT industry, stock_code, avg(change_percent::DOUBLE) AS avg_change,
       sum(trading_volume)::BIGINT AS total_volume
FROM ({ENRICH_BARS_SQL}) GROUP BY industry, stock_code
"""

PRICE_DIRECTION_SQL = f"""
SELECT stock_code, trade_date, closing_price,
       lag(closing_price) OVER (PARTITION BY stock_code ORDER BY trade_date) AS prev_close,
       CASE WHEN closing_price > lag(closing_price) OVER (PARTITION BY stock_code
            ORDER BY trade_date) THEN 1 ELSE 0 END::INTEGER AS is_up
FROM ({ENRICH_BARS_SQL})
"""

LONGEST_UP_STREAK_SQL = f"""
WITH d AS ({PRICE_DIRECTION_SQL}),
runs AS (SELECT *, sum(1 - is_up) OVER (PARTITION BY stock_code ORDER BY trade_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM d),
per_run AS (SELECT stock_code, run, sum(is_up) AS len, max(is_up) AS up FROM runs GROUP BY ALL)
SELECT stock_code, max(len)::INTEGER AS max_up_days, max(up)::INTEGER AS any_up
FROM per_run GROUP BY stock_code
"""

TOP_STOCKS_PER_INDUSTRY_SQL = f"""
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY industry ORDER BY avg_change DESC NULLS LAST))::INTEGER
         AS rank
  FROM ({STOCK_PERFORMANCE_SQL})) WHERE rank <= 3
"""

INDUSTRY_REPORT_SQL = f"""
SELECT 'industry_daily_change' AS output, count(*)::BIGINT AS row_count FROM ({INDUSTRY_DAILY_CHANGE_SQL})
UNION ALL SELECT 'consecutive_up_days', count(*)::BIGINT FROM ({LONGEST_UP_STREAK_SQL})
UNION ALL SELECT 'top3_stocks', count(*)::BIGINT FROM ({TOP_STOCKS_PER_INDUSTRY_SQL})
"""

INDUSTRY_RELATIVE_PERFORMANCE_SQL = f"""
WITH m AS (SELECT trim(industry_name, ' ') AS industry, trade_date, change_percent::DOUBLE AS m FROM ({LOAD_INDUSTRY_INDEX_SQL})
           QUALIFY row_number() OVER (PARTITION BY trim(industry_name, ' '), trade_date ORDER BY industry_code) = 1),
p AS (SELECT stock_code, trim(e.industry, ' ') AS industry, change_percent::DOUBLE AS s, m
      FROM ({ENRICH_BARS_SQL}) e JOIN m ON m.industry = trim(e.industry, ' ') AND m.trade_date = e.trade_date
      WHERE change_percent IS NOT NULL AND m IS NOT NULL)
SELECT stock_code, max(industry) AS industry, count(*) AS days, sum((s - m)::DECIMAL(38,10))::DOUBLE / count(*) AS avg_excess, count_if(s > m)::BIGINT AS days_ahead,
       CASE WHEN min(m) < max(m) THEN covar_pop(s, m) / var_pop(m) END AS beta
FROM p GROUP BY stock_code
"""
