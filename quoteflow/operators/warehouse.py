"""Warehouse loading: one current row per key from tables landed by date.

Warehouse tables land a new snapshot or restatement in a new ``dt`` partition
and can repeat rows exactly. Each loader keeps, per business key, the row of
the greatest ``dt``; remaining ties go to the row greatest in its other
columns in table order, with nulls lowest, so the choice never depends on how
the data happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import fit_decimal
from quoteflow.sources.feeds import DECODE_DELIMITED_QUOTES_SQL

PERIOD_END_QUARTER = {"03-31": "1", "06-30": "2", "09-30": "3", "12-31": "4"}


def latest_per_key(df: DataFrame, keys: list[str], first: list[str] | None = None) -> DataFrame:
    """Per key, the row greatest in ``first`` then in the other columns in table order.

    A single aggregate over a struct: Spark combines it on the map side, so
    the shuffle carries at most one row per key and map task.
    """
    first = first or ["dt"]
    rest = [c for c in df.columns if c not in keys and c not in first]
    best = df.groupBy(*keys).agg(F.max(F.struct(*first, *rest)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in first + rest]).select(*df.columns)


def daily_bars(daily_quote: DataFrame) -> DataFrame:
    """One bar per (stock_code, trade_date): the latest landed version of it."""
    return latest_per_key(daily_quote, ["stock_code", "trade_date"])


def valid_bars(daily_quote: DataFrame) -> DataFrame:
    """Daily bars reduced to one per symbol and date, with close > 0 and volume > 0."""
    bars = daily_bars(daily_quote)
    return bars.filter((F.col("closing_price") > 0) & (F.col("trading_volume") > 0))


#: Columns of a feed record by the daily bar's column, with the decimal places of that column.
BAR_DECIMALS = {"opening_price": ("open", 10, 2), "closing_price": ("price", 10, 2), "highest_price": ("high", 10, 2),
                "lowest_price": ("low", 10, 2), "trading_amount": ("amount", 18, 2), "change_percent": ("change_percent", 10, 4),
                "turnover_rate": ("turnover_rate", 10, 4), "pe_ratio": ("pe_ratio", 10, 2)}


def closing_bars(decoded: DataFrame) -> DataFrame:
    """Feed records as versions of their day's bar, of which the newest stands.

    Prices and totals of a record cover the day so far, so records are never
    added up. ``dt`` is the day; nothing is cleaned away.
    """
    day = F.to_date("snapshot_ts")
    return decoded.select(
        "stock_code", day.alias("trade_date"), *[fit_decimal(c, p, s).alias(name) for name, (c, p, s) in BAR_DECIMALS.items()],
        F.col("volume").alias("trading_volume"), F.date_format(day, "yyyy-MM-dd").alias("dt"), F.col("snapshot_ts").alias("version_ts"),
        F.col("capture_id").alias("version_seq"), F.col("rec_no").cast("bigint").alias("version_sub"))


def latest_company_info(company_info: DataFrame) -> DataFrame:
    """Each company's row from its latest snapshot, so joins on the code do not multiply."""
    return latest_per_key(company_info, ["stock_code"])


def _normalised_period(col):
    quarter = F.regexp_extract(col, r"^([0-9]{4})Q([1-4])$", 0)
    end = F.regexp_extract(col, r"^([0-9]{4})-(03-31|06-30|09-30|12-31)$", 2)
    year = F.regexp_extract(col, r"^([0-9]{4})-", 1)
    mapping = F.create_map(*[x for k, v in PERIOD_END_QUARTER.items() for x in (F.lit(k), F.lit(v))])
    from_end = F.when(end != "", F.concat(year, F.lit("Q"), mapping[end]))
    return F.when(quarter != "", quarter).otherwise(from_end)


def financial_periods(financial_indicators: DataFrame) -> DataFrame:
    """Financial rows with ``period`` normalised to ``YYYYQn`` (null when unreadable)."""
    return financial_indicators.withColumn("period", _normalised_period(F.col("report_period")))


def load_financial_indicators(financial_indicators: DataFrame) -> DataFrame:
    """One current row per company and quarter; restatements replace earlier publications.

    A period written as its quarter end date is read as that quarter.
    """
    normal = (financial_periods(financial_indicators)
              .filter(F.col("period").isNotNull())
              .withColumn("report_period", F.col("period")).drop("period"))
    return latest_per_key(normal, ["stock_code", "report_period"])


def financial_indicator_rejects(financial_indicators: DataFrame) -> DataFrame:
    """Rows whose report period is neither ``YYYYQn`` nor a quarter end date."""
    return (financial_periods(financial_indicators)
            .filter(F.col("period").isNull())
            .select("stock_code", "report_period", "dt",
                    F.lit("unreadable report_period").alias("reason")))


def load_industry_index(industry_index: DataFrame) -> DataFrame:
    """One row per industry and trade date; missing days stay missing."""
    return latest_per_key(industry_index, ["industry_code", "trade_date"])


def load_shareholder_structure(shareholder_structure: DataFrame) -> DataFrame:
    """Top holders per company and report date from the newest publication only.

    The window and the de-duplication share one hash partitioning on
    (stock_code, report_date), so this costs a single shuffle.
    """
    w = Window.partitionBy("stock_code", "report_date")
    newest = (shareholder_structure
              .withColumn("_max_dt", F.max("dt").over(w))
              .filter(F.col("dt") == F.col("_max_dt"))
              .drop("_max_dt"))
    return newest.distinct()


# Reference SQL (DuckDB dialect) stating what the loaders above return, over
# views named after the input tables. The tests run both and compare.
_BAR_ORDER = ("dt DESC, opening_price DESC NULLS LAST, closing_price DESC NULLS LAST, "
              "highest_price DESC NULLS LAST, lowest_price DESC NULLS LAST, "
              "trading_volume DESC NULLS LAST, trading_amount DESC NULLS LAST, "
              "change_percent DESC NULLS LAST, turnover_rate DESC NULLS LAST, "
              "pe_ratio DESC NULLS LAST")

DAILY_BARS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY {_BAR_ORDER}) AS rn
  FROM daily_quote) WHERE rn = 1
"""

VALID_BARS_SQL = f"""
SELECT * FROM ({DAILY_BARS_SQL}) WHERE closing_price > 0 AND trading_volume > 0
"""

LATEST_COMPANY_INFO_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY dt DESC,
    company_name DESC NULLS LAST, industry DESC NULLS LAST, sub_industry DESC NULLS LAST,
    listing_date DESC NULLS LAST, registered_address DESC NULLS LAST,
    actual_controller DESC NULLS LAST) AS rn
  FROM company_info) WHERE rn = 1
"""

LOAD_FINANCIAL_INDICATORS_SQL = """
WITH norm AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(report_period, '^[0-9]{4}Q[1-4]$') THEN report_period
         WHEN regexp_matches(report_period, '^[0-9]{4}-(03-31|06-30|09-30|12-31)$')
           THEN substr(report_period, 1, 4) || 'Q' ||
                CASE substr(report_period, 6, 5) WHEN '03-31' THEN '1' WHEN '06-30' THEN '2'
                     WHEN '09-30' THEN '3' ELSE '4' END
    END AS report_period)
  FROM financial_indicators)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code, report_period ORDER BY dt DESC,
    operating_revenue DESC NULLS LAST, net_profit DESC NULLS LAST, eps DESC NULLS LAST,
    bps DESC NULLS LAST, roe DESC NULLS LAST, debt_ratio DESC NULLS LAST) AS rn
  FROM norm WHERE report_period IS NOT NULL) WHERE rn = 1
"""

LOAD_INDUSTRY_INDEX_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY industry_code, trade_date ORDER BY dt DESC,
    industry_name DESC NULLS LAST, closing_index DESC NULLS LAST, change_percent DESC NULLS LAST,
    trading_volume DESC NULLS LAST, trading_amount DESC NULLS LAST) AS rn
  FROM industry_index) WHERE rn = 1
"""

LOAD_SHAREHOLDER_STRUCTURE_SQL = """
SELECT DISTINCT s.* FROM shareholder_structure s
JOIN (SELECT stock_code, report_date, max(dt) AS dt FROM shareholder_structure
      GROUP BY ALL) m USING (stock_code, report_date, dt)
"""

END_OF_DAY_SQL = f"""
SELECT stock_code, trade_date, try_cast(open AS DECIMAL(10,2)) AS opening_price, try_cast(price AS DECIMAL(10,2)) AS closing_price,
       try_cast(high AS DECIMAL(10,2)) AS highest_price, try_cast(low AS DECIMAL(10,2)) AS lowest_price, volume AS trading_volume,
       try_cast(amount AS DECIMAL(18,2)) AS trading_amount, try_cast(change_percent AS DECIMAL(10,4)) AS change_percent,
       try_cast(turnover_rate AS DECIMAL(10,4)) AS turnover_rate, try_cast(pe_ratio AS DECIMAL(10,2)) AS pe_ratio,
       strftime(trade_date, '%Y-%m-%d') AS dt
FROM (SELECT *, snapshot_ts::DATE AS trade_date, row_number() OVER (
        PARTITION BY stock_code, snapshot_ts::DATE ORDER BY snapshot_ts DESC, capture_id DESC, rec_no DESC) AS place
      FROM ({DECODE_DELIMITED_QUOTES_SQL})) WHERE place = 1
"""
