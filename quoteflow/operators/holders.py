"""Large shareholders: what each owns, and how stakes change from one report to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.warehouse import LOAD_SHAREHOLDER_STRUCTURE_SQL, VALID_BARS_SQL


def holder_name(name: Column) -> Column:
    """A shareholder's name without outer spaces and with full-width brackets; null if nothing is left."""
    return F.nullif(F.translate(F.trim(name), "()", "（）"), F.lit(""))


def stakes(holders: DataFrame) -> DataFrame:
    """One row per company, report and holder, with the greatest ``amount`` listed for it."""
    return (holders.withColumn("holder", holder_name(F.col("shareholder_name"))).filter("holder is not null")
            .groupBy("stock_code", "report_date", "holder").agg(F.max("shareholding_amount").alias("amount")))


def holder_portfolios(holders: DataFrame, bars: DataFrame) -> DataFrame:
    """Number of companies each holder is listed at, and the worth of its stakes at the latest close.

    Takes current holder rows and valid bars. Only the latest report of a
    company counts. A stake without an amount or without a bar counts as a
    company but not in ``priced_companies`` and ``market_value``.
    """
    latest = (holders.withColumn("_latest", F.max("report_date").over(Window.partitionBy("stock_code")))
              .filter("report_date = _latest").drop("_latest"))
    closes = bars.groupBy("stock_code").agg(F.max_by("closing_price", "trade_date").alias("close"))
    worth = F.col("amount") * F.col("close")
    return (stakes(latest).join(closes, "stock_code", "left").groupBy("holder")
            .agg(F.count("*").alias("companies"), F.count(worth).alias("priced_companies"),
                 F.sum(worth).cast("decimal(38,2)").alias("market_value")))


def holder_changes(holders: DataFrame) -> DataFrame:
    """Who entered, left or changed a stake in each company, report by report.

    Every stake is sent to its own report and to the company's next one, where
    the two meet; so reports are compared without joining them in pairs. The
    first report of a company has nothing to be compared with.
    """
    by_date = Window.partitionBy("stock_code").orderBy("report_date")
    reports = (holders.select("stock_code", "report_date").distinct()
               .withColumn("before", F.lag("report_date").over(by_date)).withColumn("after", F.lead("report_date").over(by_date)))
    no_amount, listed = F.lit(None).cast("bigint"), F.lit(True)
    newer = F.struct(F.col("report_date").alias("at"), F.col("before").alias("previous_date"), F.col("amount").alias("amount"),
                     no_amount.alias("previous_amount"), listed.alias("is_new"), F.lit(False).alias("is_old"))
    older = F.struct(F.col("after").alias("at"), F.col("report_date").alias("previous_date"), no_amount.alias("amount"),
                     F.col("amount").alias("previous_amount"), F.lit(False).alias("is_new"), listed.alias("is_old"))
    met = (stakes(holders).join(reports, ["stock_code", "report_date"])
           .select("stock_code", "holder", F.explode(F.array(newer, older)).alias("s")).select("stock_code", "holder", "s.*")
           .filter("at is not null and previous_date is not null")
           .groupBy("stock_code", F.col("at").alias("report_date"), "holder", "previous_date")
           .agg(*[F.max(c).alias(c) for c in ("amount", "previous_amount", "is_new", "is_old")]))
    action = (F.when(~F.col("is_old"), "entered").when(~F.col("is_new"), "left").when(F.col("amount") > F.col("previous_amount"), "raised")
              .when(F.col("amount") < F.col("previous_amount"), "lowered").when(F.col("amount") == F.col("previous_amount"), "unchanged"))
    return met.select("stock_code", "report_date", "holder", "previous_date", "amount", "previous_amount", action.alias("action"))


# Reference SQL (DuckDB dialect).
_STAKES_SQL = f"""
SELECT stock_code, report_date, replace(replace(trim(shareholder_name, ' '), '(', '（'), ')', '）') AS holder,
       max(shareholding_amount) AS amount
FROM ({LOAD_SHAREHOLDER_STRUCTURE_SQL}) WHERE trim(shareholder_name, ' ') <> '' GROUP BY ALL
"""

HOLDER_PORTFOLIOS_SQL = f"""
WITH closes AS (SELECT stock_code, arg_max(closing_price, trade_date) AS close FROM ({VALID_BARS_SQL}) GROUP BY stock_code),
latest AS (SELECT stock_code, max(report_date) AS report_date FROM shareholder_structure GROUP BY stock_code)
SELECT holder, count(*)::BIGINT AS companies, count(amount * close)::BIGINT AS priced_companies,
       sum(amount::DECIMAL(20,0) * close)::DECIMAL(38,2) AS market_value
FROM ({_STAKES_SQL}) JOIN latest USING (stock_code, report_date) LEFT JOIN closes USING (stock_code) GROUP BY holder
"""

HOLDER_CHANGES_SQL = f"""
WITH stakes AS ({_STAKES_SQL}),
reports AS (SELECT stock_code, report_date, lag(report_date) OVER (PARTITION BY stock_code ORDER BY report_date) AS previous_date
            FROM (SELECT DISTINCT stock_code, report_date FROM shareholder_structure)),
new AS (SELECT s.*, previous_date FROM stakes s JOIN reports USING (stock_code, report_date) WHERE previous_date IS NOT NULL),
old AS (SELECT r.stock_code, r.report_date, r.previous_date, s.holder, s.amount
        FROM stakes s JOIN reports r ON r.stock_code = s.stock_code AND r.previous_date = s.report_date)
SELECT stock_code, report_date, holder, coalesce(new.previous_date, old.previous_date) AS previous_date, new.amount, old.amount AS previous_amount,
       CASE WHEN old.previous_date IS NULL THEN 'entered' WHEN new.previous_date IS NULL THEN 'left'
            WHEN new.amount > old.amount THEN 'raised' WHEN new.amount < old.amount THEN 'lowered'
            WHEN new.amount = old.amount THEN 'unchanged' END AS action
FROM new FULL JOIN old USING (stock_code, report_date, holder)
"""
