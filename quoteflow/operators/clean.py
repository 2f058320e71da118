"""Cleaning of quotes: missing values, non-positive prices and volumes, 3-sigma outliers.

The rules run in that order. The outlier rule is cross-sectional: mean and
sample deviation of ``change_percent`` are taken per group (a poll snapshot)
over the rows that survived the earlier rules. Group statistics are one
aggregate joined back, which Spark combines on the map side; a window over a
whole snapshot would put every row of a large snapshot into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.warehouse import latest_per_key
from quoteflow.sources.feeds import DECODE_DELIMITED_QUOTES_SQL, DELIMITED_COLUMNS, TICKS_SQL

MEASURES = ("price", "volume", "amount", "change_percent")
CLEAN_COLUMNS = ["capture_id", "rec_no", "snapshot_ts", "stock_code", "stock_name", "market",
                 "price", "high", "low", "change_percent", "volume", "amount", "market_cap"]


def snapshot_quotes(decoded: DataFrame) -> DataFrame:
    """One quote per poll snapshot and symbol: the record with the greatest (capture_id, rec_no)."""
    return latest_per_key(decoded, ["snapshot_ts", "stock_code"], ["capture_id", "rec_no"]) \
        .select(*DELIMITED_COLUMNS)


def _missing(df: DataFrame) -> Column:
    cond = F.lit(False)
    types = dict(df.dtypes)
    for c in MEASURES:
        bad = F.col(c).isNull()
        if types[c] in ("double", "float"):
            bad = bad | F.isnan(c)
        cond = cond | bad
    return cond


def _positive(c: str) -> Column:
    # NaN sorts above every number in Spark, so it must be excluded explicitly.
    return F.coalesce((F.col(c) > 0) & ~F.isnan(F.col(c).cast("double")), F.lit(False))


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows whose price, volume, amount and change_percent are all present and not NaN."""
    return df.filter(~_missing(df))


def positive_price(df: DataFrame) -> DataFrame:
    """Rows with a price above 0; null and NaN prices are removed."""
    return df.filter(_positive("price"))


def positive_volume(df: DataFrame) -> DataFrame:
    """Rows with a traded volume above 0; null volumes are removed."""
    return df.filter(_positive("volume"))


def _sigma_keep(df: DataFrame, by: str, col: str, sigmas: float, min_rows: int) -> DataFrame:
    stats = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(col).alias("_mean"),
        F.stddev_samp(col).alias("_sd"), F.min(col).alias("_min"), F.max(col).alias("_max"))
    joined = df.join(stats, by)
    x = F.col(col)
    keep = ((F.col("_n") <= min_rows) | (F.col("_min") == F.col("_max"))
            | x.between(F.col("_mean") - sigmas * F.col("_sd"), F.col("_mean") + sigmas * F.col("_sd")))
    return joined.withColumn("_keep", keep).drop("_n", "_mean", "_sd", "_min", "_max")


def sigma_filter(df: DataFrame, by: str = "snapshot_ts", col: str = "change_percent",
                 sigmas: float = 3.0, min_rows: int = 3) -> DataFrame:
    """Per group, keep rows within mean +/- ``sigmas`` sample deviations, bounds inclusive.

    Groups with ``min_rows`` rows or fewer keep everything, and so does a
    group whose values are all equal (a float mean can miss a constant by one
    unit in the last place while the deviation is exactly 0). As the largest
    possible z-score in a sample of n is (n - 1) / sqrt(n), nothing is removed
    from a group of fewer than 11 rows at 3 sigmas.
    """
    return _sigma_keep(df, by, col, sigmas, min_rows).filter("_keep").drop("_keep")


def clean_quotes(snapshot: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """The cleaning chain: missing values, price > 0, volume > 0, then the sigma rule per group."""
    survivors = positive_volume(positive_price(drop_missing(snapshot)))
    return sigma_filter(survivors, by=by)


def cleaning_report(snapshot: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """Per group: rows read, rows removed by each rule (charged to the first it fails), rows kept."""
    reason = (F.when(_missing(snapshot), "missing")
              .when(~_positive("price"), "nonpositive_price")
              .when(~_positive("volume"), "nonpositive_volume"))
    tagged = snapshot.withColumn("_reason", reason)
    survivors = _sigma_keep(tagged.filter(F.col("_reason").isNull()), by, "change_percent", 3.0, 3)
    judged = survivors.select(by, F.when(F.col("_keep"), "kept").otherwise("outlier").alias("_reason"))
    removed = tagged.filter(F.col("_reason").isNotNull()).select(by, "_reason")
    every = removed.unionByName(judged)

    def n(r: str) -> Column:
        return F.count_if(F.col("_reason") == r).cast("bigint").alias(r)

    return every.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("input_rows"), n("missing"), n("nonpositive_price"),
        n("nonpositive_volume"), n("outlier"), n("kept"))


# Reference SQL (DuckDB dialect) for the cleaning chain over the feed tables.

SNAPSHOT_QUOTES_SQL = f"""
SELECT * FROM ({DECODE_DELIMITED_QUOTES_SQL})
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, stock_code
                           ORDER BY capture_id DESC, rec_no DESC) = 1
"""

_SURVIVORS_SQL = f"""
SELECT * FROM ({SNAPSHOT_QUOTES_SQL})
WHERE price IS NOT NULL AND NOT isnan(price) AND volume IS NOT NULL AND amount IS NOT NULL
  AND NOT isnan(amount) AND change_percent IS NOT NULL AND NOT isnan(change_percent)
  AND price > 0 AND volume > 0
"""


def _sigma_sql(rows: str) -> str:
    return f"""
SELECT r.* FROM ({rows}) r JOIN (
  SELECT snapshot_ts, count(*) AS n, avg(change_percent) AS mu, stddev_samp(change_percent) AS sd,
         min(change_percent) AS lo, max(change_percent) AS hi
  FROM ({rows}) GROUP BY snapshot_ts) s USING (snapshot_ts)
WHERE s.n <= 3 OR s.lo = s.hi OR r.change_percent BETWEEN s.mu - 3 * s.sd AND s.mu + 3 * s.sd
"""


SIGMA_FILTER_SQL = ("SELECT capture_id, rec_no, snapshot_ts, stock_code, change_percent FROM ("
                    + _sigma_sql(SNAPSHOT_QUOTES_SQL) + ")")

CLEAN_QUOTES_SQL = ("SELECT capture_id, rec_no, snapshot_ts, stock_code, stock_name, market, price, "
                    "high, low, change_percent, volume, amount, market_cap FROM ("
                    + _sigma_sql(_SURVIVORS_SQL) + ")")

CLEANING_REPORT_SQL = f"""
WITH snap AS ({SNAPSHOT_QUOTES_SQL}),
tagged AS (
  SELECT snapshot_ts, capture_id, rec_no,
    CASE WHEN price IS NULL OR isnan(price) OR volume IS NULL OR amount IS NULL OR isnan(amount)
              OR change_percent IS NULL OR isnan(change_percent) THEN 'missing'
         WHEN NOT price > 0 THEN 'nonpositive_price'
         WHEN NOT volume > 0 THEN 'nonpositive_volume' END AS reason
  FROM snap),
kept AS ({CLEAN_QUOTES_SQL}),
judged AS (
  SELECT t.snapshot_ts, coalesce(t.reason, CASE WHEN k.capture_id IS NULL THEN 'outlier'
                                                 ELSE 'kept' END) AS reason
  FROM tagged t LEFT JOIN kept k USING (capture_id, rec_no))
SELECT snapshot_ts, count(*)::BIGINT AS input_rows,
       count_if(reason = 'missing')::BIGINT AS missing,
       count_if(reason = 'nonpositive_price')::BIGINT AS nonpositive_price,
       count_if(reason = 'nonpositive_volume')::BIGINT AS nonpositive_volume,
       count_if(reason = 'outlier')::BIGINT AS outlier,
       count_if(reason = 'kept')::BIGINT AS kept
FROM judged GROUP BY snapshot_ts
"""

DROP_MISSING_SQL = f"""
SELECT * FROM ({TICKS_SQL})
WHERE price IS NOT NULL AND NOT isnan(price) AND volume IS NOT NULL AND amount IS NOT NULL
  AND NOT isnan(amount) AND change_percent IS NOT NULL AND NOT isnan(change_percent)
"""

POSITIVE_PRICE_SQL = f"SELECT seq, stock_code, price FROM ({TICKS_SQL}) WHERE price > 0 AND NOT isnan(price)"

POSITIVE_VOLUME_SQL = f"SELECT seq, stock_code, volume FROM ({TICKS_SQL}) WHERE volume > 0"
