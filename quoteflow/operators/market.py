"""Market statistics, breadth, movers, exchange breakdown and top lists per poll snapshot.

All statistics are grouped by a key (the poll's ``snapshot_ts`` by default,
or a trade date), so one call covers any number of snapshots. Every figure
comes from one hash aggregate per group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import exact_mean, exact_sum, exchange_label, r2
from quoteflow.operators.clean import CLEAN_QUOTES_SQL, SNAPSHOT_QUOTES_SQL
from quoteflow.sources.feeds import TICKS_SQL


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _statistics_aggs(high_low: bool = True) -> list[Column]:
    aggs = [
        _count().alias("total_stocks"),
        r2(exact_mean("price")).alias("avg_close_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        r2(exact_sum("amount")).alias("total_amount"),
        r2(exact_mean("change_percent")).alias("avg_change_percent"),
        r2(F.max("price")).alias("max_price"),
        r2(F.min("price")).alias("min_price"),
    ]
    if high_low:
        aggs += [r2(F.max("high")).alias("max_high"), r2(F.min("low")).alias("min_low")]
    return aggs


def _breadth_aggs() -> list[Column]:
    cp = F.col("change_percent")
    return [F.count_if(cp > 0).cast("bigint").alias("up_count"),
            F.count_if(cp < 0).cast("bigint").alias("down_count"),
            F.count_if(cp == 0).cast("bigint").alias("flat_count")]


def _mover_aggs() -> list[Column]:
    cp = F.col("change_percent")
    # Ties go to the smallest (capture_id, rec_no) at both ends.
    top_order = F.struct(cp, -F.col("capture_id"), -F.col("rec_no"))
    bottom_order = F.struct(cp, F.col("capture_id"), F.col("rec_no"))
    return [F.max_by("stock_name", top_order).alias("top_growth_stock"),
            r2(F.max(cp)).alias("top_growth_value"),
            F.min_by("stock_name", bottom_order).alias("bottom_growth_stock"),
            r2(F.min(cp)).alias("bottom_growth_value")]


def daily_statistics(clean: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """Count, mean and extreme prices, total volume and amount and mean change per snapshot."""
    out = clean.groupBy(by).agg(*_statistics_aggs())
    return out.select(by, F.to_date(by).alias("stat_date"), *[c for c in out.columns if c != by])


def market_breadth(clean: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """Rising, falling and unchanged counts per snapshot."""
    return clean.groupBy(by).agg(*_breadth_aggs())


def extreme_movers(clean: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """Name and value of the best and worst mover per snapshot."""
    return clean.groupBy(by).agg(*_mover_aggs())


def snapshot_statistics(clean: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """Statistics, breadth and movers of each snapshot as one record, in a single aggregate."""
    return clean.groupBy(by).agg(*_statistics_aggs(), *_breadth_aggs(), *_mover_aggs())


def exchange_statistics(clean: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """Per snapshot and exchange: count, price and change ranges, volume, amount and market cap."""
    out = clean.groupBy(by, "market").agg(
        _count().alias("stock_count"),
        r2(exact_mean("price")).alias("avg_price"), r2(F.max("price")).alias("max_price"),
        r2(F.min("price")).alias("min_price"),
        r2(exact_mean("change_percent")).alias("avg_change"),
        r2(F.max("change_percent")).alias("max_change"),
        r2(F.min("change_percent")).alias("min_change"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        r2(exact_sum("amount")).alias("total_amount"),
        r2(exact_sum("market_cap")).alias("total_market_cap"))
    return out.select(by, "market", exchange_label(F.col("market")).alias("sector"),
                      *[c for c in out.columns if c not in (by, "market")])


def _overview(df: DataFrame, by: str, source: str) -> DataFrame:
    return df.groupBy(by).agg(
        _count().alias("total_stocks"), *_breadth_aggs(),
        r2(exact_sum("market_cap")).alias("total_market_cap"),
        r2(exact_sum("amount")).alias("total_amount"),
        r2(exact_mean("change_percent")).alias("avg_change"),
        r2(exact_mean("price")).alias("avg_close_price"),
        F.sum("volume").cast("bigint").alias("total_volume")).withColumn("source", F.lit(source))


OVERVIEW_COLUMNS = ["source", "total_stocks", "up_count", "down_count", "flat_count",
                    "total_market_cap", "total_amount", "avg_change", "avg_close_price",
                    "total_volume"]


def market_overview(snapshot: DataFrame, clean: DataFrame, by: str = "snapshot_ts") -> DataFrame:
    """Dashboard summary per snapshot from cleaned quotes, or the raw ones if cleaning left none.

    Both summaries are aggregated first (one row per snapshot each), so the
    fallback is a join of two small aggregates rather than of the quotes.
    """
    raw = _overview(snapshot, by, "raw")
    cleaned = _overview(clean, by, "cleaned")
    j = raw.alias("r").join(cleaned.alias("c"), by, "left")
    has_clean = F.col("c.total_stocks").isNotNull()
    return j.select(by, *[F.when(has_clean, F.col(f"c.{c}")).otherwise(F.col(f"r.{c}")).alias(c)
                          for c in OVERVIEW_COLUMNS])


TOP_COLUMNS = ["snapshot_ts", "rank", "stock_code", "stock_name", "price", "change_percent",
               "market_cap"]


def top_quotes(snapshot: DataFrame, col: str, n: int = 10, by: str = "snapshot_ts") -> DataFrame:
    """Per snapshot, the ``n`` quotes largest in ``col``; ties by smaller (capture_id, rec_no).

    The row-number filter becomes a per-partition group limit before the
    shuffle, so only ``n`` rows per snapshot and map task are exchanged.
    """
    w = Window.partitionBy(by).orderBy(F.col(col).desc(), "capture_id", "rec_no")
    return (snapshot.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select(*TOP_COLUMNS))


def top_gainers(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` uncleaned quotes with the largest change percent per snapshot."""
    return top_quotes(snapshot, "change_percent", n)


def top_market_cap(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` uncleaned quotes with the largest market capitalisation per snapshot."""
    return top_quotes(snapshot, "market_cap", n)


LATEST_SNAPSHOT_COLUMNS = ["snapshot_ts", "stock_code", "stock_name", "market", "price",
                           "change_percent", "volume", "market_cap"]


def latest_snapshot(snapshot: DataFrame) -> DataFrame:
    """All quotes of the newest poll that returned any; failed polls never replace it."""
    newest = snapshot.select(F.max("snapshot_ts")).scalar()
    return snapshot.filter(F.col("snapshot_ts") == newest).select(*LATEST_SNAPSHOT_COLUMNS)


CONTENT_EXCLUDED = ("capture_id", "rec_no", "snapshot_ts")


def changed_quotes(snapshot: DataFrame, include_ts: bool = False) -> DataFrame:
    """A symbol's quote whenever its content differs from the symbol's previous quote.

    Content is every decoded column except the capture position and, unless
    ``include_ts``, the snapshot time; nulls compare equal to nulls. The first
    quote of a symbol is always emitted, so A, A, B, A emits three rows.
    """
    content = [c for c in snapshot.columns if c not in CONTENT_EXCLUDED]
    if include_ts:
        content = ["snapshot_ts"] + content
    w = Window.partitionBy("stock_code").orderBy("snapshot_ts")
    body = F.struct(*content)
    prev = F.lag(body).over(w)
    return (snapshot.withColumn("_prev", prev)
            .filter(F.col("_prev").isNull() | ~body.eqNullSafe(F.col("_prev")))
            .select("snapshot_ts", "stock_code", "stock_name", "price", "change_percent", "volume"))


def bar_start(ts: str, minutes: int) -> Column:
    """A time rounded down to a whole number of ``minutes`` since midnight."""
    since = F.hour(ts) * 60 + F.minute(ts)
    return F.date_trunc("day", ts).cast("timestamp_ntz") + F.make_dt_interval(mins=since - since % minutes)


def intraday_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Open, high, low, close, closing volume and number of ticks per symbol and ``minutes``.

    Only ticks with a positive price and volume count. Opening and closing
    tick are the first and last by time, then delivery id.
    """
    valid = ticks.filter(F.coalesce((F.col("price") > 0) & ~F.isnan("price") & (F.col("volume") > 0), F.lit(False)))
    at = F.struct("ts", "seq", "price", "volume")
    bars = valid.groupBy("stock_code", bar_start("ts", minutes).alias("bar_start")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"), F.count("*").alias("ticks"))
    return bars.select("stock_code", "bar_start", F.col("first.price").alias("open"), "high", "low",
                       F.col("last.price").alias("close"), "last.volume", "ticks")


def day_changes(snapshot: DataFrame) -> DataFrame:
    """What a change feed must keep of each day: quotes that changed within it, and its first and last ones.

    Takes all quotes of the symbols on those days. ``changed``, ``first`` and
    ``last`` say why a quote is kept. Whether a day's first quote is a change
    depends on an earlier day, so ``changes_between_days`` decides it when the
    feed is read; a late poll then touches no day but its own.
    """
    by_time = Window.partitionBy("stock_code", "snap_date").orderBy("snapshot_ts")
    body = F.struct(*[c for c in snapshot.columns if c not in CONTENT_EXCLUDED])
    marked = snapshot.withColumn("snap_date", F.to_date("snapshot_ts")).select(
        "*", F.lag(body).over(by_time).alias("_prev"), F.lead("snapshot_ts").over(by_time).isNull().alias("last"))
    marked = marked.withColumn("first", F.col("_prev").isNull())
    return (marked.withColumn("changed", ~F.col("first") & ~body.eqNullSafe(F.col("_prev")))
            .filter("changed or first or last").drop("_prev"))


def changes_between_days(marked: DataFrame) -> DataFrame:
    """The change feed from the kept quotes of all days; equals ``changed_quotes`` over all quotes."""
    body = F.struct(*[c for c in marked.columns if c not in (*CONTENT_EXCLUDED, "snap_date", "changed", "first", "last")])
    edges = marked.filter("first or last").withColumn(
        "_prev", F.lag(body).over(Window.partitionBy("stock_code").orderBy("snapshot_ts")))
    opened = edges.filter(F.col("first") & (F.col("_prev").isNull() | ~body.eqNullSafe(F.col("_prev"))))
    return marked.filter("changed").unionByName(opened.drop("_prev")).select(
        "snapshot_ts", "stock_code", "stock_name", "price", "change_percent", "volume")


# ------------------------------------------------------- per trade date, ticks
def _valid_tick() -> Column:
    price, volume = F.col("price"), F.col("volume")
    return F.coalesce((price > 0) & ~F.isnan(price) & (volume > 0), F.lit(False))


def day_quotes(ticks: DataFrame) -> DataFrame:
    """Each symbol's newest valid tick per trade date, by (ts, seq)."""
    valid = ticks.filter(_valid_tick())
    cols = [c for c in ticks.columns if c not in ("stock_code", "trade_date", "ts", "seq")]
    best = valid.groupBy("stock_code", "trade_date").agg(
        F.max(F.struct("ts", "seq", *cols)).alias("_b"))
    return best.select("stock_code", "trade_date",
                       *[F.col("_b")[c].alias(c) for c in ["ts", "seq", *cols]])


def trade_date_statistics(days: DataFrame) -> DataFrame:
    """Market statistics per trade date over day quotes (one per symbol and date)."""
    return days.groupBy("trade_date").agg(
        _count().alias("total_stocks"),
        r2(exact_mean("price")).alias("avg_close_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        r2(exact_sum("amount")).alias("total_amount"),
        r2(exact_mean("change_percent")).alias("avg_change_percent"),
        F.max("price").alias("max_price"), F.min("price").alias("min_price"),
        *_breadth_aggs())


# Reference SQL (DuckDB dialect) for the snapshot statistics over the feed tables.


def _r2(x: str) -> str:
    return f"floor(100 * ({x}) + 0.5) / 100"


def _mean(c: str) -> str:
    return f"sum(CAST({c} AS DECIMAL(38,10)))::DOUBLE / count({c})"


def _total(c: str) -> str:
    return f"sum(CAST({c} AS DECIMAL(38,10)))::DOUBLE"


DAILY_STATISTICS_SQL = f"""
SELECT snapshot_ts, CAST(snapshot_ts AS DATE) AS stat_date, count(*)::BIGINT AS total_stocks,
       {_r2(_mean('price'))} AS avg_close_price, sum(volume)::BIGINT AS total_volume,
       {_r2(_total('amount'))} AS total_amount,
       {_r2(_mean('change_percent'))} AS avg_change_percent,
       {_r2('max(price)')} AS max_price, {_r2('min(price)')} AS min_price,
       {_r2('max(high)')} AS max_high, {_r2('min(low)')} AS min_low
FROM ({CLEAN_QUOTES_SQL}) GROUP BY snapshot_ts
"""

MARKET_BREADTH_SQL = f"""
SELECT snapshot_ts, count_if(change_percent > 0)::BIGINT AS up_count,
       count_if(change_percent < 0)::BIGINT AS down_count,
       count_if(change_percent = 0)::BIGINT AS flat_count
FROM ({CLEAN_QUOTES_SQL}) GROUP BY snapshot_ts
"""

EXTREME_MOVERS_SQL = f"""
SELECT snapshot_ts,
       first(stock_name ORDER BY change_percent DESC, capture_id, rec_no) AS top_growth_stock,
       {_r2('max(change_percent)')} AS top_growth_value,
       first(stock_name ORDER BY change_percent, capture_id, rec_no) AS bottom_growth_stock,
       {_r2('min(change_percent)')} AS bottom_growth_value
FROM ({CLEAN_QUOTES_SQL}) GROUP BY snapshot_ts
"""

EXCHANGE_STATISTICS_SQL = f"""
SELECT snapshot_ts, market, CASE WHEN market = 'sz' THEN '深市' ELSE '沪市' END AS sector,
       count(*)::BIGINT AS stock_count, {_r2(_mean('price'))} AS avg_price,
       {_r2('max(price)')} AS max_price, {_r2('min(price)')} AS min_price,
       {_r2(_mean('change_percent'))} AS avg_change, {_r2('max(change_percent)')} AS max_change,
       {_r2('min(change_percent)')} AS min_change, sum(volume)::BIGINT AS total_volume,
       {_r2(_total('amount'))} AS total_amount, {_r2(_total('market_cap'))} AS total_market_cap
FROM ({CLEAN_QUOTES_SQL}) GROUP BY snapshot_ts, market
"""

_OVERVIEW = """
SELECT snapshot_ts, '{source}' AS source, count(*)::BIGINT AS total_stocks,
       count_if(change_percent > 0)::BIGINT AS up_count,
       count_if(change_percent < 0)::BIGINT AS down_count,
       count_if(change_percent = 0)::BIGINT AS flat_count,
       {cap} AS total_market_cap, {amount} AS total_amount, {chg} AS avg_change,
       {price} AS avg_close_price, sum(volume)::BIGINT AS total_volume
FROM ({rows}) GROUP BY snapshot_ts
"""


def _overview_sql(rows: str, source: str) -> str:
    return _OVERVIEW.format(source=source, rows=rows, cap=_r2(_total("market_cap")),
                            amount=_r2(_total("amount")), chg=_r2(_mean("change_percent")),
                            price=_r2(_mean("price")))


MARKET_OVERVIEW_SQL = f"""
WITH raw AS ({_overview_sql(SNAPSHOT_QUOTES_SQL, 'raw')}),
cleaned AS ({_overview_sql(CLEAN_QUOTES_SQL, 'cleaned')})
SELECT * FROM cleaned
UNION ALL
SELECT * FROM raw WHERE snapshot_ts NOT IN (SELECT snapshot_ts FROM cleaned)
"""


def _top_sql(col: str) -> str:
    return f"""
SELECT snapshot_ts, rank, stock_code, stock_name, price, change_percent, market_cap FROM (
  SELECT *, (row_number() OVER (PARTITION BY snapshot_ts
             ORDER BY {col} DESC, capture_id, rec_no))::INTEGER AS rank
  FROM ({SNAPSHOT_QUOTES_SQL})) WHERE rank <= 10
"""


TOP_GAINERS_SQL = _top_sql("change_percent")
TOP_MARKET_CAP_SQL = _top_sql("market_cap")

LATEST_SNAPSHOT_SQL = f"""
WITH s AS ({SNAPSHOT_QUOTES_SQL})
SELECT snapshot_ts, stock_code, stock_name, market, price, change_percent, volume, market_cap
FROM s WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM s)
"""

CHANGED_QUOTES_SQL = f"""
WITH s AS ({SNAPSHOT_QUOTES_SQL}),
c AS (SELECT *, lag(row(symbol, stock_code, stock_name, market, price, prev_close, open, high, low,
                        change, change_percent, amplitude, volume, amount, turnover_rate, pe_ratio,
                        circulation_cap, market_cap))
                OVER (PARTITION BY stock_code ORDER BY snapshot_ts) AS prev
      FROM s)
SELECT snapshot_ts, stock_code, stock_name, price, change_percent, volume FROM c
WHERE prev IS NULL OR prev IS DISTINCT FROM row(symbol, stock_code, stock_name, market, price,
      prev_close, open, high, low, change, change_percent, amplitude, volume, amount, turnover_rate,
      pe_ratio, circulation_cap, market_cap)
"""

SNAPSHOT_STATISTICS_SQL = f"""
SELECT d.snapshot_ts, total_stocks, avg_close_price, total_volume, total_amount, avg_change_percent,
       max_price, min_price, max_high, min_low, up_count, down_count, flat_count, top_growth_stock,
       top_growth_value, bottom_growth_stock, bottom_growth_value
FROM ({DAILY_STATISTICS_SQL}) d JOIN ({MARKET_BREADTH_SQL}) b USING (snapshot_ts)
JOIN ({EXTREME_MOVERS_SQL}) m USING (snapshot_ts)
"""

TRADE_DATE_STATISTICS_SQL = f"""
WITH days AS (
  SELECT * FROM ({TICKS_SQL}) WHERE price > 0 AND NOT isnan(price) AND volume > 0
  QUALIFY row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ts DESC, seq DESC) = 1)
SELECT trade_date, count(*)::BIGINT AS total_stocks, {_r2(_mean('price'))} AS avg_close_price,
       sum(volume)::BIGINT AS total_volume, {_r2(_total('amount'))} AS total_amount,
       {_r2(_mean('change_percent'))} AS avg_change_percent, max(price) AS max_price,
       min(price) AS min_price, count_if(change_percent > 0)::BIGINT AS up_count,
       count_if(change_percent < 0)::BIGINT AS down_count,
       count_if(change_percent = 0)::BIGINT AS flat_count
FROM days GROUP BY trade_date
"""

INTRADAY_BARS_SQL = f"""
SELECT stock_code, time_bucket(INTERVAL 5 MINUTE, ts, CAST(ts AS DATE)::TIMESTAMP) AS bar_start, arg_min(price, (ts, seq)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (ts, seq)) AS close, arg_max(volume, (ts, seq)) AS volume, count(*) AS ticks
FROM ({TICKS_SQL}) WHERE price > 0 AND NOT isnan(price) AND volume > 0 GROUP BY ALL
"""
