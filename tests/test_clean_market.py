import datetime as dt

from pyspark.sql import functions as F

from quoteflow.operators import clean as cl
from quoteflow.operators import market as mk

SNAP = ("capture_id bigint, rec_no int, snapshot_ts timestamp_ntz, stock_code string, "
        "stock_name string, market string, price double, high double, low double, "
        "change_percent double, volume bigint, amount double, market_cap double")
T0 = dt.datetime(2025, 1, 2, 9, 30)


def _quotes(spark, changes, ts=T0, price=10.0, volume=100):
    rows = [(1, i, ts, f"{i:06d}", f"n{i}", "sz" if i % 2 else "sh", price, price, price, c, volume,
             1000.0, 5.0) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, SNAP)


def test_sigma_filter_needs_eleven_rows(spark):
    nine_and_one = _quotes(spark, [0.0] * 9 + [100.0])
    assert cl.sigma_filter(nine_and_one).count() == 10
    ten_and_one = _quotes(spark, [0.0] * 10 + [100.0])
    kept = [r.change_percent for r in cl.sigma_filter(ten_and_one).collect()]
    assert sorted(kept) == [0.0] * 10
    constant = _quotes(spark, [0.1] * 30)
    assert cl.sigma_filter(constant).count() == 30


def test_cleaning_report_charges_first_rule(spark):
    rows = [
        (1, 0, T0, "a", "a", "sz", None, 1.0, 1.0, 1.0, 0, 1.0, 1.0),           # missing and volume 0
        (1, 1, T0, "b", "b", "sz", float("nan"), 1.0, 1.0, 1.0, 10, 1.0, 1.0),  # NaN price
        (1, 2, T0, "c", "c", "sz", -1.0, 1.0, 1.0, 1.0, 10, 1.0, 1.0),          # price
        (1, 3, T0, "d", "d", "sz", 1.0, 1.0, 1.0, 1.0, 0, 1.0, 1.0),            # volume
        (1, 4, T0, "e", "e", "sz", 1.0, 1.0, 1.0, 1.0, 10, 1.0, 1.0),           # kept
    ]
    snap = spark.createDataFrame(rows, SNAP)
    rep = cl.cleaning_report(snap).collect()[0]
    assert (rep.input_rows, rep.missing, rep.nonpositive_price, rep.nonpositive_volume,
            rep.outlier, rep.kept) == (5, 2, 1, 1, 0, 1)
    assert cl.clean_quotes(snap).count() == 1
    assert cl.cleaning_report(snap.limit(0)).count() == 0


def test_snapshot_quotes_keep_the_last_capture(spark):
    decoded = spark.createDataFrame(
        [(1, 0, T0, "sz000001", "000001", "a", "sz") + (1.0,) * 8 + (1, 1.0, 1.0, 1.0, 1.0, 1.0),
         (2, 0, T0, "sz000001", "000001", "b", "sz") + (2.0,) * 8 + (1, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "capture_id bigint, rec_no int, snapshot_ts timestamp_ntz, symbol string, stock_code string, "
        "stock_name string, market string, price double, prev_close double, open double, high double, "
        "low double, change double, change_percent double, amplitude double, volume bigint, "
        "amount double, turnover_rate double, pe_ratio double, circulation_cap double, "
        "market_cap double")
    rows = cl.snapshot_quotes(decoded).collect()
    assert [(r.capture_id, r.stock_name) for r in rows] == [(2, "b")]


def test_statistics_breadth_and_movers(spark):
    snap = _quotes(spark, [1.5, -2.0, 0.0, 1.5, -2.0])
    stats = mk.daily_statistics(snap).collect()[0]
    assert stats.total_stocks == 5 and stats.stat_date == T0.date()
    assert stats.avg_change_percent == -0.2
    breadth = mk.market_breadth(snap).collect()[0]
    assert (breadth.up_count, breadth.down_count, breadth.flat_count) == (2, 2, 1)
    movers = mk.extreme_movers(snap).collect()[0]
    assert (movers.top_growth_stock, movers.top_growth_value) == ("n0", 1.5)
    assert (movers.bottom_growth_stock, movers.bottom_growth_value) == ("n1", -2.0)
    combined = mk.snapshot_statistics(snap).collect()[0]
    assert combined.top_growth_stock == "n0" and combined.up_count == 2


def test_exchange_statistics_labels(spark):
    snap = _quotes(spark, [1.0, 2.0, 3.0]).withColumn(
        "market", F.when(F.col("rec_no") == 2, F.lit(None)).otherwise(F.col("market")))
    rows = {r.market: r for r in mk.exchange_statistics(snap).collect()}
    assert rows["sz"].sector == "深市" and rows["sh"].sector == "沪市" and rows[None].sector == "沪市"


def test_top_lists_break_ties_by_capture_position(spark):
    snap = _quotes(spark, [5.0] * 12)
    top = mk.top_gainers(snap).orderBy("rank").collect()
    assert [r.stock_code for r in top] == [f"{i:06d}" for i in range(10)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_market_overview_falls_back_to_raw(spark):
    good = _quotes(spark, [1.0, 2.0])
    bad = _quotes(spark, [1.0], ts=T0 + dt.timedelta(minutes=1), volume=0)
    snap = good.unionByName(bad)
    rows = {r.snapshot_ts: r for r in mk.market_overview(snap, cl.clean_quotes(snap)).collect()}
    assert rows[T0].source == "cleaned" and rows[T0].total_stocks == 2
    assert rows[T0 + dt.timedelta(minutes=1)].source == "raw"


def test_changed_quotes_and_latest_snapshot(spark):
    def q(minute, price, code="000001"):
        return (1, minute, T0 + dt.timedelta(minutes=minute), "sz" + code, code, "n", "sz", price,
                1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 10, 1.0, 1.0, 1.0, 1.0, 1.0)
    schema = ("capture_id bigint, rec_no int, snapshot_ts timestamp_ntz, symbol string, "
              "stock_code string, stock_name string, market string, price double, prev_close double, "
              "open double, high double, low double, change double, change_percent double, "
              "amplitude double, volume bigint, amount double, turnover_rate double, pe_ratio double, "
              "circulation_cap double, market_cap double")
    snap = spark.createDataFrame([q(0, 1.0), q(1, 1.0), q(2, 2.0), q(3, 1.0), q(0, 5.0, "000002")],
                                 schema)
    emitted = mk.changed_quotes(snap).filter("stock_code = '000001'").collect()
    assert len(emitted) == 3
    assert mk.changed_quotes(snap, include_ts=True).count() == 5
    latest = mk.latest_snapshot(snap).collect()
    assert [(r.stock_code, r.snapshot_ts) for r in latest] == [("000001", T0 + dt.timedelta(minutes=3))]
