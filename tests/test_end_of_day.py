"""Daily bars from captures that arrive late, in any order or again, and holders whose reports differ."""

import datetime as dt

from quoteflow.operators import holders as hd
from quoteflow.operators import indicators as it
from quoteflow.plans import warehouse as pw
from quoteflow.sources import feeds


def capture(number, day, hour, code, price):
    """A made-up response with one record."""
    fields = ["x", "名", code, str(price), "1", "1", "10"] + ["1"] * 43
    return (number, dt.datetime(2025, 3, day, hour), f'v_sz{code}="{"~".join(fields)}";')


def test_bars_do_not_depend_on_the_order_of_captures(spark, scratch):
    captures = [capture(1, 3, 10, "000001", 5), capture(2, 3, 14, "000001", 6), capture(3, 4, 10, "000001", 7),
                capture(4, 3, 11, "000002", 0), (5, dt.datetime(2025, 3, 5), None)]
    found = []
    for name, loads in (("once", [captures]), ("reversed", [captures[2:], captures[1:2], captures[:1], captures[:1]])):
        for i, load in enumerate(loads):
            data = f"{scratch}/{name}-{i}"
            spark.createDataFrame(load, "capture_id long, snapshot_ts timestamp_ntz, payload string").write.parquet(f"{data}/quote_feed.parquet")
            bars = pw.end_of_day_load(spark, data, root=f"{scratch}/{name}")
        found.append(sorted(map(tuple, bars.collect())))
        assert sorted(map(tuple, pw.valid_bars(spark, f"{scratch}/{name}").collect())) == found[-1]  # stands in for the warehouse table
    assert found[0] == found[1]
    assert [(r[0], r[1].day, float(r[3])) for r in found[0]] == [("000001", 3, 6.0), ("000001", 4, 7.0)]


def test_newest_poll_passes_over_failed_ones(spark):
    schema = "capture_id long, snapshot_ts timestamp_ntz, payload string"
    refused = [capture(10 + i, 5, i, "000001", 0) for i in range(12)]
    feed = spark.createDataFrame([capture(1, 3, 10, "000001", 5), capture(2, 4, 10, "000001", 6), *refused, (99, dt.datetime(2025, 3, 6), None)], schema)
    assert [r.capture_id for r in feeds.newest_poll(feed).collect()] == [2]
    assert feeds.newest_poll(feed.filter("capture_id > 9")).count() == 0 == feeds.newest_poll(feed.limit(0)).count()


def test_holders_enter_leave_and_return(spark):
    day = lambda i: dt.date(2025, 3 * i, 1)
    rows = [("1", day(1), " A(x)", 5), ("1", day(1), "B", None), ("1", day(2), "B", 7), ("1", day(2), "B", 8), ("1", day(3), "A（x）", 4),
            ("1", day(3), "B", 9), ("1", day(3), " ", 9), ("2", day(1), "B", 2), ("1", day(4), None, 1)]
    holders = spark.createDataFrame(rows, "stock_code string, report_date date, shareholder_name string, shareholding_amount long")
    got = {(r.report_date.month // 3, r.holder): (r.action, r.amount, r.previous_amount) for r in hd.holder_changes(holders).collect()}
    assert got == {(2, "A（x）"): ("left", None, 5), (2, "B"): (None, 8, None), (3, "A（x）"): ("entered", 4, None), (3, "B"): ("raised", 9, 8),
                   (4, "A（x）"): ("left", None, 4), (4, "B"): ("left", None, 9)}
    assert hd.holder_changes(holders.limit(0)).count() == 0


def test_lines_of_two_bars_and_of_a_constant_price(spark):
    rows = [("1", dt.date(2025, 1, 2), "10"), ("1", dt.date(2025, 1, 3), "11"), *(("2", dt.date(2025, 1, d), "3.3") for d in range(1, 8))]
    bars = spark.createDataFrame(rows, "stock_code string, trade_date date, price string").selectExpr(
        "stock_code", "trade_date", "cast(price as decimal(10,2)) closing_price")
    got = sorted(it.technical_indicators(bars).collect())
    assert (got[1].dif, got[1].dea, got[1].macd, got[1].ma5) == (0.0798, 0.0160, 0.1276, None)
    assert all(r.dif == r.dea == r.macd == 0 for r in got[2:]) and [r.ma5 for r in got[2:]] == [None] * 4 + [3.3] * 3
