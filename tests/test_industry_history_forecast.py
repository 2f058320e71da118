import datetime as dt
from quoteflow.operators import history as hs
from quoteflow.operators import industry as ind

D0 = dt.date(2026, 5, 7)


def _direction(spark, closes, code="002299"):
    rows = [(code, D0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    enriched = spark.createDataFrame(rows, "stock_code string, trade_date date, closing_price double")
    return ind.price_direction(enriched)


def test_longest_up_streak(spark):
    streak = ind.longest_up_streak(
        _direction(spark, [15.98, 15.80, 16.03, 16.08, 16.40, 16.47, 16.09])).collect()[0]
    assert (streak.max_up_days, streak.any_up) == (4, 1)
    flat = ind.longest_up_streak(_direction(spark, [3.0, 3.0, 2.0])).collect()[0]
    assert (flat.max_up_days, flat.any_up) == (0, 0)
    one = ind.longest_up_streak(_direction(spark, [3.0])).collect()[0]
    assert (one.max_up_days, one.any_up) == (0, 0)


def test_top_stocks_ties_share_rank(spark):
    perf = spark.createDataFrame(
        [("x", "a", 3.0, 1), ("x", "b", 3.0, 1), ("x", "c", 2.0, 1), ("x", "d", 1.0, 1),
         ("x", "e", None, 1), (None, "f", None, 1)],
        "industry string, stock_code string, avg_change double, total_volume bigint")
    rows = {r.stock_code: r.rank for r in ind.top_stocks_per_industry(perf).collect()}
    assert rows == {"a": 1, "b": 1, "c": 3, "f": 1}


def _history(spark, prices, code="000860"):
    """Prices oldest first, as a history with pos 1 for the newest."""
    n = len(prices)
    rows = [(i, code, dt.datetime(2025, 6, 1, 10, 0) + dt.timedelta(minutes=i), p, n - i)
            for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "seq bigint, stock_code string, ts timestamp_ntz, price double, pos int")


def test_recent_history_keeps_latest_valid_ticks(spark):
    rows = [(i, "a", dt.datetime(2025, 1, 1, 10) + dt.timedelta(minutes=i % 7), float(i), 10)
            for i in range(1, 30)] + [(100, "a", dt.datetime(2025, 1, 2), 0.0, 10)]
    ticks = spark.createDataFrame(rows, "seq bigint, stock_code string, ts timestamp_ntz, price double, volume bigint")
    hist = hs.recent_history(ticks, 5).orderBy("pos").collect()
    assert len(hist) == 5 and hist[0].pos == 1
    assert all(r.price > 0 for r in hist)
    assert [r.ts.minute for r in hist] == [6, 6, 6, 6, 5]


def test_scaling_and_windows(spark):
    h = _history(spark, [1.0, 3.0, 2.0, 5.0])
    scaled = {r.price: r.scaled for r in hs.minmax_scale(h).collect()}
    assert scaled == {1.0: 0.0, 3.0: 0.5, 2.0: 0.25, 5.0: 1.0}
    const = hs.minmax_scale(_history(spark, [2.0, 2.0])).collect()
    assert {r.scaled for r in const} == {0.0}
    wins = hs.training_windows(hs.minmax_scale(h), 2).orderBy("seq").collect()
    assert [(r.features, r.label) for r in wins] == [([0.0, 0.5], 0.25), ([0.5, 0.25], 1.0)]


def test_volatility_confidence(spark):
    assert hs.volatility_confidence(_history(spark, [1.0] * 9)).collect()[0].confidence == 0.5
    assert hs.volatility_confidence(_history(spark, [2.0] * 12)).collect()[0].confidence == 0.95


def _snapshot(spark, price, change):
    return spark.createDataFrame(
        [(dt.datetime(2026, 6, 17, 15, 0), "000860", price, change)],
        "snapshot_ts timestamp_ntz, stock_code string, price double, change_percent double")
