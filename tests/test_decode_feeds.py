import datetime as dt

from quoteflow.sources import feeds


def _record(symbol, n_fields=52, **fields):
    """A delimited feed record with plausible default fields; made up for the test."""
    f = ["1", "测试农业", symbol[2:], "10.15", "10.18", "10.20", "125000"] + ["0"] * (n_fields - 7)
    defaults = {31: "-0.03", 32: "-0.29", 33: "10.30", 34: "10.05", 37: "12687.5", 38: "2.35",
                39: "28.50", 46: "2.46", 47: "100.12", 48: "128.56"}
    for i, v in {**defaults, **{int(k[1:]): v for k, v in fields.items()}}.items():
        if i < n_fields:
            f[i] = v
    return f'v_{symbol}="' + "~".join(f) + '";'


def test_delimited_decoding_edge_cases(spark):
    payload = "\n".join([
        _record("sz000860"),                      # full record
        _record("sh600598", n_fields=40),         # 40 fields: optional fields read as 0
        _record("sz000001", n_fields=39),         # too short
        _record("sz000002", f6=""),               # blank volume reads as 0
        _record("sz000003", f32="--"),            # unparseable number
        _record("sz000004", f3="0.00"),           # suspended: price 0
        _record("bj830001"),                      # unknown prefix counts as sh
    ])
    feed = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2, 9, 30), payload), (2, dt.datetime(2025, 1, 2, 9, 30), None),
         (3, dt.datetime(2025, 1, 2, 9, 30), "no records here")],
        "capture_id bigint, snapshot_ts timestamp_ntz, payload string")
    rows = {r.symbol: r for r in feeds.decode_delimited_quotes(feed).collect()}
    assert set(rows) == {"sz000860", "sh600598", "sz000002", "bj830001"}
    full = rows["sz000860"]
    assert (full.rec_no, full.stock_code, full.market, full.price) == (0, "000860", "sz", 10.15)
    assert full.volume == 12_500_000 and full.amount == 126_875_000.0
    assert (full.amplitude, full.circulation_cap, full.market_cap) == (2.46, 100.12, 128.56)
    short = rows["sh600598"]
    assert (short.amplitude, short.circulation_cap, short.market_cap) == (0.0, 0.0, 0.0)
    assert short.market == "sh" and short.rec_no == 1
    assert rows["sz000002"].volume == 0
    assert rows["bj830001"].market == "sh"
    rejects = {(r.symbol, r.reason) for r in feeds.delimited_quote_rejects(feed).collect()}
    assert rejects == {("sz000001", "short"), ("sz000003", "unparseable"),
                       ("sz000004", "non_positive")}
    counts = feeds.delimited_reject_counts(feeds.delimited_quote_rejects(feed)).collect()
    assert sum(r.record_count for r in counts) == 3


def test_rounding_is_half_away_from_zero(spark):
    payload = _record("sz000860", f3="2.675", f31="-2.675")
    feed = spark.createDataFrame([(1, dt.datetime(2025, 1, 2), payload)],
                                 "capture_id bigint, snapshot_ts timestamp_ntz, payload string")
    row = feeds.decode_delimited_quotes(feed).collect()[0]
    assert (row.price, row.change) == (2.68, -2.68)


def test_json_quotes(spark):
    # Responses and watch list made up for the test.
    watch = spark.createDataFrame(
        [("600100", "sh", "甲", "sh600100", "1.600100"), ("000100", "sz", "乙", "sz000100", None)],
        "code string, market string, name string, symbol string, secid string")
    bodies = [
        (1, "1.600100", '{"data": {"f43": 1059, "f57": "999999", "f58": "wrong"}}'),
        (2, "1.600100", '{"data": null}'),
        (3, "1.600100", '{"data": {"f44": 1}}'),
        (4, "1.600100", '{"data": {"f43": "-"}}'),
        (5, "1.600100", '{"data": {"f43": 0}}'),
        (6, "1.600100", '{"data": {"f43": 10'),
        (7, "1.600100", None),
        (8, "0.999999", '{"data": {"f43": 1000}}'),
        (9, "1.600100", '{"data": {"f43": "1059"}}'),
        (10, "1.600100", '{"data": {"f43": 1059}}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2025, 1, 2), s, b) for i, s, b in bodies],
                               "capture_id bigint, captured_at timestamp_ntz, secid string, body string")
    rows = feeds.decode_json_quotes(df, watch).collect()
    assert sorted((r.capture_id, r.stock_code, r.stock_name, r.price) for r in rows) == [
        (1, "600100", "甲", 10.59), (10, "600100", "甲", 10.59)]
    reasons = dict((r.capture_id, r.reason) for r in feeds.json_quote_rejects(df, watch).collect())
    assert reasons == {2: "no_data", 3: "price_not_a_number", 4: "price_not_a_number",
                       5: "nonpositive_price", 6: "malformed_json", 7: "empty_body",
                       8: "unknown_secid", 9: "price_not_a_number"}


def _msg(i, key, value, ts=dt.datetime(2025, 1, 2, 10, 0, 1)):
    return (i, 0, key, value, ts)


TICK_SCHEMA = "msg_id bigint, kafka_partition int, msg_key string, msg_value string, msg_ts timestamp_ntz"


def test_tick_decoding(spark):
    # Topic messages made up for the test.
    base = '"stock_name": "\\u7532", "timestamp": "2025-01-02 09:57:54", "price": 10.17, ' \
           '"change": -0.13, "volume": 149700, "amount": 1522449.0, "market_cap": 21.2'
    msgs = [
        _msg(1, "000101.SZ", '{"stock_code": "000101.SZ", ' + base + '}'),
        _msg(2, "600100.SH", '{"stock_code": " 600100.sh", ' + base + '}'),
        _msg(3, "300100.SZ", '{"stock_code": "300100", ' + base + '}'),
        _msg(4, "300100", '{"stock_code": "300100", ' + base + '}'),
        _msg(5, "000101.SZ", '{"stock_code": "000101.SZ", "timestamp": "2025/01/02 09:57:55", '
                             '"price": "10.05", "change": NaN, "volume": "100"}'),
        _msg(6, "000101.SZ", '{"stock_code": "000101.SZ", "timestamp": "2025-01-02T09:57:56", '
                             '"price": NaN, "change": 0.1, "volume": 1.5}'),
        _msg(7, "000101.SZ", '{"stock_code": "000101.SZ", "timestamp": null, "price": 1}'),
        _msg(8, "000101.SZ", '{"stock_code": "0001", "timestamp": "2025-01-02 09:57:54"}'),
        _msg(9, "000101.SZ", 'heartbeat'),
        _msg(10, "000101.SZ", None),
        _msg(11, "000101.SZ", '{"stock_code": "000101.SZ", "timestamp": "2025-01-02 09:5'),
        _msg(12, "000101.SZ", '{"stock_code": "000101.SZ", "timestamp": "2025-13-02 09:57:54"}'),
    ]
    df = spark.createDataFrame(msgs, TICK_SCHEMA)
    rows = {r.seq: r for r in feeds.decode_ticks(df).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    assert (rows[1].stock_code, rows[1].market, rows[1].stock_name) == ("000101", "sz", "甲")
    assert rows[1].ts == dt.datetime(2025, 1, 2, 9, 57, 54)
    assert rows[1].trade_date == dt.date(2025, 1, 2)
    assert abs(rows[1].change_percent - 100 * -0.13 / (10.17 + 0.13)) < 1e-12
    assert (rows[2].stock_code, rows[2].market) == ("600100", "sh")
    assert rows[3].market == "sz" and rows[4].market is None
    assert (rows[5].price, rows[5].change, rows[5].volume, rows[5].change_percent) == (10.05, None, None, None)
    assert rows[5].ts == dt.datetime(2025, 1, 2, 9, 57, 55)
    assert (rows[6].price, rows[6].volume) == (None, None)
    reasons = dict((r.msg_id, r.reason) for r in feeds.tick_rejects(df).collect())
    assert reasons == {7: "invalid_timestamp", 8: "invalid_code", 9: "not_a_json_object",
                       10: "not_a_json_object", 11: "not_a_json_object", 12: "invalid_timestamp"}


def test_brackets_in_a_message_do_not_hide_what_follows_it(spark):
    one = '{"stock_code": "000101", "timestamp": "2025-01-02 09:57:54", "price": %s, "stock_name": "%s"}'
    msgs = [_msg(1, "k", one % ("10.5", "a]b")), _msg(2, "k", one % ("NaN", "a]")), _msg(3, "k", one % ("NaN", "a")),
            _msg(4, "k", one % ("10.5", "a") + "],[1"), _msg(5, "k", one % ("10.5", "a") + "]"), _msg(6, "k", one % ("10.5", "a") + ",1")]
    df = spark.createDataFrame(msgs, TICK_SCHEMA)
    assert {r.seq: r.price for r in feeds.decode_ticks(df).collect()} == {1: 10.5, 2: None, 3: None}
    assert {(r.msg_id, r.reason) for r in feeds.tick_rejects(df).collect()} == {(i, "not_a_json_object") for i in (4, 5, 6)}


def test_redeliveries_keep_the_first_delivery(spark):
    v = '{"stock_code": "000101.SZ", "timestamp": "2025-01-02 09:57:54", "price": 10.0, ' \
        '"change": 0.1, "volume": 100, "amount": 1000.0, "market_cap": 1.0}'
    df = spark.createDataFrame([_msg(7, "000101.SZ", v), _msg(3, "000101.SZ", v),
                                _msg(9, "000101.SZ", v.replace("10.0", "10.5"))], TICK_SCHEMA)
    assert sorted(r.seq for r in feeds.ingest_ticks(df).collect()) == [3, 9]
    assert len(feeds.decode_ticks(df).collect()) == 3


def test_encode_then_decode_round_trip(spark):
    ticks = spark.createDataFrame(
        [(1, "600100", "sh", "皖恒渔业", dt.datetime(2025, 1, 2, 9, 30, 1), dt.date(2025, 1, 2), 25.85,
          0.33, 1.2932, 7516500, 194300000.0, 294.91, dt.datetime(2025, 1, 2, 9, 30, 2)),
         (2, "000100", "sz", None, dt.datetime(2025, 1, 2, 9, 30, 1), dt.date(2025, 1, 2), None,
          None, None, None, None, None, dt.datetime(2025, 1, 2, 9, 30, 2)),
         (3, "300100", None, "x", dt.datetime(2025, 1, 2, 9, 30, 1), dt.date(2025, 1, 2), 1.0,
          0.0, 0.0, 1, 1.0, 1.0, dt.datetime(2025, 1, 2, 9, 30, 2))],
        "seq bigint, stock_code string, market string, stock_name string, ts timestamp_ntz, "
        "trade_date date, price double, change double, change_percent double, volume bigint, "
        "amount double, market_cap double, msg_ts timestamp_ntz")
    msgs = feeds.encode_ticks(ticks)
    assert sorted(r.msg_key for r in msgs.collect()) == ["000100.SZ", "600100.SH"]
    from pyspark.sql import functions as F
    topic = msgs.select(F.lit(1).cast("bigint").alias("msg_id"), F.lit(0).alias("kafka_partition"),
                        "msg_key", "msg_value", F.lit(None).cast("timestamp_ntz").alias("msg_ts"))
    cols = ["stock_code", "market", "stock_name", "ts", "price", "change", "volume", "amount",
            "market_cap"]
    back = sorted(tuple(r) for r in feeds.decode_ticks(topic).select(*cols).collect())
    want = sorted(tuple(r) for r in ticks.filter("market is not null").select(*cols).collect())
    assert back == want
