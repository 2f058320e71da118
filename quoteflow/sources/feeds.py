"""Decoders for the three quote feeds, written as Spark expressions only.

* The delimited feed: captured responses holding records
  ``v_<symbol>="<fields joined by ~>";``, one response per row.
* The JSON quote service: one captured response per symbol and request.
* The quote topic: JSON tick messages keyed by the exchange-suffixed code.

Each decoder has a companion that returns the rows it refused with a reason,
so a job can quarantine them instead of losing them silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.expressions import DECIMAL_TEXT, fenced, keep_where

# ------------------------------------------------------------ delimited feed
RECORD_PATTERN = r'v_(\w+)="([^"]+)"'
MIN_FIELDS = 40

# Zero-based field positions of the delimited feed records.
NAME_FIELD, CODE_FIELD = 1, 2
NUMERIC_FIELDS = {
    "price": 3, "prev_close": 4, "open": 5, "volume_lots": 6, "change": 31, "change_percent": 32,
    "high": 33, "low": 34, "amount_10k": 37, "turnover_rate": 38, "pe_ratio": 39,
}
# Trailing fields that older records may lack; an absent one reads as 0.
OPTIONAL_NUMERIC_FIELDS = {"amplitude": 46, "circulation_cap": 47, "market_cap": 48}

DELIMITED_COLUMNS = [
    "capture_id", "rec_no", "snapshot_ts", "symbol", "stock_code", "stock_name", "market", "price",
    "prev_close", "open", "high", "low", "change", "change_percent", "amplitude", "volume",
    "amount", "turnover_rate", "pe_ratio", "circulation_cap", "market_cap"]


def _feed_records(quote_feed: DataFrame) -> DataFrame:
    """One row per record match in each payload, numbered from 0 within the capture."""
    matches = F.regexp_extract_all(F.col("payload"), F.lit(RECORD_PATTERN), 0)
    recs = quote_feed.select("capture_id", "snapshot_ts", F.posexplode(matches).alias("rec_no", "_m"))
    anchored = "^" + RECORD_PATTERN + "$"
    return fenced(recs.select(
        "capture_id", F.col("rec_no").cast("int").alias("rec_no"), "snapshot_ts",
        F.regexp_extract("_m", anchored, 1).alias("symbol"),
        F.split(F.regexp_extract("_m", anchored, 2), "~", -1).alias("_f")))


def _field_text(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _numeric_ok(text: Column) -> Column:
    return (text == "") | text.rlike(DECIMAL_TEXT)


def _numeric_value(text: Column) -> Column:
    return F.when(text == "", F.lit(0.0)).otherwise(text.try_cast("double"))


def _with_reason(recs: DataFrame) -> DataFrame:
    n = F.size("_f")
    fields_ok = F.lit(True)
    for pos in NUMERIC_FIELDS.values():
        fields_ok = fields_ok & _numeric_ok(_field_text(pos))
    for pos in OPTIONAL_NUMERIC_FIELDS.values():
        fields_ok = fields_ok & ((n <= pos) | _numeric_ok(_field_text(pos)))
    price = _numeric_value(_field_text(NUMERIC_FIELDS["price"]))
    reason = (F.when(n < MIN_FIELDS, "short")
              .when(~fields_ok, "unparseable")
              .when(price <= 0, "non_positive"))
    return recs.withColumn("reason", reason)


def decode_delimited_quotes(quote_feed: DataFrame) -> DataFrame:
    """Typed quotes from captured delimited feed responses.

    A record is dropped when it has fewer than 40 fields, when any numeric
    field read is neither empty (read as 0) nor a plain decimal number, or
    when its price is not positive. Volume arrives in lots of 100 shares and
    amount in units of 10,000 yuan; both are converted. Numbers are rounded
    to 2 places, halves away from zero; text is kept exactly.
    """
    recs = keep_where(_with_reason(_feed_records(quote_feed)), F.col("reason").isNull())

    def num(name: str) -> Column:
        pos = NUMERIC_FIELDS.get(name, OPTIONAL_NUMERIC_FIELDS.get(name))
        text = _field_text(pos)
        return F.when(F.size("_f") <= pos, F.lit(0.0)).otherwise(_numeric_value(text))

    rounded = {name: F.round(num(name), 2) for name in
               ["price", "prev_close", "open", "high", "low", "change", "change_percent",
                "amplitude", "turnover_rate", "pe_ratio", "circulation_cap", "market_cap"]}
    out = recs.select(
        "capture_id", "rec_no", "snapshot_ts", "symbol",
        _field_text(CODE_FIELD).alias("stock_code"),
        _field_text(NAME_FIELD).alias("stock_name"),
        F.when(F.col("symbol").startswith("sz"), "sz").otherwise("sh").alias("market"),
        *[c.alias(n) for n, c in rounded.items()],
        (num("volume_lots") * 100).try_cast("bigint").alias("volume"),
        F.round(num("amount_10k") * 10000, 2).alias("amount"),
    )
    return out.select(*DELIMITED_COLUMNS)


def newest_poll(quote_feed: DataFrame) -> DataFrame:
    """Captures of the newest poll that returned any quote; no others are decoded to find it.

    Looks at the newest poll with a record first and, while all quotes of
    those looked at are refused, at eight times as many.
    """
    polls = quote_feed.filter(F.col("payload").contains('="')).select("snapshot_ts").distinct().orderBy(F.desc("snapshot_ts"))
    n = 1
    while True:
        oldest, found = polls.limit(n).agg(F.min("snapshot_ts"), F.count("*")).first()
        newest = decode_delimited_quotes(quote_feed.filter(F.col("snapshot_ts") >= F.lit(oldest))).agg(F.max("snapshot_ts")).first()[0]
        if newest or found < n:
            return quote_feed.filter(F.col("snapshot_ts") == F.lit(newest))
        n *= 8


def delimited_quote_rejects(quote_feed: DataFrame) -> DataFrame:
    """Refused records with their place, the first reason that applies, and their fields as text."""
    recs = _with_reason(_feed_records(quote_feed))
    return keep_where(recs, F.col("reason").isNotNull()).select(
        "capture_id", "rec_no", "symbol", "reason", "snapshot_ts", F.array_join("_f", "~").alias("record"))


def delimited_outcomes(quote_feed: DataFrame) -> DataFrame:
    """Every record with the reason it is refused for, or null; a capture without records is ``no_record``."""
    recs = keep_where(_with_reason(_feed_records(quote_feed)), F.lit(True)).select(
        "capture_id", "rec_no", "snapshot_ts", "reason", F.array_join("_f", "~").alias("record"))
    bare = quote_feed.filter(~F.coalesce(F.col("payload").rlike(RECORD_PATTERN), F.lit(False))).select(
        "capture_id", F.lit(None).cast("int").alias("rec_no"), "snapshot_ts", F.lit("no_record").alias("reason"), F.col("payload").alias("record"))
    return recs.unionByName(bare)


def delimited_reject_counts(rejects: DataFrame) -> DataFrame:
    """Refused records counted and listed per capture and reason."""
    return (rejects.groupBy("capture_id", "reason")
            .agg(F.min("snapshot_ts").alias("snapshot_ts"), F.count(F.lit(1)).alias("record_count"),
                 F.sort_array(F.collect_list("rec_no")).alias("rec_nos")))


# --------------------------------------------------------- JSON quote service
def _is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    ``from_json`` ignores what follows the value. So the text is put into an
    array, once alone and once before a second element: a text that closes the
    array itself gives the same length twice. Without a closing bracket it can't
    do that, so most texts are read once.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (~F.contains(text, F.lit("]")) | (followed == 2)), F.lit(False))


_JSON_RAW = "data string, _corrupt_record string"
_JSON_TYPED = "data struct<f43: double>"


def _json_quote_parts(json_quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    opts = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}
    raw = F.from_json("body", _JSON_RAW, opts)
    typed = F.from_json("body", _JSON_TYPED)
    listed = F.broadcast(watchlist.select(F.col("secid").alias("_secid"),
                                          F.col("code").alias("stock_code"),
                                          F.col("name").alias("stock_name")))
    parts = fenced(json_quotes.select(
        "capture_id", "captured_at", "secid", "body",
        raw.alias("_raw"), _finite(typed["data"]["f43"]).alias("_f43"), _is_json(F.col("body")).alias("_is_json")))
    data_is_object = F.json_object_keys(F.col("_raw")["data"]).isNotNull()
    is_object = F.col("_is_json") & F.col("_raw")["_corrupt_record"].isNull()
    f43 = F.col("_f43")
    reason = (F.when(F.col("_raw").isNull(), "empty_body")
              .when(~is_object, "malformed_json")
              .when(~data_is_object, "no_data")
              .when(f43.isNull() | F.isnan(f43), "price_not_a_number")
              .when(~(f43 / 100 > 0), "nonpositive_price")
              .when(F.col("stock_code").isNull(), "unknown_secid"))
    joined = parts.join(listed, parts["secid"] == listed["_secid"], "left")
    return joined.withColumn("reason", reason)


def decode_json_quotes(json_quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Prices of watch-list symbols from captured JSON responses.

    ``data.f43`` is the price in cents and must be a JSON number with a
    positive price. Code and name come from the watch-list row with the same
    ``secid``, never from the body. The watch list is a fixed, hand-kept list,
    so it is broadcast.
    """
    parts = keep_where(_json_quote_parts(json_quotes, watchlist), F.col("reason").isNull())
    return parts.select("capture_id", "captured_at", "secid", "stock_code", "stock_name",
                        F.round(F.col("_f43") / 100, 2).alias("price"))


def json_quote_rejects(json_quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Refused JSON responses: ``capture_id``, ``secid`` and ``reason``."""
    parts = _json_quote_parts(json_quotes, watchlist)
    return keep_where(parts, F.col("reason").isNotNull()).select("capture_id", "secid", "reason")


def json_outcomes(json_quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every JSON response with the reason it is refused for, or null."""
    return keep_where(_json_quote_parts(json_quotes, watchlist), F.lit(True)).select("capture_id", "captured_at", "body", "reason")


# ---------------------------------------------------------------- tick topic
TICK_COLUMNS = ["seq", "stock_code", "market", "stock_name", "ts", "trade_date", "price", "change",
                "change_percent", "volume", "amount", "market_cap", "msg_ts"]
CODE_PATTERN = r"^[0-9]{6}(\.(SH|SZ))?$"
TIME_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T]|[0-9]{4}/[0-9]{2}/[0-9]{2} )"
                r"[0-9]{2}:[0-9]{2}:[0-9]{2}$")
_TICK_RAW = ("stock_code string, stock_name string, timestamp string, price string, change string, "
             "amount string, market_cap string, _corrupt_record string")
_TICK_TYPED = "price double, change double, volume bigint, amount double, market_cap double"
_MEASURES = ["price", "change", "amount", "market_cap"]


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def _measure(name: str) -> Column:
    """A JSON number, or a string holding a plain decimal number; else null."""
    typed = F.col("_typed")[name]
    text = F.col("_raw")[name]
    return F.when(typed.isNotNull(), _finite(typed)).otherwise(
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def _tick_parts(tick_stream: DataFrame) -> DataFrame:
    opts = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}
    parts = fenced(tick_stream.select(
        "msg_id", "msg_key", "msg_value", "msg_ts", "kafka_partition",
        F.from_json("msg_value", _TICK_RAW, opts).alias("_raw"),
        F.from_json("msg_value", _TICK_TYPED).alias("_typed"),
        # Producers write a missing measure as a bare NaN, which strict JSON does not know.
        F.when(F.contains("msg_value", F.lit("NaN")), _is_json(F.regexp_replace("msg_value", r":\s*NaN\s*(?=[,}])", ":null")))
        .otherwise(_is_json(F.col("msg_value"))).alias("_is_json")))
    code = F.upper(F.trim(F.col("_raw")["stock_code"]))
    ts_text = F.col("_raw")["timestamp"]
    ts = F.when(ts_text.rlike(TIME_PATTERN),
                F.translate(ts_text, "/T", "- ").try_cast("timestamp_ntz"))
    is_object = F.col("_is_json") & F.col("_raw").isNotNull() & F.col("_raw")["_corrupt_record"].isNull()
    code_ok = F.coalesce(code.rlike(CODE_PATTERN), F.lit(False))
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), "not_a_json_object")
              .when(~code_ok, "invalid_code")
              .when(ts.isNull(), "invalid_timestamp"))
    suffix = F.regexp_extract(code, r"\.(SH|SZ)$", 1)
    key_suffix = F.regexp_extract(F.upper(F.col("msg_key")), r"\.(SH|SZ)$", 1)
    market = F.lower(F.when(suffix != "", suffix).when(key_suffix != "", key_suffix))
    return parts.select(
        "*", reason.alias("reason"), F.substring(code, 1, 6).alias("_code"),
        market.alias("_market"), ts.alias("_ts"))


def decode_ticks(tick_stream: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Typed ticks from quote-topic messages, one row per delivered message.

    The JSON code, trimmed and upper-cased, must be six digits with an
    optional ``.SH``/``.SZ`` suffix; the exchange comes from that suffix, else
    from the message key. Times may use ``-``, ``/`` or ``T``. Measures are
    JSON numbers or strings holding a decimal number; ``NaN`` and anything else
    read as null, and volume must be a JSON integer. ``change`` is absolute, so
    ``change_percent = 100 * change / (price - change)``. Columns named in
    ``keep`` are passed through.
    """
    p = keep_where(_tick_parts(tick_stream), F.col("reason").isNull())
    price, change = _measure("price"), _measure("change")
    base = price - change
    pct = F.when(base != 0, 100 * change / base)
    return p.select(
        F.col("msg_id").alias("seq"), F.col("_code").alias("stock_code"),
        F.col("_market").alias("market"), F.col("_raw")["stock_name"].alias("stock_name"),
        F.col("_ts").alias("ts"), F.to_date("_ts").alias("trade_date"),
        price.alias("price"), change.alias("change"), pct.alias("change_percent"),
        F.col("_typed")["volume"].alias("volume"), _measure("amount").alias("amount"),
        _measure("market_cap").alias("market_cap"), "msg_ts", *keep)


def first_deliveries(tick_stream: DataFrame) -> DataFrame:
    """Messages without their redeliveries.

    A redelivery repeats the key and value of a message with a smaller
    ``msg_id``; per distinct (key, value) only the first delivery is kept. The
    aggregate buffers are fixed-width, so Spark hash-aggregates on the map
    side before the shuffle.
    """
    return (tick_stream.groupBy("msg_key", "msg_value")
            .agg(F.min("msg_id").alias("msg_id"),
                 F.min_by("msg_ts", "msg_id").alias("msg_ts"),
                 F.min_by("kafka_partition", "msg_id").alias("kafka_partition")))


def ingest_ticks(tick_stream: DataFrame) -> DataFrame:
    """Decoded ticks with redeliveries dropped: one row per distinct decodable message."""
    return decode_ticks(first_deliveries(tick_stream))


def tick_rejects(tick_stream: DataFrame) -> DataFrame:
    """Undecodable messages: ``msg_id`` and ``reason``."""
    return keep_where(_tick_parts(tick_stream), F.col("reason").isNotNull()).select("msg_id", "reason")


def tick_outcomes(tick_stream: DataFrame) -> DataFrame:
    """Every message with the reason it cannot be decoded for, or null."""
    return keep_where(_tick_parts(tick_stream), F.lit(True)).select("msg_id", "msg_ts", "msg_value", "reason")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Typed ticks as topic messages: key ``<code>.<SH|SZ>`` and a JSON value.

    Rows without an exchange cannot be keyed and are not published. Nulls are
    written as JSON null so that decoding gives the same row back.
    """
    key = F.concat(F.col("stock_code"), F.lit("."), F.upper(F.col("market")))
    value = F.struct(
        key.alias("stock_code"), F.col("stock_name"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        "price", "change", "volume", "amount", "market_cap")
    return (ticks.filter(F.col("market").isNotNull())
            .select(key.alias("msg_key"),
                    F.to_json(value, {"ignoreNullFields": "false"}).alias("msg_value")))


# Reference SQL (DuckDB dialect) stating what the decoders above return, over
# views named after the input tables.
_NUM_OK = r"(t = '' OR regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))"

DECODE_DELIMITED_QUOTES_SQL = r"""
WITH m AS (
  SELECT capture_id, snapshot_ts,
         regexp_extract_all(payload, 'v_(\w+)="([^"]+)"', 1) AS syms,
         regexp_extract_all(payload, 'v_(\w+)="([^"]+)"', 2) AS bodies
  FROM quote_feed WHERE payload IS NOT NULL),
r AS (
  SELECT capture_id, snapshot_ts, (i - 1)::INTEGER AS rec_no, syms[i] AS symbol,
         string_split(bodies[i], '~') AS f
  FROM m, range(1, len(syms) + 1) AS t(i)),
fields AS (
  SELECT *, len(f) AS n,
    [f[4], f[5], f[6], f[7], f[32], f[33], f[34], f[35], f[38], f[39], f[40],
     CASE WHEN len(f) > 46 THEN f[47] ELSE '0' END,
     CASE WHEN len(f) > 47 THEN f[48] ELSE '0' END,
     CASE WHEN len(f) > 48 THEN f[49] ELSE '0' END] AS nums
  FROM r),
ok AS (
  SELECT * FROM fields
  WHERE n >= 40
    AND list_bool_and(list_transform(nums, lambda t: """ + _NUM_OK + r"""))
    AND (CASE WHEN nums[1] = '' THEN 0 ELSE CAST(nums[1] AS DOUBLE) END) > 0)
SELECT capture_id, rec_no, snapshot_ts, symbol, f[3] AS stock_code, f[2] AS stock_name,
       CASE WHEN starts_with(symbol, 'sz') THEN 'sz' ELSE 'sh' END AS market,
       round(CAST(CASE WHEN nums[1] = '' THEN '0' ELSE nums[1] END AS DECIMAL(38,10)), 2)::DOUBLE AS price,
       round(CAST(CASE WHEN nums[2] = '' THEN '0' ELSE nums[2] END AS DECIMAL(38,10)), 2)::DOUBLE AS prev_close,
       round(CAST(CASE WHEN nums[3] = '' THEN '0' ELSE nums[3] END AS DECIMAL(38,10)), 2)::DOUBLE AS open,
       round(CAST(CASE WHEN nums[7] = '' THEN '0' ELSE nums[7] END AS DECIMAL(38,10)), 2)::DOUBLE AS high,
       round(CAST(CASE WHEN nums[8] = '' THEN '0' ELSE nums[8] END AS DECIMAL(38,10)), 2)::DOUBLE AS low,
       round(CAST(CASE WHEN nums[5] = '' THEN '0' ELSE nums[5] END AS DECIMAL(38,10)), 2)::DOUBLE AS change,
       round(CAST(CASE WHEN nums[6] = '' THEN '0' ELSE nums[6] END AS DECIMAL(38,10)), 2)::DOUBLE AS change_percent,
       round(CAST(CASE WHEN nums[12] = '' THEN '0' ELSE nums[12] END AS DECIMAL(38,10)), 2)::DOUBLE AS amplitude,
       CAST(trunc(CAST(CASE WHEN nums[4] = '' THEN '0' ELSE nums[4] END AS DOUBLE) * 100) AS BIGINT) AS volume,
       round(CAST(CASE WHEN nums[9] = '' THEN '0' ELSE nums[9] END AS DECIMAL(38,10)) * 10000, 2)::DOUBLE AS amount,
       round(CAST(CASE WHEN nums[10] = '' THEN '0' ELSE nums[10] END AS DECIMAL(38,10)), 2)::DOUBLE AS turnover_rate,
       round(CAST(CASE WHEN nums[11] = '' THEN '0' ELSE nums[11] END AS DECIMAL(38,10)), 2)::DOUBLE AS pe_ratio,
       round(CAST(CASE WHEN nums[13] = '' THEN '0' ELSE nums[13] END AS DECIMAL(38,10)), 2)::DOUBLE AS circulation_cap,
       round(CAST(CASE WHEN nums[14] = '' THEN '0' ELSE nums[14] END AS DECIMAL(38,10)), 2)::DOUBLE AS market_cap
FROM ok
"""

JSON_QUOTE_PRICES_SQL = r"""
SELECT q.capture_id, q.captured_at, q.secid, w.code AS stock_code, w.name AS stock_name,
       round(CAST(json_extract(q.body, '$.data.f43') AS DOUBLE) / 100, 2) AS price
FROM json_quotes q JOIN watchlist w ON q.secid = w.secid
WHERE json_valid(q.body) AND json_type(q.body) = 'OBJECT'
  AND json_type(q.body, '$.data') = 'OBJECT'
  AND json_type(q.body, '$.data.f43') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  AND NOT isnan(CAST(json_extract(q.body, '$.data.f43') AS DOUBLE))
  AND CAST(json_extract(q.body, '$.data.f43') AS DOUBLE) / 100 > 0
"""

_JSON_NUMBER = """CASE
    WHEN json_type(msg_value, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      THEN CASE WHEN isfinite(TRY_CAST(json_extract(msg_value, '$.{f}') AS DOUBLE))
                THEN TRY_CAST(json_extract(msg_value, '$.{f}') AS DOUBLE) END
    WHEN json_type(msg_value, '$.{f}') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(msg_value, '$.{f}'),
                               '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
      THEN CAST(json_extract_string(msg_value, '$.{f}') AS DOUBLE)
  END"""

_TICK_PARTS_SQL = """
SELECT msg_id, msg_key, msg_value, msg_ts, code,
       substr(code, 1, 6) AS stock_code,
       lower(CASE WHEN regexp_matches(code, '\\.(SH|SZ)$') THEN right(code, 2)
                  WHEN regexp_matches(upper(msg_key), '\\.(SH|SZ)$') THEN right(upper(msg_key), 2)
             END) AS market,
       json_extract_string(msg_value, '$.stock_name') AS stock_name,
       CASE WHEN regexp_full_match(t, '([0-9]{4}-[0-9]{2}-[0-9]{2}[ T]|[0-9]{4}/[0-9]{2}/[0-9]{2} )[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(replace(replace(t, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS ts,
       """ + _JSON_NUMBER.format(f="price") + """ AS price,
       """ + _JSON_NUMBER.format(f="change") + """ AS change,
       CASE WHEN json_type(msg_value, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(msg_value, '$.volume') AS BIGINT) END AS volume,
       """ + _JSON_NUMBER.format(f="amount") + """ AS amount,
       """ + _JSON_NUMBER.format(f="market_cap") + """ AS market_cap
FROM (SELECT *, upper(trim(json_extract_string(msg_value, '$.stock_code'))) AS code,
             json_extract_string(msg_value, '$.timestamp') AS t
      FROM {source}
      WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT')
WHERE regexp_full_match(code, '[0-9]{{6}}(\\.(SH|SZ))?')
"""

_TICK_SELECT = """
SELECT msg_id AS seq, stock_code, market, stock_name, ts, CAST(ts AS DATE) AS trade_date, price,
       change, CASE WHEN price - change <> 0 THEN 100 * change / (price - change) END
         AS change_percent, volume, amount, market_cap, msg_ts
FROM ({parts}) WHERE ts IS NOT NULL
"""

READ_TICK_STREAM_SQL = _TICK_SELECT.format(parts=_TICK_PARTS_SQL.replace("{source}", "tick_stream")
                                           .replace("{{", "{").replace("}}", "}"))

TICKS_SQL = _TICK_SELECT.format(parts=_TICK_PARTS_SQL.replace(
    "{source}", "(SELECT * FROM tick_stream QUALIFY row_number() OVER "
                "(PARTITION BY msg_key, msg_value ORDER BY msg_id) = 1)")
    .replace("{{", "{").replace("}}", "}"))
