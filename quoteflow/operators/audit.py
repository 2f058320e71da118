"""What became of every delivered item: accepted, repeated, or refused and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.warehouse import financial_periods
from quoteflow.sources import feeds

ITEMS_SCHEMA = "source string, day string, item_id string, outcome string, content string"


def _items(rows: DataFrame, source: str, day: Column, item_id: Column, outcome: Column, content: Column) -> DataFrame:
    """Items of one source; the content is kept of refused ones only."""
    refused = ~outcome.isin("accepted", "redelivery")
    return rows.select(F.lit(source).alias("source"), day.cast("string").alias("day"), item_id.cast("string").alias("item_id"),
                       outcome.alias("outcome"), F.when(refused, content).alias("content"))


def delivered_items(tick_stream: DataFrame, quote_feed: DataFrame, json_quotes: DataFrame, watchlist: DataFrame,
                    financial_indicators: DataFrame) -> DataFrame:
    """One row for each delivered item with the first outcome that applies.

    Items are messages of the quote topic, records of the delimited feed (a
    response without any is one item), responses of the JSON service and rows
    of quarterly figures. A message counts as redelivered when it repeats the
    key and value of one with a smaller id.
    """
    first = feeds.first_deliveries(tick_stream).select("msg_id", F.lit(True).alias("first"))
    ticks = feeds.tick_outcomes(tick_stream).join(first, "msg_id", "left")
    tick = F.when(F.col("reason").isNull() & F.col("first").isNull(), "redelivery").otherwise(
        F.coalesce(F.element_at(F.create_map(*map(F.lit, ("not_a_json_object", "not_json", "invalid_code", "bad_code",
                                                          "invalid_timestamp", "bad_time"))), F.col("reason")), F.lit("accepted")))
    records = feeds.delimited_outcomes(quote_feed)
    json = feeds.json_outcomes(json_quotes, watchlist.dropDuplicates(["secid"]))
    priced = F.when(F.col("reason").isin("nonpositive_price"), "non_positive").when(F.col("reason") == "unknown_secid", "unknown_secid").when(
        F.col("reason").isNotNull(), "no_price").otherwise("accepted")
    figures = financial_periods(financial_indicators)
    period = F.when(F.col("period").isNull(), "bad_period").otherwise("accepted")
    return (_items(ticks, "tick_stream", F.to_date("msg_ts"), F.col("msg_id"), tick, F.col("msg_value"))
            .unionByName(_items(records, "quote_feed", F.to_date("snapshot_ts"), F.concat_ws("/", "capture_id", "rec_no"),
                                F.coalesce("reason", F.lit("accepted")), F.col("record")))
            .unionByName(_items(json, "json_quotes", F.to_date("captured_at"), F.col("capture_id"), priced, F.col("body")))
            .unionByName(_items(figures, "financial_indicators", F.col("dt"), F.concat_ws("/", "stock_code", "report_period"), period,
                                F.to_json(F.struct(*financial_indicators.columns)))))


def audit(items: DataFrame) -> DataFrame:
    """Number of items per source, day and outcome."""
    return items.groupBy("source", "day", "outcome").agg(F.count(F.lit(1)).alias("item_count"))


# Reference SQL (DuckDB dialect) for the audit over the input tables.
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
INGEST_AUDIT_SQL = rf"""
WITH topic AS (
  SELECT *, json_valid(msg_value) AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT' AS ok,
         row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY msg_id) AS delivery
  FROM (SELECT * REPLACE (regexp_replace(msg_value, ':\s*NaN', ':null', 'g') AS msg_value) FROM tick_stream)),
told AS (
  SELECT *, upper(trim(json_extract_string(CASE WHEN ok THEN msg_value END, '$.stock_code'))) AS code,
         json_extract_string(CASE WHEN ok THEN msg_value END, '$.timestamp') AS t FROM topic),
ticks AS (
  SELECT CAST(msg_ts AS DATE)::VARCHAR AS day, CASE
    WHEN NOT coalesce(ok, false) THEN 'not_json'
    WHEN NOT coalesce(regexp_full_match(code, '[0-9]{{6}}(\.(SH|SZ))?'), false) THEN 'bad_code'
    WHEN NOT coalesce(regexp_full_match(t, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} )[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             AND TRY_CAST(replace(replace(t, '/', '-'), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_time'
    WHEN delivery > 1 THEN 'redelivery' ELSE 'accepted' END AS outcome FROM told),
bodies AS (SELECT snapshot_ts, unnest(CASE WHEN len(b) = 0 THEN [NULL] ELSE b END) AS body
           FROM (SELECT snapshot_ts, coalesce(regexp_extract_all(payload, 'v_(\w+)="([^"]+)"', 2), []) AS b FROM quote_feed)),
fields AS (SELECT snapshot_ts, string_split(body, '~') AS f FROM bodies),
numbers AS (SELECT *, [f[i] for i in [4, 5, 6, 7, 32, 33, 34, 35, 38, 39, 40, 47, 48, 49] if i <= len(f)] AS nums FROM fields),
records AS (
  SELECT CAST(snapshot_ts AS DATE)::VARCHAR AS day, CASE WHEN f IS NULL THEN 'no_record' WHEN len(f) < 40 THEN 'short'
    WHEN NOT list_bool_and([t = '' OR regexp_full_match(t, {_NUMBER}) for t in nums]) THEN 'unparseable'
    WHEN f[4] = '' OR TRY_CAST(f[4] AS DOUBLE) <= 0 THEN 'non_positive' ELSE 'accepted' END AS outcome FROM numbers),
prices AS (
  SELECT CAST(captured_at AS DATE)::VARCHAR AS day, CASE
    WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'OBJECT'
      AND json_type(body, '$.data.f43') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) THEN 'no_price'
    WHEN TRY_CAST(json_extract(body, '$.data.f43') AS DOUBLE) <= 0 THEN 'non_positive'
    WHEN secid NOT IN (SELECT secid FROM watchlist WHERE secid IS NOT NULL) THEN 'unknown_secid' ELSE 'accepted' END AS outcome
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM json_quotes)),
figures AS (
  SELECT dt AS day, CASE WHEN regexp_matches(report_period, '^([0-9]{{4}}Q[1-4]|[0-9]{{4}}-(03-31|06-30|09-30|12-31))$') THEN 'accepted'
    ELSE 'bad_period' END AS outcome FROM financial_indicators)
SELECT source, day, outcome, count(*) AS item_count FROM (
  SELECT 'tick_stream' AS source, * FROM ticks UNION ALL SELECT 'quote_feed', * FROM records
  UNION ALL SELECT 'json_quotes', * FROM prices UNION ALL SELECT 'financial_indicators', * FROM figures)
GROUP BY source, day, outcome
"""
