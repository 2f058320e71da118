"""Declared schemas of every input and serving table.

Schemas are always declared, never inferred: inference would turn a code such
as ``000860`` into the number 860 and read local exchange times with a zone.
"""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw inputs
TICK_STREAM = _struct(
    ("msg_id", L), ("kafka_partition", I), ("msg_key", S), ("msg_value", S), ("msg_ts", TS))

QUOTE_FEED = _struct(("capture_id", L), ("snapshot_ts", TS), ("payload", S))

JSON_QUOTES = _struct(("capture_id", L), ("captured_at", TS), ("secid", S), ("body", S))

WATCHLIST = _struct(("code", S), ("market", S), ("name", S), ("symbol", S), ("secid", S))

COMPANY_INFO = _struct(
    ("stock_code", S), ("company_name", S), ("industry", S), ("sub_industry", S),
    ("listing_date", DATE), ("registered_address", S), ("actual_controller", S), ("dt", S))

DAILY_QUOTE = _struct(
    ("stock_code", S), ("trade_date", DATE), ("opening_price", dec(10, 2)),
    ("closing_price", dec(10, 2)), ("highest_price", dec(10, 2)), ("lowest_price", dec(10, 2)),
    ("trading_volume", L), ("trading_amount", dec(18, 2)), ("change_percent", dec(10, 4)),
    ("turnover_rate", dec(10, 4)), ("pe_ratio", dec(10, 2)), ("dt", S))

FINANCIAL_INDICATORS = _struct(
    ("stock_code", S), ("report_period", S), ("operating_revenue", dec(18, 2)),
    ("net_profit", dec(18, 2)), ("eps", dec(10, 4)), ("bps", dec(10, 4)), ("roe", dec(10, 4)),
    ("debt_ratio", dec(10, 4)), ("dt", S))

INDUSTRY_INDEX = _struct(
    ("industry_code", S), ("industry_name", S), ("trade_date", DATE), ("closing_index", dec(10, 2)),
    ("change_percent", dec(10, 4)), ("trading_volume", L), ("trading_amount", dec(18, 2)), ("dt", S))

SHAREHOLDER_STRUCTURE = _struct(
    ("stock_code", S), ("report_date", DATE), ("shareholder_rank", I), ("shareholder_name", S),
    ("shareholding_amount", L), ("shareholding_ratio", dec(10, 4)), ("shareholding_nature", S),
    ("dt", S))

INPUT_TABLES = {
    "tick_stream": TICK_STREAM,
    "quote_feed": QUOTE_FEED,
    "json_quotes": JSON_QUOTES,
    "watchlist": WATCHLIST,
    "company_info": COMPANY_INFO,
    "daily_quote": DAILY_QUOTE,
    "financial_indicators": FINANCIAL_INDICATORS,
    "industry_index": INDUSTRY_INDEX,
    "shareholder_structure": SHAREHOLDER_STRUCTURE,
}

# The five warehouse tables, each partitioned by its dt column.
WAREHOUSE_TABLES = ("daily_quote", "company_info", "financial_indicators", "industry_index",
                    "shareholder_structure")

# ------------------------------------------------------------- typed ticks
TICKS = _struct(
    ("seq", L), ("stock_code", S), ("market", S), ("stock_name", S), ("ts", TS),
    ("trade_date", DATE), ("price", D), ("change", D), ("change_percent", D), ("volume", L),
    ("amount", D), ("market_cap", D), ("msg_ts", TS))

# ---------------------------------------------------------- serving tables
# Each serving table: columns, key columns, and the hidden ordering columns
# that let an upsert refuse an update older than the stored row.
STOCK_COMPANY_INFO = _struct(
    ("stock_code", S), ("stock_name", S), ("market", S), ("industry", S),
    ("listing_date", DATE), ("updated_at", TS))

STOCK_DAILY_QUOTE = _struct(
    ("stock_code", S), ("trade_date", DATE), ("closing_price", dec(10, 2)),
    ("prev_close", dec(10, 2)), ("change", dec(10, 2)), ("change_percent", dec(10, 4)),
    ("volume", L), ("amount", dec(18, 2)), ("market_cap", dec(18, 2)), ("tick_ts", TS))

STOCK_REALTIME = _struct(
    ("stock_code", S), ("stock_name", S), ("price", dec(10, 2)), ("open_price", dec(10, 2)),
    ("high_price", dec(10, 2)), ("low_price", dec(10, 2)), ("prev_close", dec(10, 2)),
    ("change", dec(10, 2)), ("change_percent", dec(10, 4)), ("volume", L),
    ("amount", dec(18, 2)), ("turnover_rate", dec(10, 4)), ("market_cap", dec(18, 2)),
    ("pe_ratio", dec(10, 4)), ("update_time", TS))

STOCK_PREDICTION = _struct(
    ("stock_code", S), ("predict_date", DATE), ("predicted_price", dec(10, 2)),
    ("confidence", dec(5, 4)), ("predictor_type", S), ("current_price", dec(10, 2)),
    ("created_at", TS))

DAILY_STATISTICS = _struct(
    ("stat_date", DATE), ("total_stocks", I), ("avg_close_price", dec(10, 2)),
    ("total_volume", L), ("total_amount", dec(18, 2)), ("avg_change_percent", dec(10, 4)),
    ("max_price", dec(10, 2)), ("min_price", dec(10, 2)), ("up_count", I), ("down_count", I),
    ("flat_count", I), ("top_growth_stock", S), ("top_growth_value", dec(10, 4)),
    ("bottom_growth_stock", S), ("bottom_growth_value", dec(10, 4)))
