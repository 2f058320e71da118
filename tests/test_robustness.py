"""Behaviour on odd values, and after jobs that stop halfway."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.functions.expressions import exact_mean, exact_sum, r2
from quoteflow.sources import feeds, versioned
from quoteflow.sources import serving as st


def test_a_failed_replacement_leaves_the_last_version(spark, scratch):
    path = f"{scratch}/table"
    versioned.create_table(spark, path, "k long")
    assert versioned.read_table(spark, path, "k long").count() == 0
    versioned.replace_table(spark.range(5).select(F.col("id").alias("k")), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("k"))
    with pytest.raises(Exception, match="stopped"):
        versioned.replace_table(broken, path)
    assert versioned.read_table(spark, path, "k long").count() == 5
    old = versioned.read_table(spark, path, "k long")
    versioned.replace_table(old.filter("k > 1"), path)  # computed from what it replaces
    assert versioned.read_table(spark, path, "k long").count() == 3


def test_a_partitioned_merge_reads_only_touched_dates(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2025, 1, d), d) for d in (2, 3, 6)], "day date, v int")
    rows.write.partitionBy("day").parquet(f"{scratch}/t")
    stored = spark.read.schema("v int, day date").parquet(f"{scratch}/t")
    plan = stored.filter(st.in_partitions("day", rows.filter("v = 3")))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2025-01-03" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_large_values_round_and_add_up(spark):
    df = spark.createDataFrame([(1e17,), (2.345,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [1e17, 2.35, -1.0, None]
    assert df.select(exact_sum(F.lit(0.1))).first()[0] == 0.4
    huge = spark.createDataFrame([(1e30,), (1.0,)], "x double").select(exact_sum("x"), exact_mean("x")).first()
    assert huge == (1e30, 5e29)


def test_only_whole_json_counts(spark):
    good = '{"data": {"f43": 1234}}'
    # Deliberately malformed bodies, made up for the test.
    bodies = [good, good + " x", good.replace('"', "'"), '{"data": {"f43": "Infinity"}}', '{"data": {"f43": Infinity}}', '{"data": {"f43": 1e999}}', None]
    quotes = spark.createDataFrame([(i, dt.datetime(2025, 1, 2), "1.600100", b) for i, b in enumerate(bodies)],
                                   "capture_id long, captured_at timestamp_ntz, secid string, body string")
    listed = spark.createDataFrame([("1.600100", "600100", "n")], "secid string, code string, name string")
    assert [(r.capture_id, r.price) for r in feeds.decode_json_quotes(quotes, listed).collect()] == [(0, 12.34)]
    assert feeds.json_quote_rejects(quotes, listed).count() == len(bodies) - 1
