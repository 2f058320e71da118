"""Streams give the batch result whatever the micro-batch boundaries, across restarts."""

import os
from quoteflow.schemas import TICK_STREAM
from quoteflow.sources import feeds


def _split(spark, data_dir, name, schema, folder, parts):
    """Copy one input table into ``parts`` files, in key order, to feed a file stream."""
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    first = schema.names[0]
    df.repartitionByRange(parts, first).sortWithinPartitions(first).write.parquet(folder)
    return df


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_published_ticks_decode_back(spark, data_root, scratch):
    from pyspark.sql import functions as F
    from quoteflow.plans import streams
    out = streams.tick_publish(spark, f"{data_root}/sf0.001", root=os.path.join(scratch, "pub"))
    topic = out.select(F.monotonically_increasing_id().alias("msg_id"), F.lit(0).alias("kafka_partition"),
                       "msg_key", "msg_value", F.lit(None).cast("timestamp_ntz").alias("msg_ts"))
    cols = ["stock_code", "market", "stock_name", "ts", "price", "change", "volume", "amount",
            "market_cap"]
    raw = spark.read.schema(TICK_STREAM).parquet(f"{data_root}/sf0.001/tick_stream.parquet")
    published = feeds.ingest_ticks(raw).filter("market IS NOT NULL")
    assert _rows(feeds.decode_ticks(topic), cols) == _rows(published, cols)


def test_work_root_uses_the_configured_folder(spark):
    from quoteflow.session import new_work_dir, work_root
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root)
