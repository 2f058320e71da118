"""Interleaving of sources so that every stretch of the result keeps to target weights.

The documents of a source are dealt into blocks of equal size. A source with
weight w may start its block k at slot k/w and must have done so by (k+1)/w;
taking the open block with the earliest deadline (Pfair scheduling) keeps
every source within one block of its target at any point. With whole-number
weights the schedule repeats, so only one period is ever worked out, and each
document finds its slot with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source that are numbered in one window, on average, and most blocks in a period of the schedule.
NUMBERED_AT_ONCE, LONGEST_PERIOD = 20_000, 50_000


def tempered_weights(documents: DataFrame, temperature: float = 0.5, slots: int = 1000, source_col: str = "source",
                     size_col: str = "n_chars") -> DataFrame:
    """Blocks for each ``source`` in a period of about ``slots``, in proportion to its size to the power ``temperature``.

    1 keeps the sources' own shares, 0 makes them equal. Every source gets one block at least.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(
        F.pow(F.greatest(F.coalesce(F.sum(F.col(size_col).cast("double")), F.lit(0.0)), F.lit(1.0)), F.lit(temperature)).alias("size"))
    share = F.col("size") / F.sum("size").over(Window.partitionBy(F.lit(0)))
    return sizes.select("source", F.greatest(F.round(share * slots), F.lit(1)).cast("int").alias("blocks"))


def period(weights: DataFrame) -> DataFrame:
    """One period of the schedule: ``source, turn, slot, blocks, slots`` for each block of each source.

    ``weights`` has a whole number of ``blocks`` for each ``source``; the mixture has as many slots as blocks in all.
    One task works the period out, so it fails beyond ``LONGEST_PERIOD`` blocks: give small sources a common name then.
    """
    state = "struct(transform(blocks, b -> 0) as served, cast(array() as array<int>) as chosen)"
    open_blocks = """transform(blocks, (b, i) -> if(state.served[i] < b and state.served[i] * slots div b <= slot,
        struct(ceil((state.served[i] + 1) * slots / b) as deadline, i as i), null))"""
    step = f"""transform(array(array_min(filter({open_blocks}, x -> x is not null)).i), pick -> struct(
        transform(state.served, (n, i) -> if(i = pick, n + 1, n)) as served, concat(state.chosen, array(pick)) as chosen))[0]"""
    order = f"aggregate(sequence(0, int(slots) - 1), {state}, (state, slot) -> {step}, state -> state.chosen)"
    all_sources = (weights.filter("blocks > 0").agg(F.sort_array(F.collect_list(F.struct("source", F.col("blocks").cast("int").alias("blocks")))).alias("all"), F.sum("blocks").alias("slots"))
                   .filter("slots > 0").select("all", F.col("all.blocks").alias("blocks"), F.when(F.col("slots") <= LONGEST_PERIOD, F.col("slots")).otherwise(
                       F.raise_error(F.lit(f"a period has more than {LONGEST_PERIOD} blocks"))).alias("slots")))
    return (all_sources.select("all", "slots", F.posexplode(F.expr(order)).alias("slot", "pick"))
            .select(F.expr("all[pick].source").alias("source"), "slot", F.expr("all[pick].blocks").alias("blocks"), "slots")
            .withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1))


def mix_sources(documents: DataFrame, weights: DataFrame, block_size: int = 200_000, id_col: str = "doc_id",
                source_col: str = "source", size_col: str = "n_chars") -> DataFrame:
    """Give every document its ``slot`` in the mixture; sort by ``slot, place`` to read it.

    A block is ``block_size`` characters of a source's documents, which are
    taken in an order drawn by a hash of the id; a document belongs to the
    block in which it starts. Until the first source runs out, each has had
    its share of all slots so far, give or take less than one block. Later
    slots of a source that has run out stay empty.

    Returns one row for each input row: the id, ``source``, ``block``, ``slot``
    and ``place`` (characters of the source before the document). A null
    source is a source like any other; a null or negative size counts as 0; a
    source without a weight has null slots and is not part of the mixture.
    Rows that repeat an id keep to the order of their size. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0)).alias("size"))
    # Each bucket is a range of the drawn order, so their number doesn't change it.
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // NUMBERED_AT_ONCE)
    rows = rows.withColumn("draw", F.xxhash64("id")).withColumn(
        "bucket", F.floor((F.col("draw") / 2.0**64 + 0.5) * buckets))
    before = Window.partitionBy("source", "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
              .select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")))
    placed = (numbered.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
              .withColumn("place", F.col("offset") + F.col("inside")).withColumn("block", F.floor(F.col("place") / block_size)))
    plan = period(weights).withColumnRenamed("source", "planned")
    each = plan.select(F.col("planned").alias("p"), "blocks", "slots").distinct()
    return (placed.join(F.broadcast(each), F.col("source").eqNullSafe(F.col("p")), "left")
            .withColumn("at", F.col("block") % F.col("blocks"))
            .join(F.broadcast(plan.select("planned", "turn", F.col("slot").alias("first"))),
                  F.col("source").eqNullSafe(F.col("planned")) & (F.col("at") == F.col("turn")), "left")
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block",
                    (F.floor(F.col("block") / F.col("blocks")) * F.col("slots") + F.col("first")).cast("long").alias("slot"), "place"))
