"""Connected components of a link table, and pair work inside groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import work_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest reachable id for every node of an undirected link table.

    Alternates the two star contractions: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest chain. Each round is cut by
    a reliable checkpoint, so a lost executor costs one round at most, and a
    node with very many neighbours is reduced by a map-side minimum and a join
    whose large partitions can be split. Nulls and self links are ignored.
    Returns ``node, component`` for nodes with at least one link.
    """
    work_root(links.sparkSession)
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter((a.isNotNull()) & (b.isNotNull()) & (a != b)).distinct().checkpoint())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.filter("v > u").join(least, "u").filter("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
                 .unionAll(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def deal_groups(members: DataFrame, group: str, member: str, limit: int, tasks: int) -> DataFrame:
    """Deal the members of groups to comparing tasks, so that no task holds a whole large group.

    Adds ``task, i, j, block, large``; group by ``task, i, j, large`` to compare.
    Small groups share one of ``tasks`` tasks. A group of over ``limit``
    members is dealt into blocks of about ``limit``, and each member goes to
    the cells of its block with every block. Compare members of the same block
    in cell (i, i) and of different blocks in cell (i, j): every pair meets
    once. Groups of one are left out, as they hold no pair.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_size")).filter("_size > 1")
    blocks = F.ceil(F.col("_size") / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), own.alias("block")))
    large = F.col("_size") > limit
    task = F.when(large, F.col(group)).otherwise(F.pmod(F.xxhash64(group), F.lit(tasks)))
    return (members.join(sizes, group)
            .select(*members.columns, task.alias("task"), large.alias("large"), F.explode(cells).alias("_cell"))
            .select(*members.columns, "task", "large", "_cell.*"))


def linked_to(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row reachable by links, itself included."""
    label, count = np.arange(len(similar)), np.count_nonzero(similar, axis=1)
    linked, column = np.flatnonzero(count), np.nonzero(similar)[1]
    first = (np.cumsum(count) - count)[linked]
    while True:
        reached = label.copy()
        if len(linked):
            reached[linked] = np.minimum(label[linked], np.minimum.reduceat(label[column], first))
        reached = reached[reached]
        if (reached == label).all():
            return label
        label = reached


def matrices(table: pa.Table, group: str) -> Iterator[tuple[slice, np.ndarray | None]]:
    """Rows of each group of a task dealt by ``deal_groups``, ordered by ``group``, and which pairs count there (None: all)."""
    of = table.column(group).to_numpy()
    cross = table.num_rows > 0 and table.column("i")[0].as_py() != table.column("j")[0].as_py()
    block = table.column("block").to_numpy()
    cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True])
    for s, e in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if e - s > 1:
            yield slice(s, e), block[s:e, None] != block[None, s:e] if cross else None
