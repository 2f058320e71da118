"""Near-duplicate vectors found with spherical-cap filters.

A filter is a random direction; a vector passes it when their cosine is over
the cap height. Two close vectors pass a common filter far more often than two
unrelated ones. The directions are products of short random codes, one for
each block of dimensions, so a vector finds all filters that it passes from a
few partial products instead of trying them one by one. Filters that share a
code are not independent, so a pair that passes one tends to pass many and
others pass none. Therefore there are many small families of filters, each with
codes and a random rotation of its own: they miss a pair independently of each
other, however its energy is spread over the dimensions. Vectors that pass the
same filter are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components, deal_groups, linked_to, matrices
from quoteflow.session import work_root

#: Most vectors compared in one block; about as many filter entries in one comparing task.
BLOCK, COMPARED_AT_ONCE = 1000, 40_000
#: Random pairs on which the miss rate of a family of filters is measured.
MEASURED_PAIRS = 1000


def _passing(dimensions: int, cosine: float, cap: float) -> tuple[float, float]:
    """Chance that a random filter lets one vector pass, and both of a pair with this cosine."""
    t = np.linspace(cap, 1, 2001)[:-1]
    u = np.linspace(-1, 1, 4001)
    first = np.maximum(1 - t**2, 0) ** ((dimensions - 3) / 2)
    whole = np.trapezoid(np.maximum(1 - u**2, 0) ** ((dimensions - 3) / 2), u)
    rest = np.maximum(1 - u**2, 0) ** ((dimensions - 4) / 2)
    rest = np.r_[0, np.cumsum(rest)] / rest.sum()
    needed = (cap - cosine * t) / np.sqrt((1 - cosine**2) * (1 - t**2))
    both = 1 - np.interp(needed, np.r_[u, 1.0005], rest)
    return np.trapezoid(first, t) / whole, np.trapezoid(first * both, t) / whole


@lru_cache
def _cap_and_codes(dimensions: int, vectors: int, cosine: float) -> tuple[float, int]:
    """Cap that about one unrelated vector passes, and codes for a pair with this cosine to pass one common filter on average."""
    caps = np.linspace(0.05, 0.95, 181)
    cap = float(next((c for c in caps if _passing(dimensions, cosine, c)[0] * max(vectors, 64) <= 1), caps[-1]))
    return cap, int(np.ceil(np.sqrt(1 / _passing(dimensions, cosine, cap)[1])))


class CapFilters:
    """One family of filter directions for vectors of one length, made to measure for a number of vectors."""

    def __init__(self, dimensions: int, vectors: int, cosine: float, family: int, seed: int = 7):
        self.cap, self.codes = _cap_and_codes(dimensions, vectors, cosine)
        self.half = dimensions // 2
        random = np.random.default_rng([seed, dimensions, family])
        self.rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
        self.parts = []
        for n in (self.half, dimensions - self.half):
            code = random.standard_normal((self.codes, n))
            self.parts.append((code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(2)).T)

    def passed(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter number and row of every (filter, unit vector) over the cap."""
        turned = unit @ self.rotation
        one, two = turned[:, :self.half] @ self.parts[0], turned[:, self.half:] @ self.parts[1]
        row, i = np.nonzero(one >= self.cap - two.max(axis=1, keepdims=True))
        other, j = np.nonzero(two >= self.cap - one.max(axis=1, keepdims=True))
        count = np.bincount(other, minlength=len(unit))
        left = np.repeat(np.arange(len(row)), count[row])  # each first half with every second half of its row
        right = np.arange(len(left)) + np.repeat((np.cumsum(count) - count)[row] - np.cumsum(count[row]) + count[row], count[row])
        over = one[row[left], i[left]] + two[other[right], j[right]] >= self.cap
        return (i[left] * self.codes + j[right])[over], row[left][over]


def families_needed(dimensions: int, vectors: int, cosine: float, hits: float) -> int:
    """Number of families that together miss one in e^``hits`` pairs with exactly this cosine.

    Each family's own miss rate is measured on random pairs; the rates multiply.
    """
    random, families, missed = np.random.default_rng([11, dimensions]), 0, 0.0
    while missed > -hits:
        one, two = random.standard_normal((2, MEASURED_PAIRS, dimensions))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        two -= (one * two).sum(axis=1, keepdims=True) * one
        two *= np.sqrt(1 - cosine**2) / np.linalg.norm(two, axis=1, keepdims=True)
        family = CapFilters(dimensions, vectors, cosine, families)
        keys = [filters * MEASURED_PAIRS + rows for filters, rows in map(family.passed, (one, cosine * one + two))]
        met = len(np.unique(np.intersect1d(*keys) % MEASURED_PAIRS))
        missed += np.log((MEASURED_PAIRS - met + 1) / (MEASURED_PAIRS + 1))
        families += 1
    return families


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _filter(count: int, cosine: float, families: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def entries(part: pa.RecordBatch, n: int, filters: np.ndarray, of: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(filters * 65536 + n % 65536), part.column("id").take(pa.array(of))], ["filter", "id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            for n in np.unique(length).tolist():
                rows = np.flatnonzero(length == n)
                parts = [batch.take(pa.array(rows[begin:begin + 1000])) for begin in range(0, len(rows), 1000)]
                if n not in families:  # so few directions that all such vectors meet
                    yield from (entries(part, n, np.zeros(part.num_rows, np.int64), np.arange(part.num_rows)) for part in parts)
                    continue
                units = [_units(part.column("vector")) for part in parts]
                for family in range(families[n]):
                    made = CapFilters(n, count, cosine, family)
                    for part, unit in zip(parts, units):
                        filters, of = made.passed(unit)
                        yield entries(part, n, filters + family * made.codes**2, of)
    return run


def _compare(group: str, cosine: float, count: bool) -> Callable[[pa.Table], pa.Table]:
    """Links within the groups of a task: chains that connect what is linked, or each vector's number of links."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(group, "ascending"), ("id", "ascending")]).combine_chunks()
        ids, vectors = table.column("id").to_numpy(), table.column("vector").chunk(0)
        found = [np.zeros((2, 0), np.int64)]
        for rows, counted in matrices(table, group):
            unit = _units(vectors.slice(rows.start, rows.stop - rows.start))
            similar = unit @ unit.T >= cosine
            np.fill_diagonal(similar, False)
            if counted is not None:
                similar &= counted
            if count:
                copies = table.column("copies").to_numpy()[rows]
                found.append(np.stack([ids[rows], similar @ copies]))
            else:
                first = linked_to(similar)
                found.append(np.stack([ids[rows], ids[rows][first]])[:, first != np.arange(len(unit))])
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})
    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and every component a finite number."""
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, hits: float = 20.0, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them by chains of links.

    Returns one row for each input row: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether the row stands for its component).

    A pair with a cosine of exactly ``cosine`` is missed once in e^``hits``, closer ones less often.

    Equal vectors are compared once and counted as often as they occur. A null
    or zero vector, or one with a null or non-finite component, links with
    nothing, as do vectors of different lengths. Rows that repeat an id count
    as vectors of their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    work_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("row_id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("key", F.when(usable(F.col("vector")), F.sha2(F.array_join(F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string")), ","), 256)))
    single = (rows.filter("key is not null and row_id is not null").groupBy("key")
              .agg(F.min("row_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
              .withColumn("length", F.size("vector")).checkpoint())
    lengths = dict(single.groupBy("length").count().collect())
    count = sum(lengths.values())
    families = {n: families_needed(n, count, cosine, hits) for n in lengths if n >= 8}
    entries = single.select("id", "vector", "length").mapInArrow(_filter(count, cosine, families), "filter long, id long")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // 2000)
    # Most filters hold one vector only, so the vectors themselves come in once those are gone.
    links = (deal_groups(entries, "filter", "id", BLOCK, tasks).join(single.select("id", "vector"), "id").groupBy("large", "task", "i", "j")
             .applyInArrow(_compare("filter", cosine, False), "a long, b long"))
    joined = connected_components(links).withColumnRenamed("node", "id").checkpoint()
    n_links = (deal_groups(single.join(joined, "id").select("component", "id", "copies", "vector"), "component", "id", BLOCK, tasks)
               .groupBy("large", "task", "i", "j").applyInArrow(_compare("component", cosine, True), "a long, b long")
               .groupBy(F.col("a").alias("id")).agg(F.sum("b").alias("others")))
    classes = (single.join(joined, "id", "left").join(n_links, "id", "left")
               .select("key", F.coalesce("component", "id").alias("component"),
                       (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("row_id", "key").join(classes, "key", "left")
            .select(F.col("row_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "row_id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
