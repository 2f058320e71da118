"""Groups of documents whose word shingles overlap, found with PartEnum signatures.

Two sets of sizes up to r with a Jaccard similarity of at least t differ in at
most k = 2r(1 - t)/(1 + t) elements. The element domain is dealt by hash into
parts of three cells. With more than k/2 parts, some part differs in one
element at most, so two of its three cells are equal in both sets. A document
sends one signature for every part and pair of cells; documents that share
none cannot be similar. Sizes fall into bands a factor 1/t apart, and a
document signs for its own band and the next.

Documents that share a signature form candidate groups. Chance signatures chain
unlike documents into large ones, so these are first split by small sketches,
which tell how much two sets differ at least. Within the rest, exact set sizes
and overlaps are counted, and only pairs at or over the threshold link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components, deal_groups, linked_to, matrices
from quoteflow.llm.words import Words, mix, parts, span_hasher, split_words, text_bytes
from quoteflow.session import work_root

#: Bytes of text read at a time; most documents compared in one block; bytes of text in one comparing task.
READ_AT_ONCE, BLOCK, COMPARED_AT_ONCE = 2 << 20, 1000, 8 << 20
#: Counts in a sketch, and most sketches compared in one block.
SKETCH, SKETCH_BLOCK = 256, 2000


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and the index of the text, ordered by both.

    A text with fewer words than ``size`` has one shingle, its whole sequence.
    """
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), count)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + words.first[:-1][owner]
    hashes = span_hasher(words.hashes)(start, np.minimum(start + size, words.first[1:][owner]))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    if len(owner):
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]
        hashes, owner = hashes[new], owner[new]
    return hashes, owner


def sets_in_runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``shingle_sets`` of the words, made from a few texts at a time, as hashing takes many times their memory."""
    found, begin = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    for part in parts(pa.record_batch([texts], ["text"]), "text", READ_AT_ONCE):
        hashes, owner = shingle_sets(split_words(part.column("text"), lower=True), size)
        found.append((hashes, owner + begin))
        begin += part.num_rows
    return tuple(map(np.concatenate, zip(*found)))


def _set_keys(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size of each set and two hashes of its elements that do not depend on their order."""
    sizes = np.bincount(owner, minlength=n)
    keys = np.zeros((2, n), np.uint64)
    np.add.at(keys[0], owner, mix(hashes))
    np.add.at(keys[1], owner, mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return sizes, keys[0].view(np.int64), keys[1].view(np.int64)


def _sketches(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of elements of each set in every of ``SKETCH`` hash buckets, at most 255.

    The counts of two sets are no further apart, in sum, than the sets themselves.
    """
    bucket = (mix(hashes + np.uint64(1)) % np.uint64(SKETCH)).astype(np.int64)
    return np.minimum(np.bincount(owner * SKETCH + bucket, minlength=n * SKETCH), 255).astype(np.uint8).reshape(n, SKETCH)


def may_be_similar(sketches: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the pairs of a set and another that sketches and sizes do not rule out; no similar pair is missing."""
    found = np.zeros((len(sizes), len(other_sizes)), bool)
    row, column = np.argsort(sizes, kind="stable"), np.argsort(other_sizes, kind="stable")
    sketches, sizes, others, other_sizes = sketches[row], sizes[row], others[column], other_sizes[column]
    coarse, other_coarse = (np.ascontiguousarray(s.reshape(len(s), 32, -1).sum(axis=2, dtype=np.int16).T) for s in (sketches, others))
    for begin in range(0, len(sizes), 64):
        size = sizes[begin:begin + 64, None]
        first = np.searchsorted(other_sizes, size[0, 0] * percent // 100)
        last = np.searchsorted(other_sizes, size[-1, 0] * 100 // percent, "right")
        allowed = (size + other_sizes[None, first:last]) * (100 - percent) // (100 + percent)
        apart = np.zeros(allowed.shape, np.int32)
        for one, two in zip(coarse, other_coarse):
            apart += np.abs(one[begin:begin + 64, None] - two[None, first:last])
        a, b = np.nonzero(apart <= allowed)
        for k in range(0, len(a), 1 << 14):
            x, y = a[k:k + (1 << 14)], b[k:k + (1 << 14)]
            near = np.abs(sketches[begin + x].astype(np.int16) - others[first + y]).sum(axis=1) <= allowed[x, y]
            found[row[begin + x[near]], column[first + y[near]]] = True
    return found


def _bands(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the size band of each set, and the largest size of every band and one more."""
    tops, largest = [0], int(sizes.max(initial=1))
    while len(tops) < 3 or tops[-2] < largest:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.searchsorted(tops, sizes), np.array(tops)


def signatures(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of each set and the index of the set."""
    own_band, tops = _bands(sizes, percent)
    found = []
    for step in (0, 1):
        band = own_band + step
        differ = (2 * tops[band] * (100 - percent)) // (100 + percent)
        spare = differ // 20
        n_parts = np.where(sizes > 0, differ // 2 + 1 + spare, 0)
        first = np.cumsum(n_parts) - n_parts
        code = mix(hashes + np.uint64(0x1234567))
        cell = (first[owner] * 3 + ((code >> np.uint64(32)) * (3 * n_parts[owner]).astype(np.uint64) >> np.uint64(32)).astype(np.int64))
        sums = np.zeros(int(n_parts.sum()) * 3, np.uint64)
        np.add.at(sums, cell, code)
        filled = np.bincount(cell, minlength=len(sums)).reshape(-1, 3)
        sums = sums.reshape(-1, 3)
        of = np.repeat(np.arange(len(sizes)), n_parts)
        part = (np.arange(len(of)) - first[of]).astype(np.uint64)
        whole = differ[of] == 0
        # A part with all its elements in one cell has nothing to sign without that cell. A pair could miss each other only if
        # all their equal cells were empty, so sets with many such parts also sign these parts with one element less.
        alone = filled.sum(axis=1, keepdims=True) == filled
        total, held = sums.sum(axis=1), filled.sum(axis=1)
        often = lambda which: np.bincount(of, weights=which, minlength=len(sizes)) > spare
        lone = alone.any(axis=1) & often(alone.any(axis=1))[of] & ~whole
        less = np.flatnonzero(lone[cell // 3])
        at = np.r_[np.flatnonzero(lone), cell[less] // 3]
        left = np.r_[held[lone], held[cell[less] // 3] - 1]
        sum_left = np.r_[total[lone], total[cell[less] // 3] - code[less]]
        salt = mix(part[at] + np.uint64(1 << 62) + (band[of[at]].astype(np.uint64) << np.uint64(40)))
        use = (left > 0) | often(held <= 1)[of[at]]
        found.append((mix(sum_left ^ salt)[use], of[at][use]))
        for left_out in range(3):
            rest = np.where(whole, sums.sum(axis=1), sums.sum(axis=1) - sums[:, left_out])
            salt = mix(part * np.uint64(3) + np.uint64(left_out) + (band[of].astype(np.uint64) << np.uint64(40)))
            use = np.where(whole, left_out == 0, ~alone[:, left_out])
            found.append((mix(rest ^ salt)[use], of[use]))
    return tuple(map(np.concatenate, zip(*found)))


def _measure(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", READ_AT_ONCE):
                words = split_words(part.column("text"), lower=True)
                hashes, owner = shingle_sets(words, size)
                sizes, one, two = _set_keys(hashes, owner, part.num_rows)
                sketches = pa.array([s.tobytes() for s in _sketches(hashes, owner, part.num_rows)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(one), pa.array(two), sketches],
                    ["id", "n_shingles", "key_a", "key_b", "sketch"])
    return run


def _sign(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", READ_AT_ONCE):
                words = split_words(part.column("text"), lower=True)
                hashes, owner = shingle_sets(words, size)
                sizes, one, two = _set_keys(hashes, owner, part.num_rows)
                ids = part.column("id").to_numpy(zero_copy_only=False)
                order = np.lexsort((ids, two, one))  # copies within the part: only the smallest id signs
                copy = np.zeros(len(order), bool)
                copy[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
                use = ~copy[owner]
                signs, of = signatures(hashes[use], owner[use], np.where(copy, 0, sizes), percent)
                yield pa.RecordBatch.from_arrays([pa.array(signs.view(np.int64)), pa.array(ids[of])], ["sign", "id"])
    return run


def _split(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
        sketches = text_bytes(table.column("sketch").chunk(0))[0].reshape(-1, SKETCH)
        links = [np.zeros((2, 0), np.int64)]
        for rows, counted in matrices(table, "component"):
            sketch, size = sketches[rows], sizes[rows]
            if counted is None:
                near = may_be_similar(sketch, size, sketch, size, percent)
            else:
                near, one, two = np.zeros(counted.shape, bool), np.flatnonzero(~counted[0]), np.flatnonzero(counted[0])
                near[np.ix_(one, two)] = may_be_similar(sketch[one], size[one], sketch[two], size[two], percent)
                near |= near.T
            first = linked_to(near)
            links.append(np.stack([ids[rows], ids[rows][first]])[:, first != np.arange(len(first))])
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": a, "b": b})
    return run


def _overlaps(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sizes of the intersections of all pairs of n sets."""
    both = np.zeros((n, n), np.float32)
    values, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    use = count[column] > 1
    column, owner = shared[column[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(256, (8 << 20) // max(n, 1) // 4)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        s, e = np.searchsorted(column, (begin, begin + width))
        has = np.zeros((n, min(width, int(column[-1]) + 1 - begin)), np.float32)
        has[owner[s:e], column[s:e] - begin] = 1
        both += has @ has.T
    return both


def _verify(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, text = table.column("id").to_numpy(), table.column("text").chunk(0)
        links = []
        for rows, counted in matrices(table, "component"):
            n = rows.stop - rows.start
            hashes, owner = sets_in_runs(text.slice(rows.start, n), size)
            sizes, both = np.bincount(owner, minlength=n), _overlaps(hashes, owner, n)
            similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
            first = linked_to(similar if counted is None else similar & counted)
            links.append(np.stack([ids[rows], ids[rows][first]])[:, first != np.arange(n)])
        a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})
    return run


def similar_groups(documents: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents joined by chains of pairs with a shingle Jaccard of ``percent`` % or more.

    A-Z count as a-z. Returns one row for each input row: the id, ``n_shingles``
    (distinct shingles) and ``component_id`` (smallest id reachable by links,
    itself included). No pair at or over the threshold is missed: documents
    with equal sets form one class, of which the smallest id stands for all.

    Null, empty and blank texts have no shingles and link with nothing; rows
    that repeat an id link like any others; a null id gives a null group. Other
    columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = texts.filter("id is not null and text is not null")
    spark = documents.sparkSession
    work_root(spark)
    sets = texts.mapInArrow(_measure(shingle), "id long, n_shingles long, key_a long, key_b long, sketch binary").checkpoint()
    classes = (sets.filter("n_shingles > 0 and id is not null").groupBy("key_a", "key_b")
               .agg(F.min("id").alias("first_id")))
    signs = known.mapInArrow(_sign(shingle, percent), "sign long, id long")
    met = (signs.withColumn("least", F.min("id").over(Window.partitionBy("sign")))
           .filter("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chained = (connected_components(met).withColumnRenamed("node", "id")
               .join(classes.select(F.col("first_id").alias("id")).distinct(), "id")
               .join(sets.filter("n_shingles > 0").select("id", "n_shingles", "sketch"), "id"))
    near = (deal_groups(chained, "component", "id", SKETCH_BLOCK, tasks)
            .groupBy("large", "task", "i", "j").applyInArrow(_split(percent), "a long, b long"))
    candidates = connected_components(near).withColumnRenamed("node", "id").checkpoint()
    # Up to a million ids (8 MB) go to the texts; more are met by a shuffle.
    ids = candidates.select("id")
    near = known.join(F.broadcast(ids) if candidates.count() <= 1 << 20 else ids, "id", "left_semi")
    volume = near.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(tasks, volume // COMPARED_AT_ONCE)
    links = (near.dropDuplicates(["id"]).join(deal_groups(candidates, "component", "id", BLOCK, tasks), "id")
             .groupBy("large", "task", "i", "j").applyInArrow(_verify(shingle, percent), "a long, b long"))
    linked = connected_components(links).select(F.col("node").alias("first_id"), "component")
    return (sets.join(classes, ["key_a", "key_b"], "left").join(linked, "first_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id")).alias("component_id")))
