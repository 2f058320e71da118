"""Removal of passages that already stand in an earlier document.

Every run of ``window`` consecutive words gets a rolling (Rabin-Karp) hash.
The hashes are dealt by value to tasks that find, for each, the smallest id of
a document with it; what repeats goes back to its documents, where touching
windows merge into maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import parts, split_words, windows

#: Bytes of text hashed at a time, and bytes of text whose hashes one task compares.
HASHED_AT_ONCE, COMPARED_AT_ONCE = 4 << 20, 16 << 20

_SENT = "bucket int, repeated boolean, ids binary, counts binary, hashes binary"


def _binary(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``counts`` 8-byte items."""
    at = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts * 8, out=at[1:])
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(at), pa.py_buffer(data)])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    start = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return start, np.diff(np.r_[start, len(values)])


def _first_owner(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, id), and whether a smaller id has the same hash."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new_hash = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.zeros(0, bool)
    keep = new_hash | np.r_[True, ids[1:] != ids[:-1]] if len(hashes) else new_hash
    return hashes[keep], ids[keep], ~new_hash[keep]


def _send(window: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", HASHED_AT_ONCE):
                words = split_words(part.column("text"))
                start, hashes = windows(words, window)
                if not len(start):
                    continue
                ids = part.column("id").to_numpy(zero_copy_only=False)[words.owner()[start]]
                hashes, ids, repeated = _first_owner(hashes, ids)
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((ids, bucket, repeated))
                hashes, ids, key = hashes[order], ids[order], (bucket + buckets * repeated)[order]
                rows = []
                for s, n in zip(*_runs(key)):
                    at, counts = _runs(ids[s:s + n])
                    rows.append((int(key[s] % buckets), bool(key[s] >= buckets), ids[s:s + n][at].tobytes(),
                                 counts.astype(np.int32).tobytes(), hashes[s:s + n].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.bool_(), *[pa.binary()] * 3))],
                    ["bucket", "repeated", "ids", "counts", "hashes"])
    return run


def _unpack(ids: bytes, counts: bytes, hashes: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(hashes, np.uint64), np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int32))


def _compare(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """What repeats an earlier document among the hashes of one bucket, packed by the group of documents it goes back to."""
    def run(table: pa.Table) -> pa.Table:
        found = []
        sent = {False: [], True: []}
        for repeated, *packed in zip(*(table.column(c).to_pylist() for c in ("repeated", "ids", "counts", "hashes"))):
            sent[repeated].append(_unpack(*packed))
        if sent[False]:
            hashes, ids, repeated = _first_owner(*map(np.concatenate, zip(*sent[False])))
            found = [(hashes[repeated], ids[repeated])]
        found += sent[True]
        hashes, ids = map(np.concatenate, zip(*found))
        order = np.lexsort((ids, ids % buckets))
        hashes, ids = hashes[order], ids[order]
        rows = []
        for s, n in zip(*_runs(ids % buckets)):
            at, counts = _runs(ids[s:s + n])
            rows.append((int(ids[s] % buckets), ids[s:s + n][at].tobytes(), counts.astype(np.int32).tobytes(), hashes[s:s + n].tobytes()))
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))], ["home", "ids", "counts", "hashes"])
    return run


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document of a group, with all of its repeated hashes."""
    found = [_unpack(*packed) for packed in zip(*(table.column(c).to_pylist() for c in ("ids", "counts", "hashes")))]
    hashes, ids = map(np.concatenate, zip(*found))
    order = np.argsort(ids, kind="stable")
    hashes, ids = hashes[order], ids[order]
    start, counts = _runs(ids)
    return pa.table({"id": pa.array(ids[start], pa.int64()), "hashes": _binary(hashes, counts)})


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def one(text: str | None, repeated: bytes | None) -> tuple:
        words = (text or "").encode().split()
        spans: list[tuple[int, int]] = []
        if repeated:
            start, hashes = windows(split_words(pa.array([text])), window)
            hit = start[np.isin(hashes, np.frombuffer(repeated, np.uint64))]
            if len(hit):
                new = np.r_[True, hit[1:] > hit[:-1] + window]
                spans = list(zip(hit[new].tolist(), (hit[np.r_[new[1:], True]] + window).tolist()))
        kept, at = [], 0
        for begin, end in spans:
            kept += words[at:begin]
            at = end
        kept += words[at:]
        return len(words), len(words) - len(kept), b" ".join(kept).decode(), [{"begin": b, "end": e} for b, e in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})))
        for batch in batches:
            for part in parts(batch, "text", HASHED_AT_ONCE):
                rows = [one(t, h) for t, h in zip(part.column("text").to_pylist(), part.column("hashes").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(x, t) for x, t in zip(zip(*rows), kinds))],
                    ["id", "n_words", "n_removed", "kept_text", "removed"])
    return run


def remove_repeated_passages(documents: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut from each text every word covered by a window that an earlier document also has.

    A window is ``window`` consecutive words; earlier means a smaller id. All
    windows are judged on the input, so the order of removal does not matter.
    Returns one row for each input row: the id, ``n_words``, ``n_removed``,
    ``kept_text`` (words joined by one space) and ``removed`` (maximal
    intervals of word positions, end exclusive).

    A null text has no words; a text shorter than the window loses nothing;
    rows that repeat an id never remove each other; a null id counts as
    earlier than none and later than none. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = texts.filter("id is not null and text is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // COMPARED_AT_ONCE + 1
    repeats = (known.mapInArrow(_send(window, buckets), _SENT)
               .groupBy("bucket").applyInArrow(_compare(buckets), "home int, ids binary, counts binary, hashes binary")
               .groupBy("home").applyInArrow(_gather, "id long, hashes binary"))
    cut = texts.join(repeats, "id", "left").select("id", "text", "hashes").mapInArrow(
        _cut(window), "id long, n_words long, n_removed long, kept_text string, removed array<struct<begin:long,end:long>>")
    return cut.withColumnRenamed("id", id_col)
