"""Byte-pair encoding and decoding of whole tables of texts.

A text is cut by the tokenizer's split pattern, and each piece is encoded on
its own: neighbouring symbols, at first single bytes, merge in the order of the
ranks until no pair has one. Spark folds these merges with higher-order
functions over a constant map of ranks: once for each piece that is frequent in
the table, and once for each other distinct piece of a stretch of documents.
Documents stay where they are read; nothing but the counts of pieces is shuffled.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import count as numbers

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from quoteflow.llm.words import parts, text_bytes
from quoteflow.session import new_work_dir

# The split pattern of the rank files, with white space named by its Unicode property.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
           r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")

#: Bytes of text whose pieces are folded together, and longest piece that Spark folds.
STRETCH, LONGEST = 8 << 20, 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def using(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def merge_tables(ranks: dict[bytes, int]) -> str:
    """JSON text of the id of each byte and of the id that each pair of ids merges to.

    A pair is the number ``left * size + right``. Pairs are dealt to many small
    maps by their remainder, because Spark scans all keys of a map to find one.
    """
    size = max(ranks.values()) + 1
    pairs = {ranks[token[:i]] * size + ranks[token[i:]]: rank for token, rank in ranks.items()
             for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
    dealt: list[dict[int, int]] = [{} for _ in range(len(pairs) + 1)]
    for pair, rank in pairs.items():
        dealt[pair % len(dealt)][pair] = rank
    return json.dumps({"size": size, "bytes": [ranks[bytes([i])] for i in range(256)], "merges": dealt})


def fold(tables: Column, piece: Column) -> Column:
    """Ids of a piece, by merging the pair with the lowest rank, leftmost first, until none is left.

    The symbols stand between two nulls, so every pair has a neighbour on both sides.
    """
    def rank(left: Column, right: Column) -> Column:
        return using(left.cast("long") * tables["size"] + right,
                     lambda pair: F.element_at(F.get(tables["merges"], (pair % F.size(tables["merges"])).cast("int")), pair))

    def merge(state: Column, _: Column) -> Column:
        symbols, ranks = state["symbols"], state["ranks"]
        rest = F.size(symbols)
        step = lambda best, at: F.struct(
            F.concat(F.slice(symbols, 1, at - 1), F.array(best), F.slice(symbols, at + 2, rest)).alias("symbols"),
            F.concat(F.slice(ranks, 1, at - 2), F.array(rank(F.get(symbols, at - 2), best), rank(best, F.get(symbols, at + 1))),
                     F.slice(ranks, at + 2, rest)).alias("ranks"))
        return using(F.array_min(ranks), lambda best: F.when(best.isNull(), state).otherwise(
            using(F.array_position(ranks, best).cast("int"), lambda at: step(best, at))))

    edge = F.array(F.lit(None).cast("int"))
    letters = F.split(F.decode(F.encode(piece, "UTF-8"), "ISO-8859-1"), "")
    symbols = F.concat(edge, F.transform(letters, lambda x: F.get(tables["bytes"], F.ascii(x))), edge)
    start = using(symbols, lambda s: F.struct(s.alias("symbols"), F.transform(
        F.slice(s, 2, F.size(s)), lambda right, i: rank(F.get(s, i), right)).alias("ranks")))
    return using(start, lambda s: F.aggregate(F.sequence(F.lit(1), F.size(s["ranks"])), s, merge,
                                              lambda end: F.filter(end["symbols"], lambda x: x.isNotNull())))


def fold_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece by the same merges as ``fold``, taken from a heap, as copying long arrays for each merge takes too long."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the symbol that starts at each byte; 0 once merged away
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, at, end = heappop(pairs)
        middle = ends[at]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two has merged with another since
        ends[at], ends[middle] = end, 0
        if end < n:
            before[end] = at
            if (rank := ranks.get(piece[at:ends[end]])) is not None:
                heappush(pairs, (rank, at, ends[end]))
        if at and (rank := ranks.get(piece[before[at]:end])) is not None:
            heappush(pairs, (rank, before[at], end))
    return [ranks[piece[i:end]] for i, end in enumerate(ends) if end]


def fold_pieces(pieces: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``packed``, the ids of the text in ``piece``, four bytes each, highest first; null for a null piece.

    Rows must come straight from a shuffle or an Arrow function: only then does
    Spark name the tables in the expression instead of copying them into every row.
    """
    # As a scalar subquery the tables reach every task once, and plans show only their name.
    # It can't stand inside a higher-order function, so it comes as a column, named only once.
    kind = "size long, bytes array<int>, merges array<map<string,int>>"
    read = pieces.sparkSession.createDataFrame([(merge_tables(ranks),)], "data string").select(F.from_json("data", kind).alias("t"))
    tables = read.select(F.struct("t.size", "t.bytes", F.transform("t.merges", lambda m: F.transform_keys(
        m, lambda pair, _: pair.cast("long"))).alias("merges"))).scalar()
    packed = lambda t: F.unhex(F.array_join(F.transform(fold(t, F.col("piece")), lambda i: F.lpad(F.hex(i), 8, "0")), ""))
    return pieces.withColumn("_tables", tables).select(
        *pieces.columns, F.when(F.col("piece").isNotNull(), using(F.col("_tables"), packed)).alias("packed"))


def frequent_pieces(texts: DataFrame, tokens: dict[str, int], share: int) -> DataFrame:
    """Each ``piece`` of ``text`` that is no token and makes up at least one in ``share`` of those counted.

    Pieces found once or twice in a stretch of documents are not counted there.
    """
    split = regex.compile(PATTERN).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", STRETCH):
                seen = Counter(piece for text in part.column("text") for piece in split(text.as_py() or ""))
                new = {piece: n for piece, n in seen.items() if n > 2 and len(piece) < 100 and piece not in tokens}
                yield pa.record_batch([pa.array(new.keys(), pa.string()), pa.array(new.values(), pa.int64())], ["piece", "n"])

    path = new_work_dir(texts.sparkSession, "pieces")
    texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") * share >= total).select("piece")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", share: int = 1_000_000) -> DataFrame:
    """Replace each text by its token ids, as ``ids``; another column of that name goes.

    A null or empty text has no ids; repeated rows stay. Pieces that make up at
    least one in ``share`` of those that are no token themselves are folded
    once and sent to every task, so there are never more than ``share``; this
    only saves work.
    """
    split = regex.compile(PATTERN).findall
    size = max(ranks.values()) + 1
    tokens = {}
    for token, rank in ranks.items():
        try:
            tokens[token.decode()] = rank
        except UnicodeDecodeError:
            pass  # half a character is never a whole piece
    found = frequent_pieces(docs.select(F.col(text_col).alias("text")), tokens, share)
    frequent = fold_pieces(found.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "piece"), ranks).toArrow()
    # Codes below ``size`` are tokens; those above count the frequent pieces, then the stretch's own.
    known = tokens | {piece: size + i for i, piece in enumerate(frequent["piece"].to_pylist())}
    n_known = size + len(frequent)
    held_ids = np.r_[np.arange(size), np.frombuffer(b"".join(frequent["packed"].to_pylist()), ">u4")].astype(np.int32)
    held_width = np.r_[np.ones(size), [len(x) // 4 for x in frequent["packed"].to_pylist()]].astype(np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows for the new pieces of a stretch, then one for each document with the codes of its pieces."""
        for batch in batches:
            for part in parts(batch, "text", STRETCH):
                codes = defaultdict(numbers(n_known).__next__)
                texts = [array("i", [known[p] if p in known else codes[p] for p in split(text.as_py() or "")]).tobytes()
                         for text in part.column("text")]
                new = list(codes)
                long = [np.array(fold_long(p.encode(), ranks), ">u4").tobytes() if len(p) > LONGEST else None for p in new]
                short = [None if len(p) > LONGEST else p for p in new]
                row = part.column("row")
                yield pa.record_batch([pa.nulls(len(new), row.type), pa.array(short, pa.string()), pa.array(long, pa.binary())], names)
                yield pa.record_batch([row, pa.nulls(len(texts), pa.string()), pa.array(texts, pa.binary())], names)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the ids of the pieces in the place of their codes."""
        own: list[bytes] = []
        table = None
        for batch in batches:
            for part in runs(batch):
                if not part.column("row")[0].is_valid:
                    own = [*([] if table else own), *part.column("data").to_pylist()]  # after documents, a new stretch begins
                    table = None
                    continue
                if not table:
                    width = np.r_[held_width, np.array([len(x) // 4 for x in own], np.int64)]
                    table = np.r_[held_ids, np.frombuffer(b"".join(own), ">u4").astype(np.int32)], np.cumsum(width) - width, width
                ids, first, width = table
                for some in parts(part, "data", 1 << 20):
                    raw, at = text_bytes(some.column("data"))
                    codes = np.frombuffer(raw.tobytes(), np.int32)
                    ends = np.r_[0, np.cumsum(width[codes])]
                    taken = ids[np.repeat(first[codes] - ends[:-1], width[codes]) + np.arange(ends[-1])]
                    yield pa.record_batch([some.column("row"), pa.ListArray.from_arrays(pa.array(ends[at // 4], pa.int32()), taken)], ["row", "ids"])

    names = ["row", "piece", "codes"]
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("ids", text_col)]).alias("row"), F.col(text_col).alias("text"))
    row = StructType([StructField("row", rows.schema["row"].dataType)])
    pieces = rows.mapInArrow(cut, StructType([*row, StructField("piece", StringType()), StructField("codes", BinaryType())]))
    # All of this runs in one task for each part of the documents, so rows stay in the order of the Arrow functions.
    return (fold_pieces(pieces, ranks).select("row", F.coalesce("packed", "codes").alias("data"))
            .mapInArrow(spell, StructType([*row, StructField("ids", ArrayType(IntegerType()))])).select("row.*", "ids"))


def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where rows with and without a ``row`` meet."""
    known = batch.column("row").is_valid().to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(known[1:] != known[:-1]) + 1).tolist(), len(known)]
    return (batch.slice(s, e - s) for s, e in zip(cuts, cuts[1:]) if e > s)


def decode_ids(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``ids`` by ``packed``, the ids as little-endian unsigned 32-bit integers, and ``decoded``, the bytes they stand for.

    Null ids give two nulls.
    """
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    kept = [c for c in rows.columns if c not in ("ids", "packed", "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                ids = [x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in part.column("ids")]
                packed = [None if x is None else x.astype("<u4").tobytes() for x in ids]
                decoded = [None if x is None else b"".join([tokens[i] for i in x.tolist()]) for x in ids]
                yield pa.record_batch([*(part.column(c) for c in kept), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())],
                                      [*kept, "packed", "decoded"])

    return rows.select(*kept, "ids").mapInArrow(decode, rows.select(kept).schema.add("packed", "binary").add("decoded", "binary"))
