"""Phrases whose words keep company, mined from all texts with the help of a sample.

A sample proposes phrases that may be frequent. One pass over all texts counts
those, and with them the negative border: phrases that were not proposed,
though all their parts were. A border phrase that turns out frequent means the
sample missed something, so the next pass counts also what that phrase makes
possible, with all that may follow from it, which closes the search. That pass
counts by the text of the phrases, so the result is exact. The sample decides
how much is counted in vain, never what is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.words import mix, parts, span_hasher, split_words
from quoteflow.session import work_root

#: Bytes of text that are counted at a time, bytes of text whose phrases one task adds up, and the largest filter in bits.
COUNTED_AT_ONCE, ADDED_AT_ONCE, MOST_BITS = 2 << 20, 16 << 20, 1 << 29

_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(b".,;:!?\n\v\f\r")] = True
_IS_GAP = _IS_MARK.copy()
_IS_GAP[list(b" \t")] = True


def _salts(langs: pa.Array) -> np.ndarray:
    """A 64-bit number for each language, so equal words of two languages differ."""
    coded = langs.dictionary_encode()
    each = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(each, np.uint64)[coded.indices.to_numpy()]


def _has(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash: it misses none that was added, and lets a few others pass."""
    place = hashes >> np.uint64(64 - (len(known) * 8).bit_length() + 1)
    return (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


class _Phrases:
    """All phrases of some texts by their first word and size, as hashes that differ between languages."""

    def __init__(self, part: pa.RecordBatch):
        self.words = split_words(part.column("text"), lower=True, separator=_IS_GAP)
        self.owner = self.words.owner()
        self.salted = mix(self.words.hashes ^ _salts(part.column("lang"))[self.owner])
        marks = np.cumsum(_IS_MARK[self.words.data], dtype=np.int32)[self.words.starts]
        self.piece = np.cumsum(np.r_[False, (marks[1:] != marks[:-1]) | (self.owner[1:] != self.owner[:-1])]) if len(marks) else marks

    def likely(self, longest: int, proposed: np.ndarray | None, frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, places and hashes of the phrases that may be frequent.

        Those are the phrases whose parts, without the first and without the
        last word, are all ``proposed`` (the proposals and their negative
        border); with ``frequent``, those of them that it holds, and whatever
        the missing proposals kept out.
        """
        n, hasher = len(self.owner), span_hasher(self.salted)
        at, missed = np.arange(n), np.zeros(n, bool)
        for size in range(1, longest + 1):
            hashes = hasher(at, at + size)
            good, known = np.ones(len(at), bool), np.ones(len(at), bool) if proposed is None else _has(proposed, hashes)
            if frequent is not None:
                good = missed | _has(frequent, hashes)
            yield size, at[good], hashes[good]
            holds, held = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
            holds[at], held[at] = good if frequent is not None else known, known & ~missed
            at = at[holds[at] & holds[at + 1]]
            at = at[at + size < n]
            at = at[self.piece[at] == self.piece[at + size]]
            missed = ~(held[at] & held[at + 1])


def _frequent(texts: DataFrame, n_bytes: int, enough: int, longest: int, proposed: np.ndarray | None = None) -> np.ndarray:
    """Filter of all phrases counted ``enough`` times, of those that ``proposed`` lets through.

    Hashes are dealt by value, and each task that adds up a range of them
    returns its part of the filter; only that comes to the driver.
    """
    deals = 1 << (n_bytes // ADDED_AT_ONCE).bit_length()
    n_bits = min(MOST_BITS, deals * ADDED_AT_ONCE // 16)
    log = np.uint64(64 - deals.bit_length() + 1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", COUNTED_AT_ONCE):
                hashes, counts = np.unique(np.concatenate([h for _, _, h in _Phrases(part).likely(longest, proposed, None)]), return_counts=True)
                deal = (hashes >> log if deals > 1 else hashes * np.uint64(0)).astype(np.int64)
                cut = np.flatnonzero(np.r_[True, deal[1:] != deal[:-1]]) if len(deal) else np.zeros(0, np.int64)
                rows = [(int(deal[b]), hashes[b:e].tobytes(), counts[b:e].astype(np.int32).tobytes()) for b, e in zip(cut, np.r_[cut[1:], len(deal)])]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                                 ["deal", "hashes", "counts"])

    def add(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        often = hashes[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= enough]
        bits = np.zeros(n_bits // deals, np.uint8)
        bits[(often >> np.uint64(64 - n_bits.bit_length() + 1)) % np.uint64(len(bits))] = 1
        return pa.table({"deal": table.column("deal")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    added = (texts.mapInArrow(tally, "deal int, hashes binary, counts binary").groupBy("deal")
             .applyInArrow(add, "deal int, bits binary").toArrow())
    found = np.zeros((deals, n_bits // deals // 8), np.uint8)
    for deal, bits in zip(added.column("deal").to_pylist(), added.column("bits").to_pylist()):
        found[deal] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def _spell(longest: int, proposed: np.ndarray, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Text and count of the phrases of each part that may be frequent, and its number of words as size 0."""
    def spell(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs, phrases = part.column("lang"), _Phrases(part)
        words, owner, salted = phrases.words, phrases.owner, phrases.salted
        letters = np.r_[0, np.cumsum(words.ends - words.starts)].astype(np.int32)
        spelled = pa.Array.from_buffers(pa.string(), len(owner), [None, pa.py_buffer(letters), pa.py_buffer(words.data[~_IS_GAP[words.data]])])
        yield pa.RecordBatch.from_arrays(
            [langs, pa.array(np.zeros(len(langs), np.int32)), pa.array([""] * len(langs)), pa.array(np.bincount(owner, minlength=len(langs)))],
            ["lang", "size", "phrase", "n"])
        for size, at, hashes in phrases.likely(longest, proposed, frequent):
            coded = pa.array(hashes).dictionary_encode()
            group, first = coded.indices.to_numpy(), np.zeros(len(coded.dictionary), np.int64)
            first[group[::-1]] = at[::-1]
            odd = np.zeros(len(at), bool)  # phrases that only share a hash with another: each occurrence gets its own row
            for j in range(size):
                odd |= salted[first[group] + j] != salted[at + j]
            one = np.r_[first, at[odd]]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(owner[one])), pa.array(np.full(len(one), size, np.int32)),
                 pc.binary_join_element_wise(*(spelled.take(pa.array(one + j)) for j in range(size)), " "),
                 pa.array(np.r_[np.bincount(group[~odd], minlength=len(first)), np.ones(odd.sum(), np.int64)])], ["lang", "size", "phrase", "n"])

    return lambda batches: (rows for batch in batches for part in parts(batch, "text", COUNTED_AT_ONCE) for rows in spell(part))


def phrase_counts(documents: DataFrame, least: int = 30, longest: int = 4, share: float = 0.1, lang_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """Exact number of occurrences of every phrase that has at least ``least`` in its language.

    Returns ``lang``, ``size`` (words), ``phrase`` and ``n``; a row of size 0
    and without text holds the number of all words of the language. ``share``
    is the part of the documents that proposes phrases.
    """
    work_root(documents.sparkSession)  # lets checkpoints work in a session that names no folder
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A phrase that is just frequent is expected least * share times in the sample; half of that is enough to be proposed.
    proposed = _frequent(texts.sample(share, 1), n_bytes, max(1, round(least * share / 2)), longest)
    frequent = _frequent(texts, n_bytes, least, longest, proposed)
    return (texts.mapInArrow(_spell(longest, proposed, frequent), "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("size") == 0)).checkpoint())


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, absorbed: int = 80, share: float = 0.1,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose parts stand together most often.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line
    breaks, and pieces into words at spaces and tabs. A candidate has two to
    ``longest`` words and occurs ``a`` times, ``least`` or more. Of all ways
    to cut it in two parts with ``l`` and ``r`` occurrences, the one with the
    lowest score counts, the first among equals; the score is
    ``floor(2000000 a / (l + r))``. A candidate goes if a longer one contains
    it and has ``absorbed`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``, by falling score, then falling ``a``, then
    phrase. A null language is ``und``; null and empty texts have no words; a
    repeated row counts again; other columns are ignored.
    """
    counts = phrase_counts(documents, least, longest, share, lang_col, text_col)
    phrases = counts.filter("size > 0")
    wide = lambda c: c.cast("decimal(20,0)")  # products may pass 64 bits
    word = F.split("phrase", " ", -1)
    long = phrases.filter("size > 1").withColumn("words", word)
    between = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    cuts = long.select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", between(F.lit(1), F.col("cut")).alias("left"), between(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    score = F.expr("cast((cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0))) as bigint)")
    weakest = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score)
               .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*"))

    inside = long.filter("size > 2").select("lang", "n", "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> struct(i, k))))")).alias("x")).select(
        "lang", between(F.col("x.i"), F.col("x.k")).alias("phrase"), "n")
    holder = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(holder, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (wide(F.col("longer")) * 100 < wide(F.col("a")) * absorbed))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.filter("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
