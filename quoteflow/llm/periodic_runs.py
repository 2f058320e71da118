"""Stretches of a text that repeat themselves, such as looping generated text or pasted lines.

A run is a stretch of consecutive words with a smallest period that no
neighbouring word extends. Every run contains a Lyndon word of just that
length, which is the longest one at its place under one order of the words or
its reverse. The first phase of Baier's suffix sorting finds the longest
Lyndon word at every place for an order; comparing what follows and precedes
it with the text one period later gives the run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quoteflow.llm.words import parts, split_words, windows

#: Bytes of text that are searched at a time.
SEARCHED_AT_ONCE = 1 << 20

# Two primes and bases; equal sums under both mean equal words but for one chance in 2^61.
_PRIMES = ((2**31 - 1, 1_162_261_467), (2**31 - 19, 1_977_326_743))


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place, in linear time after sorting the codes.

    Places are kept in groups that share the longest Lyndon word known so far.
    From the highest group to the lowest, each place of a group lengthens the
    word of the nearest place before it that stands in a lower group.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0]) if n else np.zeros(0, np.int64)
    members = [m.tolist() for m in np.split(order, starts[1:])]
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))[np.argsort(order)].tolist() if n else []
    size = [1] * len(members)
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, after = list(range(-1, n)), list(range(1, n + 2))  # places of groups still to come; the last one is a stop
    length = [1] * n
    now = len(members) - 1
    while now >= 0:
        word, last, count, repeats = size[now], -2, 0, []
        inside = [i for i in members[now] if group[i] == now]
        for i in inside:
            length[i] = word
            left, right = before[i], after[i]
            before[right] = left
            if left >= 0:
                after[left] = right
                if left == last:
                    count += 1
                else:
                    if count:
                        repeats.append((last, count))
                    last, count = left, 1
        if count:
            repeats.append((last, count))
        moved: dict[tuple[int, int], list[int]] = {}
        for place, count in repeats:
            moved.setdefault((-count, group[place]), []).append(place)
        for count, old in sorted(moved):
            new = len(members)
            places = moved[count, old]
            for place in places:
                group[place] = new
            members.append(places)
            size.append(size[old] - count * word)
            lower.append(old)
            upper.append(upper[old])
            lower[upper[old]] = new
            upper[old] = new
        now = lower[now]
    return np.array(length, np.int64)


def _common(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function that counts how far the codes from two places on agree, for many pairs at once."""
    n, sums, steps = len(codes), [], []
    for prime, base in _PRIMES:
        power = np.ones(1, np.int64)
        while len(power) <= n:
            power = np.r_[power, power * (int(power[-1]) * base % prime) % prime]
        steps.append(power)
        sums.append(np.r_[0, np.cumsum((codes + 1) * power[:n] % prime)])

    def agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        far = np.zeros(len(a), np.int64)
        for step in (1 << k for k in reversed(range(n.bit_length()))):
            x, y = a + far, b + far
            at = np.flatnonzero(y + step <= n)
            x, y = x[at], y[at]
            same = np.ones(len(at), bool)
            for (prime, _), power, total in zip(_PRIMES, steps, sums):
                same &= (total[x + step] - total[x]) % prime * power[y - x] % prime == (total[y + step] - total[y]) % prime
            far[at[same]] += step
        return far
    return agree


def periodic_runs(codes: np.ndarray, exponent: int = 2, shortest: int = 2) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) with at least ``exponent`` (2 or more) periods and ``shortest`` codes."""
    n = len(codes)
    if n < max(exponent, shortest):
        return []
    forward, backward = _common(codes), _common(codes[::-1])
    found = set()
    for order in (codes, codes.max() - codes):
        period = lyndon_lengths(order)
        at = np.flatnonzero((np.arange(n) + period < n) & (exponent * period <= n))
        period = period[at]
        start = at - backward(n - at - period, n - at)
        length = at + period + forward(at, at + period) - start
        run = (length >= exponent * period) & (length >= shortest)
        found.update(zip(start[run].tolist(), length[run].tolist(), period[run].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating(texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
    """For each text the stretches of words that can hold a run, as their first word and the word after the last.

    Where four periods and six words or more stand, every five words in a
    row occur in the text again, so all else is left out.
    """
    words = split_words(texts)
    at, hashes = windows(words, 5)
    owner = words.owner()[at]
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(at), bool)
    again[order] = np.r_[False, same] | np.r_[same, False] if len(at) else False
    at, owner = at[again], owner[again]
    cut = np.flatnonzero(np.r_[True, np.diff(at) != 1]) if len(at) else np.zeros(0, np.int64)
    found: dict[int, list[tuple[int, int]]] = {}
    for first, last in zip(cut.tolist(), np.r_[cut[1:], len(at)].tolist()):
        if last - first > 1:
            text = int(owner[first])
            found.setdefault(text, []).append((int(at[first] - words.first[text]), int(at[last - 1] - words.first[text]) + 5))
    return found


_RUN = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def _collapse(exponent: int, shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def one(text: str | None, stretches: list[tuple[int, int]]) -> tuple:
        words = (text or "").encode().split()
        runs = []
        for begin, end in stretches:
            known: dict[bytes, int] = {}
            codes = np.array([known.setdefault(w, len(known)) for w in words[begin:end]], np.int64)
            if np.bincount(codes).max() >= exponent:  # some word stands in every period
                runs += [(begin + start, length, period) for start, length, period in periodic_runs(codes, exponent, shortest)]
        n, kept = len(words), words
        if runs:
            edge = np.zeros(n + 1, np.int64)
            for start, length, period in runs:
                edge[start + period] += 1
                edge[start + length] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:n] == 0).tolist()]
        return n, [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(kept).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", SEARCHED_AT_ONCE):
                stretches = _repeating(part.column("text"))
                rows = [one(text, stretches.get(i, [])) for i, text in enumerate(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), _RUN, pa.string())))],
                    ["id", "n_words", "runs", "collapsed"])
    return run


def collapse_runs(documents: DataFrame, exponent: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of each text and keep only their first period.

    A run has at least ``exponent`` periods (4 or more) and ``shortest`` words
    (6 or more). Returns one row for each input row: the id, ``n_words``,
    ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``, the words that no run repeats, joined by one space.

    A null text has no words, and a text without runs loses none. Repeated
    rows and ids give repeated rows; other columns are ignored.
    """
    if exponent < 4 or shortest < 6:
        raise ValueError("a run needs at least 4 periods and 6 words")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    result = StructType([StructField("id", texts.schema["id"].dataType),
                         *StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")])
    return texts.mapInArrow(_collapse(exponent, shortest), result).withColumnRenamed("id", id_col)
