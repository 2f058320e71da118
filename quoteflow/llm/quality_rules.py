"""A quality classifier made of short readable rules over text statistics.

Small boosted trees are grown on a bounded labelled sample. Each path from a
root to a node is a rule, such as "few distinct words and long lines". A
lasso logistic regression keeps the few rules that matter, and these become
one Spark column expression over the statistics of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.labels import labelled_sample
from quoteflow.llm.words import parts, split_words, text_bytes

READ_AT_ONCE = 1 << 20

#: Statistics of a text; shares are of its bytes, words or lines.
STATISTICS = ("bytes", "words", "word_length", "distinct_words", "repeats_previous", "ends_in_symbol", "lines", "words_per_line",
              "repeated_lines", "upper", "digits", "commas_and_stops", "symbols", "beyond_ascii", "spaces")

_KINDS = {
    "upper": range(65, 91), "digits": range(48, 58), "commas_and_stops": b".,;:'\"?-",
    "symbols": b"!#$%&()*+/<=>@[\\]^_`{|}~", "beyond_ascii": range(128, 256), "spaces": b" \t\r\n",
}
_KIND = np.full(256, len(_KINDS))
for _i, _members in enumerate(_KINDS.values()):
    _KIND[list(_members)] = _i


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of each text; all are 0 for a null or empty one."""
    data, at = text_bytes(texts)
    words = split_words(texts)
    n, size = len(texts), np.diff(at)
    text_of, word_of = np.repeat(np.arange(n), size), words.owner()
    count = np.diff(words.first)
    share = lambda part, whole: part / np.maximum(whole, 1)

    def distinct(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, owner))
        owner, values = owner[order], values[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])][:len(owner)]
        return np.bincount(owner[new], minlength=n)

    kinds = np.bincount(text_of * 8 + _KIND[data], minlength=8 * n).reshape(n, 8)
    same = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (word_of[1:] == word_of[:-1])][:len(word_of)]
    symbol = _KIND[data[words.ends - 1]] == list(_KINDS).index("symbols")
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.r_[at[:-1][size > 0], breaks + 1])
    begin = begin[begin < len(data)]
    line_of = text_of[begin]
    lines = np.bincount(line_of, minlength=n)
    end = np.r_[begin[1:], len(data)][:len(begin)]
    found = {
        "bytes": size, "words": count, "word_length": share(np.bincount(word_of, words.ends - words.starts, n), count),
        "distinct_words": share(distinct(word_of, words.hashes), count), "repeats_previous": share(np.bincount(word_of, same, n), count),
        "ends_in_symbol": share(np.bincount(word_of, symbol, n), count), "lines": lines, "words_per_line": share(count, lines),
        "repeated_lines": 1 - share(distinct(line_of, words.hasher(begin, end)), lines) if len(begin) else np.zeros(n),
    }
    found |= {k: share(kinds[:, i], size) for i, k in enumerate(_KINDS)}
    return {k: np.where(size > 0, v, 0).astype(np.float64) for k, v in found.items()}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "text", READ_AT_ONCE):
            found = text_statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(found[k]) for k in STATISTICS)], [part.schema.names[0], *STATISTICS])


def with_statistics(texts: DataFrame, column: str) -> DataFrame:
    """``column`` and the statistics of ``text`` for each row."""
    kind = texts.schema[column].dataType.simpleString()
    return texts.select(column, "text").mapInArrow(_measure, ", ".join([f"`{column}` {kind}", *(f"{k} double" for k in STATISTICS)]))


#: A rule: all of (statistic, whether it must be over the limit, limit).
Rule = tuple[tuple[str, bool, float], ...]


def _grow(values: np.ndarray, gradient: np.ndarray, limits: list[np.ndarray], rows: np.ndarray, depth: int, path: Rule,
          out: list[tuple[Rule, np.ndarray, float]]) -> None:
    """Split rows where it explains most of the gradient, and note every node as a rule with its mean."""
    if path:
        out.append((path, rows, float(gradient[rows].mean())))
    if depth == 0 or len(rows) < 20:
        return
    best = (1e-9, 0, 0.0)
    total, n = gradient[rows].sum(), len(rows)
    for k in range(values.shape[1]):
        bins = np.searchsorted(limits[k], values[rows, k], "left")
        below, count = np.cumsum(np.bincount(bins, gradient[rows], len(limits[k]) + 1))[:-1], np.cumsum(np.bincount(bins, minlength=len(limits[k]) + 1))[:-1]
        gain = np.where((count >= 5) & (n - count >= 5), below**2 / np.maximum(count, 1) + (total - below)**2 / np.maximum(n - count, 1) - total**2 / n, 0)
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), k, limits[k][gain.argmax()])
    gain, k, limit = best
    if gain > 1e-9:
        over = values[rows, k] > limit
        for side in (False, True):
            _grow(values, gradient, limits, rows[over == side], depth - 1, (*path, (STATISTICS[k], side, float(limit))), out)


def _leaves(nodes: list[tuple[Rule, np.ndarray, float]]) -> list[tuple[Rule, np.ndarray, float]]:
    inner = {rule[:-1] for rule, _, _ in nodes}
    return [x for x in nodes if x[0] not in inner]


@dataclass
class RuleModel:
    """Intercept and the weighted rules that are left."""

    intercept: float
    rules: list[tuple[float, Rule]]

    def column(self) -> Column:
        """The score as a column expression over the statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            holds = F.lit(True)
            for name, over, limit in rule:
                holds &= (F.col(name) > limit) if over else (F.col(name) <= limit)
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(values: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> RuleModel:
    """Rules from boosted trees on random halves of the rows, thinned by a lasso logistic regression."""
    share = float(np.clip(label.mean(), 0.001, 0.999)) if len(label) else 0.5
    start = float(np.log(share / (1 - share)))
    if len(label) < 20 or label.min() == label.max():
        return RuleModel(start, [])
    random, limits = np.random.default_rng(seed), [np.unique(np.quantile(v, np.linspace(0.01, 0.99, 50))) for v in values.T]
    rules: dict[Rule, None] = {}
    margin = np.full(len(label), start)
    for _ in range(trees):
        nodes: list[tuple[Rule, np.ndarray, float]] = []
        gradient = label - 1 / (1 + np.exp(-margin))
        _grow(values, gradient, limits, np.flatnonzero(random.random(len(label)) < 0.5), depth, (), nodes)
        for rule, _, mean in _leaves(nodes):
            margin[_holds(rule, values)] += 2.0 * mean
        rules |= dict.fromkeys(rule for rule, _, _ in nodes)
    design = np.stack([_holds(rule, values) for rule in rules], axis=1).astype(np.float64)
    w, b = _lasso(design, label, penalty, start)
    return RuleModel(b, [(float(x), rule) for x, rule in zip(w, rules) if x])


def _holds(rule: Rule, values: np.ndarray) -> np.ndarray:
    found = np.ones(len(values), bool)
    for name, over, limit in rule:
        found &= (values[:, STATISTICS.index(name)] > limit) == over
    return found


def _lasso(design: np.ndarray, label: np.ndarray, penalty: float, start: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L1-penalised logistic regression, by accelerated proximal steps."""
    mean = design.mean(axis=0)
    x = design - mean
    v = np.ones(x.shape[1])
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) + 1e-12
    rate = 4 / (float(v @ (x.T @ (x @ v))) / len(x) + 1)
    w = ahead = np.zeros(x.shape[1])
    b, momentum = start, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + b))) - label
        new = ahead - rate * (x.T @ error) / len(x)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        b -= 4 * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    return w, float(b - mean @ w)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 20_000, id_col: str = "doc_id",
                text_col: str = "text") -> RuleModel:
    """Fit on a sample of at most ``limit`` labelled documents. Without labels of both kinds every text scores alike."""
    sample = with_statistics(labelled_sample(documents, labels, label, limit, id_col, text_col), "label").toArrow().to_pandas()
    return fit_rules(sample[list(STATISTICS)].to_numpy(float), sample["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text between 0 (poor) and 1 with the compiled rules.

    Returns one row for each input row: the id, ``score`` and the statistics.
    Null and empty texts have all statistics 0 and are scored by the same
    rules. Repeated ids give repeated rows; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return with_statistics(texts, "id").select(F.col("id").alias(id_col), model.column().alias("score"), *STATISTICS)
