"""Toxic passages as maximal-scoring runs of words.

Each word scores the log-odds of toxicity of its longest known beginning. The
odds of a beginning are counted in labelled documents with a Dirichlet prior
centred on the odds of the next shorter one, so rare forms lean on their stem.
One linear pass finds every maximal-scoring run of words in a text. The best
run of a harmless text follows an extreme-value law, whose two constants are
fitted on labelled documents that were not counted; runs beyond it are
significant passages, and their joint excess gives the document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quoteflow.llm.labels import labelled_sample
from quoteflow.llm.words import Words, parts, split_words

#: Table of counts: 2^20 hashed word beginnings. Lengths in bytes of the beginnings that are counted.
BITS, BEGINNINGS = 20, (4, 5, 6, 7, 8, 9, 10)
READ_AT_ONCE = 1 << 20

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[97:123] = _NOT_LETTER[128:] = False


def _letters(texts: pa.Array) -> Words:
    """Lower-case words of letters only."""
    return split_words(pc.utf8_lower(texts.fill_null("")), separator=_NOT_LETTER)


def _beginnings(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """From short to long: which words have such a beginning, and its place in the table. Last the whole words."""
    length = words.ends - words.starts
    for n in BEGINNINGS:
        has = np.flatnonzero(length > n)
        yield has, (words.hasher(words.starts[has], words.starts[has] + n) >> np.uint64(64 - BITS)).astype(np.int64)
    yield np.arange(len(length)), ((words.hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def maximal_runs(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (begin, end, score) in time linear in the number of scores.

    No run can be made better by adding or dropping words at its ends, and no
    two overlap. Ties go to the shorter run.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # begin, end, total before, total after, last run that starts lower
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        begin, end, after = i, i + 1, total
        j = len(runs) - 1
        while True:
            while j >= 0 and runs[j][2] >= before:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= after:
                runs.append((begin, end, before, after, j))
                break
            begin, _, before, _, below = runs[j]
            del runs[j:]
            j = below
    return [(b, e, after - before) for b, e, before, after, _ in runs]


@dataclass
class ToxicityModel:
    """Counts of word beginnings, the extreme-value constants and the weights of the final score."""

    toxic: np.ndarray
    total: np.ndarray
    base: float
    prior: float = 10.0
    drift: float = 0.7
    decay: float = 1.0
    rate: float = 1.0
    weights: tuple[float, float] = (0.0, 1.0)

    def word_scores(self, words: Words) -> np.ndarray:
        odds = np.full(len(words.starts), self.base)
        for has, place in _beginnings(words):
            odds[has] = (self.toxic[place] + self.prior * odds[has]) / (self.total[place] + self.prior)
        return np.log(odds / (1 - odds)) - np.log(self.base / (1 - self.base)) - self.drift

    def runs(self, scores: np.ndarray) -> list[tuple[int, int, float]]:
        """Maximal runs of one text. Neighbours of one sign are added up first, which keeps the result."""
        if not len(scores) or scores.max() <= 0:
            return []
        cut = np.flatnonzero(np.r_[True, (scores[1:] > 0) != (scores[:-1] > 0)])
        ends = np.r_[cut[1:], len(scores)]
        return [(int(cut[b]), int(ends[e - 1]), s) for b, e, s in maximal_runs(np.add.reduceat(scores, cut).tolist())]

    def surprise(self, score: np.ndarray | float, n_words: int) -> np.ndarray | float:
        """Minus the logarithm of how many runs this good a harmless text of that length has."""
        return self.decay * score - np.log(self.rate * max(n_words, 1))

    def evidence(self, runs: list[float], n_words: int) -> float:
        """Surprise of the best of these run scores and of every other significant one."""
        found = np.sort(self.surprise(np.array(runs if len(runs) else [0.0]), n_words))
        return float(found[-1] + found[:-1][found[:-1] > 0].sum())

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * evidence, -30, 30)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "text", READ_AT_ONCE):
            words = _letters(part.column("text"))
            owner = words.owner()
            seen = np.unique(np.concatenate([(owner[has] << BITS) + place for has, place in _beginnings(words)]))
            toxic = part.column("label").to_numpy()[seen >> BITS] > 0
            place, at = np.unique(seen & ((1 << BITS) - 1), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(np.bincount(at[toxic], minlength=len(place))), pa.array(np.bincount(at, minlength=len(place)))],
                ["place", "toxic", "total"])


def _examine(model: ToxicityModel, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text its number of words, best run, evidence, and significant passages."""
    passage = pa.list_(pa.struct({"text": pa.string(), "surprise": pa.float64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", READ_AT_ONCE):
                words = _letters(part.column("text"))
                scores = model.word_scores(words)
                rows = []
                for s, e in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    runs = model.runs(scores[s:e])
                    values = [x for _, _, x in runs]
                    rows.append((e - s, max(values, default=0.0), values, model.evidence(values, e - s), [
                        {"text": words.data[words.starts[s + b]:words.ends[s + t - 1]].tobytes().decode(errors="replace"), "surprise": u}
                        for b, t, x in runs if (u := float(model.surprise(x, e - s))) > 0]))
                n, best, values, evidence, passages = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(column), pa.array(n, pa.int64()), pa.array(best, pa.float64()), pa.array(values, pa.list_(pa.float64())), pa.array(evidence, pa.float64()),
                     pa.array(model.score(np.array(evidence))), pa.array(passages, passage)],
                    [column, "n_words", "best", "runs", "evidence", "score", "passages"])
    return run


_EXAMINED = "n_words long, best double, runs array<double>, evidence double, score double, passages array<struct<text:string,surprise:double>>"


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = 30_000,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on a sample of at most ``limit`` labelled documents: two thirds are counted, one third sets the scale.

    With no labelled document, or labels of one kind only, every text scores
    alike.
    """
    sample = labelled_sample(documents, labels, label, limit, id_col, text_col).withColumn("third", F.pmod("draw", F.lit(3)))
    counts = (sample.filter("third > 0").select("text", "label").mapInArrow(_count, "place long, toxic long, total long")
              .groupBy("place").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")).toArrow())
    share = sample.filter("third > 0").agg(F.avg("label")).first()[0]
    model = ToxicityModel(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32), min(max(share or 0.0, 0.001), 0.999))
    place = counts["place"].to_numpy()
    model.toxic[place], model.total[place] = counts["toxic"].to_numpy(), counts["total"].to_numpy()
    held = (sample.filter("third = 0").select("text", "label").mapInArrow(_examine(model, "label"), f"label int, {_EXAMINED}")
            .select("label", "n_words", "best", "runs").toArrow().to_pandas())
    clean = held[(held["label"] == 0) & (held["n_words"] > 0)]
    if len(clean) and held["label"].nunique() == 2:
        n, best = clean["n_words"].to_numpy(float), clean["best"].to_numpy(float)

        def likelihood(decay: float) -> float:
            each = n * np.exp(-decay * best)
            return float(np.log(decay * each * len(n) / each.sum()).sum() - len(n))

        model.decay = max(np.linspace(0.2, 6, 117), key=likelihood)
        model.rate = float(len(n) / (n * np.exp(-model.decay * best)).sum())
        evidence = np.array([model.evidence(runs, n) for runs, n in zip(held["runs"], held["n_words"])])
        model.weights = _logistic(evidence, held["label"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly damped logistic regression in which both kinds weigh the same, by Newton steps."""
    each = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    design, w = np.stack([np.ones_like(x), np.clip(x, -20, 60)], axis=1), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (each * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), design.T @ (each * (y - p)) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text between 0 (harmless) and 1 and list its significant toxic passages.

    Returns one row for each input row: the id, ``n_words``, ``best``
    and ``runs`` (scores of the best and of all maximal runs), ``evidence``,
    ``score`` and ``passages``. A null text counts as empty, and
    an empty one gets the score of a text without any toxic run. Repeated ids
    give repeated rows; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    examined = StructType([StructField("id", texts.schema["id"].dataType), *StructType.fromDDL(_EXAMINED)])
    return texts.mapInArrow(_examine(model, "id"), examined).withColumnRenamed("id", id_col)
