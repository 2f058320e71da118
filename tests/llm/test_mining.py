"""Phrases, runs and personal data against plain computations, with null, empty, repeated and very long rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quoteflow.llm.collocations import collocations
from quoteflow.llm.periodic_runs import collapse_runs, lyndon_lengths, periodic_runs
from quoteflow.llm.personal_data import KINDS, find_personal_data, passes_luhn, personal_spans

SCHEMA = "doc_id long, lang string, text string, n int, size int, words string, place int"  # the last four clash with names used inside


def table(spark, rows):
    return spark.createDataFrame([(i, lang, text, 7, 7, "w", 7) for i, (lang, text) in enumerate(rows)], SCHEMA)


def plain_collocations(rows, least, top):
    total, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for (lang, *p), a in f.items():
        if len(p) < 2 or a < least:
            continue
        cuts = [(2_000_000 * a // (f[lang, *p[:k]] + f[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        longer = [n for (other, *q), n in f.items() if other == lang and len(q) > len(p) and n >= least
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if not any(100 * n >= 80 * a for n in longer):
            found.append((lang, -score, -a, " ".join(p).encode(), f[lang, *p[:k]], f[lang, *p[k:]]))
    ranks, out = Counter(), []
    for lang, score, a, p, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], p.decode(), -a, left, right, total[lang], -score))
    return out


def test_collocations_match_plain_counts(spark):
    draw = random.Random(5)
    words = ["New", "york", "é", "of", "the", "a", "b", "city", "x-y"]
    made = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(draw.randint(0, 60))))
            for _ in range(150)]
    rows = [*made, *[("en", "in the New York city hall. ")] * 9, ("und", "b b b b b"), ("en", None), ("en", ""), ("en", " \t "), ("de", "a b " * 20_000), ("", "x " * 9)]
    for share in (0.5, 0.0):  # a sample that proposes nothing must not lose anything either
        got = [tuple(r) for r in collocations(table(spark, rows), least=8, top=40, share=share).orderBy("lang", "rank").collect()]
        assert got == plain_collocations(rows, 8, 40)
    assert collocations(table(spark, rows).limit(0), least=8).count() == 0


def plain_runs(codes, exponent, shortest):
    found = []
    for period in range(1, len(codes) // 2 + 1):
        same = "".join("=" if a == b else "." for a, b in zip(codes, codes[period:]))
        for m in re.finditer("=+", same):
            start, length = m.start(), m.end() - m.start() + period
            smaller = any(p < period and s <= start and s + n >= start + length for s, n, p in found)
            if length >= max(exponent * period, shortest) and not smaller:
                found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_plain_search():
    draw = random.Random(2)
    assert lyndon_lengths(np.array([0, 0, 1, 0, 1, 1, 0])).tolist() == [6, 5, 1, 3, 1, 1, 1]
    for i in range(1500):
        codes = [draw.randrange(draw.randint(1, 3)) for _ in range(draw.randint(0, 45))]
        if i % 2:
            period = draw.randint(1, 6)
            codes = codes[:8] + [codes[8 + k % period] if len(codes) > 8 + k % period else 0 for k in range(30)]
        for limits in ((2, 2), (4, 6)):
            assert periodic_runs(np.array(codes, np.int64), *limits) == plain_runs(codes, *limits)


def test_collapsed_texts(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    rows = [None, "", " \n ", "one", "a " * 5, "a " * 6, "x y\tz " * 4 + "x", "é" * 70_000, "go on " * 30_000]
    for _ in range(80):
        loop = draw.choices(words, k=draw.randint(1, 9))
        rows.append(" ".join(draw.choices(words, k=draw.randint(0, 30)) + loop * draw.randint(1, 8) + loop[:3] + draw.choices(words, k=5)))
    docs = table(spark, [("en", t) for t in [*rows, rows[6]]])
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate([*rows, rows[6]]):
        w = re.findall("[^ \t-\r]+", text or "")
        runs = plain_runs(w, 4, 6) if len(w) < 1000 else [(0, 60_000, 2)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(w), runs)
        assert got[i].collapsed == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "phone": 9 <= len(digits) <= 15,
                    "card": 13 <= len(digits) <= 19 and passes_luhn(digits)}[kind]:
                yield kind, m.start(), m.end()


def test_personal_data_matches_plain_patterns(spark):
    # Addresses and numbers made up for the test.
    bits = ["a", "b.", "@", "@x.y", "-", " ", "+", "+1 ", "(55)", "1", "12", "255", "256", ".", ".1", "4111 1111 1111 1111", "é", "://", "\n", "0"]
    draw = random.Random(6)
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randint(0, 14)))
        assert [(KINDS[k], s, e) for k, s, e in personal_spans(text) if k < 4] == list(plain_spans(text))
    odd = [None, "", "@" * 70_000, "1 " * 70_000, "0" * 70_000 + ".1.1.1", "é ftp://joe:pw@files.example.com/x, IBAN: DE89 3704 0044 0532 0130 00. IBAN DE88370400440532013000"]
    got = find_personal_data(table(spark, [("en", t) for t in [*odd, odd[-1]]])).orderBy("doc_id").collect()
    assert [len(r.spans) for r in got] == [0, 0, 0, 0, 1, 3, 3]
    assert [(s.kind, s.value) for s in got[-1].spans] == [
        ("email", "pw@files.example.com"), ("login", "ftp://joe:pw@files.example.com"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert find_personal_data(table(spark, [("en", "a")]).filter(F.lit(False))).count() == 0
