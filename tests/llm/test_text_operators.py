"""Operators on texts against plain computations, with null, empty, repeated and very long rows."""

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quoteflow.llm import byte_pairs, fingerprints, mixing, quality_rules, secrets, toxic_passages
from quoteflow.llm.components import linked_to
from quoteflow.llm.repeated_passages import remove_repeated_passages
from quoteflow.llm.shingle_join import _sketches, _verify, may_be_similar, signatures, similar_groups

SCHEMA = "doc_id long, text string, id long, size int, component string"  # the last three clash with names used inside


def texts(n=60, seed=3):
    """Made-up texts that share passages, with edited and exact copies and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(words, k=30))
    found = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(n)]
    for i in range(0, n, 7):
        found[i] += f"\n{passage} " + found[(i * 3) % n]
    for i in range(1, n, 6):
        edited = found[i - 1].split()
        edited[len(edited) // 2] = "Edited"
        found[i] = " ".join(edited)
    return [*found, found[0], found[0].upper(), None, "", " \t ", "one", "x" * 70_000, " ".join(words * 40)]


def table(spark, values):
    rows = [(i, t, 7, 7, "c") for i, t in enumerate(values)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)  # one row twice


def test_repeated_passages_match_a_plain_scan(spark):
    values, window = texts(), 12
    got = {r.doc_id: r for r in remove_repeated_passages(table(spark, values), window).collect()}
    words = [re.findall(r"[^ \t-\r]+", t or "") for t in values]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    for i, w in enumerate(words):
        cut = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(cut))
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in cut)
        assert sum(s.end - s.begin for s in got[i].removed) == len(cut)
    assert remove_repeated_passages(table(spark, values).limit(0), window).count() == 0


def test_similar_groups_match_all_pairs(spark):
    values = texts()
    got = {r.doc_id: r for r in similar_groups(table(spark, values), shingle=3, percent=80).collect()}
    sets = []
    for t in values:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 5


def test_comparing_long_texts_takes_little_memory():
    draw = random.Random(5)
    words = [f"word{i}" for i in range(5000)]
    values = [" ".join(draw.choices(words, k=12_000)) for _ in range(200)]  # made-up texts of 100 kB
    block = pa.table({"component": [0] * 200, "id": range(200), "text": values, "block": [0] * 200, "i": [0] * 200, "j": [0] * 200})
    tracemalloc.start()
    try:
        assert _verify(5, 80)(block).num_rows == 0
        assert tracemalloc.get_traced_memory()[1] < 20 * block.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_similar_sets_always_share_a_signature(percent):
    draw = np.random.default_rng(percent)
    for size in [*range(1, 40), 60, 90, 150, 400]:
        for _ in range(12):
            one = draw.integers(0, 2**63, size, dtype=np.uint64)
            gone = draw.integers(0, size * (100 - percent) // 100 + 1)
            new = draw.integers(0, (100 * (size - gone)) // percent - size + 1) if 100 * (size - gone) >= percent * size else 0
            two = np.r_[one[gone:], draw.integers(0, 2**63, new, dtype=np.uint64)]
            assert 100 * (size - gone) >= percent * (size + new)
            sizes = np.array([len(one), len(two)])
            signs, of = signatures(np.r_[one, two], np.repeat([0, 1], sizes), sizes, percent)
            assert np.intersect1d(signs[of == 0], signs[of == 1]).size, (size, gone, new)


def test_sketches_rule_out_unlike_sets_and_no_similar_ones():
    draw = np.random.default_rng(4)
    sets = []
    for size in (1, 3, 20, 90, 400, 3000):
        for _ in range(5):
            one = draw.integers(0, 2**63, size, dtype=np.uint64)
            sets += [one, one[size // 6:], np.r_[one, draw.integers(0, 2**63, size // 5, dtype=np.uint64)]]
    sizes = np.array([len(s) for s in sets])
    sketches = _sketches(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
    near = may_be_similar(sketches, sizes, sketches, sizes, 80)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            shared = len(np.intersect1d(a, b))
            assert near[i, j] or 100 * shared < 80 * (len(a) + len(b) - shared)
            assert shared or not near[i, j]


@pytest.mark.parametrize("share", [0, 0.01, 0.05, 1])
def test_links_lead_to_the_smallest_row(share):
    draw = np.random.default_rng(8)
    for n in (0, 1, 2, 60):
        similar = draw.random((n, n)) < share
        similar |= similar.T
        reach = np.linalg.matrix_power((similar | np.eye(n, dtype=bool)).astype(float) / max(n, 1), max(n, 1)) > 0 if n else similar
        assert linked_to(similar).tolist() == [int(np.flatnonzero(row)[0]) for row in reach]


def test_maximal_runs_are_best_everywhere():
    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.choice([-3, -2, -1, 1, 2, 4]) for _ in range(draw.randint(0, 14))]

        def best(begin, end):  # take the best run, then search on both sides of it
            runs = [(sum(scores[b:e]), -(e - b), -b, b, e) for b in range(begin, end) for e in range(b + 1, end + 1)]
            top = max(runs, default=(0,))
            return [] if top[0] <= 0 else [*best(begin, top[3]), (top[3], top[4], top[0]), *best(top[4], end)]

        assert sum(s for *_, s in toxic_passages.maximal_runs(scores)) == sum(s for *_, s in best(0, len(scores)))
        assert max((s for *_, s in toxic_passages.maximal_runs(scores)), default=0) == max((s for *_, s in best(0, len(scores))), default=0)


def test_toxicity_finds_unseen_forms_of_known_stems(spark):
    draw = random.Random(5)
    plain = [a + b for a in ("lor", "ips", "dol", "amet", "sit") for b in ("em", "um", "or", "is", "ane")]

    def text(toxic):  # "grubben..." stands for an insult
        w = draw.choices(plain, k=60)
        return " ".join(w[:20] + [f"Grubben{draw.choice('abcdefgh')}{draw.choice(plain)}" for _ in range(2 * toxic)] + w[20:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxic_passages.fit_toxicity(docs.drop("toxic"), docs.filter("doc_id < 400").select("doc_id", "toxic"))
    got = toxic_passages.score_toxicity(docs, model).join(docs.select("doc_id", "toxic"), "doc_id").filter("doc_id >= 400").toPandas()
    assert ((got["score"] >= 0.5) == (got["toxic"] == 1)).mean() > 0.97
    odd = toxic_passages.score_toxicity(table(spark, [None, "", "lorem"]), model).collect()
    assert len(odd) == 4 and all(0 <= r.score < 0.5 and not r.passages for r in odd)


def test_quality_rules_separate_junk(spark):
    draw = random.Random(6)
    rows = []
    for i in range(300):
        w = [draw.choice("abcdefgh") * draw.randint(2, 8) for _ in range(50)]
        rows.append((i, " ".join(x + "###" for x in w) if i % 3 == 0 else " ".join(w), int(i % 3 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules.fit_quality(docs.drop("quality"), docs.filter("doc_id < 200").select("doc_id", "quality"))
    got = quality_rules.score_quality(docs, model).filter("doc_id >= 200").toPandas()
    assert ((got["score"] >= 0.5) == (got["doc_id"] % 3 != 0)).mean() > 0.97
    odd = quality_rules.score_quality(table(spark, [None, "", "\n"]), model).collect()
    assert len(odd) == 4 and all(0 <= r.score <= 1 for r in odd)


def test_token_ids_match_the_reference_encoder(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    values = ["It'll cost 12345 € \n\n  now\t", "", None, "日本語 éàü 👍🏽　x", "<|endoftext|>", "aaaaaaaaaaaaaaaaaaaaaa", "zzyx qwrtz",
              "".join(random.Random(9).choices("aeinrst", k=70_000)), "é" * 5000]
    documents = table(spark, values).withColumn("ids", F.lit("replaced"))
    encoded = byte_pairs.encode_texts(documents, ranks)
    rows = byte_pairs.decode_ids(encoded.withColumn("kept", F.col("ids")), ranks).collect()
    assert len(rows) == len(values) + 1 and {r.component for r in rows} == {"c"}
    for r in rows:
        assert r.kept == plain.encode_ordinary(values[r.doc_id] or "") and bytes(r.decoded).decode() == (values[r.doc_id] or "")
        assert bytes(r.packed) == b"".join(i.to_bytes(4, "little") for i in r.kept)
    joined = byte_pairs.encode_texts(documents, ranks, share=1)  # no piece is frequent, so all come from their stretch
    assert sorted(tuple(r.ids) for r in joined.collect()) == sorted(tuple(r.kept) for r in rows)
    assert byte_pairs.encode_texts(documents.limit(0), ranks).count() == 0


def test_secrets_and_redaction(spark):
    # Made-up credentials.
    key, digest, drawn = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "x7Kq9ZpL2mVw8RtB4nYc"
    values = [f'é token = "{digest}" end', f"use {key}.", "secret: short", f"see {drawn} there", "an ordinary sentence of words", None, "",
              "password=secret=abcdefgh"]
    draw = random.Random(8)
    words = spark.createDataFrame([(i, " ".join("".join(draw.choices(("in", "form", "at", "ion", "under", "stand", "ing", "the"), k=4)) for _ in range(20)))
                                   for i in range(30)], "doc_id long, text string")
    model = secrets.character_model(secrets.labelled_strings(words))
    spans = secrets.find_secrets(F.col("text"), model)
    rows = table(spark, values).select("doc_id", secrets.spans_text(spans).alias("spans"), secrets.redact(F.col("text"), spans).alias("text")).distinct()
    got = {r.doc_id: (r.spans, r.text) for r in rows.collect()}
    assert got == {0: ("assign:2:43,hex:11:43", 'é [SECRET]" end'), 1: ("access:4:24", "use [SECRET]."), 2: ("", values[2]),
                   3: ("random:4:24", "see [SECRET] there"), 4: ("", values[4]), 5: ("", None), 6: ("", ""), 7: ("assign:0:24", "[SECRET]")}


def test_dated_names_stay_and_keys_of_letters_go(spark):
    # Made-up texts and keys.
    draw = random.Random(12)
    parts = ["market", "annual", "report", "server", "windows", "opens", "higher", "news", "release", "notes", "under", "standing"]
    docs = spark.createDataFrame([(i, " ".join("-".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(60))) for i in range(400)],
                                 "doc_id long, text string")
    model = secrets.character_model(secrets.labelled_strings(docs))
    clean = ["annual-report-2021-05-12", "/news/2021/05/12/market-opens-higher", "windows-server-2019", "release-notes-under-standing"]
    keys = ["qzxvkjwpgmzrtbfd", "XkQpZvRtLmWyBnHs", "hTqLzWvKpXgRbNcYjMfD", "x7Kq9ZpL2mVw8RtB4nYc"]
    found = secrets.find_secrets(F.col("text"), model)
    rows = spark.createDataFrame([(f"see {x} there",) for x in clean + keys], "text string").select("text", secrets.redact(F.col("text"), found).alias("left"))
    assert {r.text[4:-6]: r.left for r in rows.collect()} == {x: f"see {x} there" for x in clean} | {x: "see [SECRET] there" for x in keys}


def test_fingerprints(spark):
    values = texts(20)
    got = fingerprints.fingerprint(table(spark, values).select("doc_id", "text")).collect()
    assert len(got) == len(values) + 1
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(values))
    assert by_id[0].fingerprint == by_id[20].fingerprint != by_id[2].fingerprint and set(by_id[22].fingerprint) == {"0"}
    draw = random.Random(2)
    base = [draw.getrandbits(128) for _ in range(15)]
    near = base + [b ^ sum(1 << k for k in draw.sample(range(128), draw.randint(1, 9))) for b in base for _ in range(3)]
    pairs = fingerprints.near_fingerprints(spark.createDataFrame([(f"{x:032x}",) for x in near], "fingerprint string"), radius=6)
    expected = {(f"{min(a, b):032x}", f"{max(a, b):032x}", (a ^ b).bit_count()) for a in near for b in near if 0 < (a ^ b).bit_count() <= 6}
    assert {tuple(r) for r in pairs.collect()} == expected


def test_mixture_keeps_to_its_weights(spark):
    rows = [(i, None if i % 10 == 0 else "abc"[min(i % 5, 2)], 100) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_chars long")
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 2)], "source string, blocks int")
    got = mixing.mix_sources(docs, weights, block_size=1000).toPandas()
    assert len(got) == 3000 and got[got["source"] == "c"]["slot"].isna().all()
    got = got[got["source"] != "c"].fillna({"source": "none"})
    share, last = {"a": 3 / 6, "b": 1 / 6, "none": 2 / 6}, got.groupby("source")["slot"].max().min()
    for slot in range(int(last)):
        done = got[got["slot"] <= slot].drop_duplicates("slot")["source"].value_counts()
        assert all(abs(done.get(s, 0) - (slot + 1) * w) < 1 for s, w in share.items())


def test_mixture_does_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 3 == 0], 50_000 + i) for i in range(2000)], "doc_id long, source string, n_chars long")
    weights = spark.createDataFrame([("a", 2), ("b", 1)], "source string, blocks int")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in (3, 7):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(sorted(map(tuple, mixing.mix_sources(docs, weights).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    with pytest.raises(Exception, match="more than"):
        mixing.period(spark.createDataFrame([("a", mixing.LONGEST_PERIOD + 1)], "source string, blocks int")).collect()
