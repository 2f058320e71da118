"""Vector links against all pairs, and archives against what was put in."""

import base64
import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import warc
from quoteflow.llm.vector_links import linked_vectors


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((300, 24))
    rows[100:160] = rows[:60] + 0.25 * draw.standard_normal((60, 24))
    rows[160:200] = rows[7] + 0.3 * draw.standard_normal((40, 24))
    rows[200:210] = rows[8]
    values = [[float(np.float32(x)) for x in r] for r in rows]
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, 7) for i, v in enumerate(values + odd)], "vec_id long, embedding array<float>, id int")
    got = {r.vec_id: r for r in linked_vectors(df).collect()}
    unit = np.array(values)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [got[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    assert all(got[i].component_id <= min(np.flatnonzero(linked[i]), default=i) for i in range(300))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(300, 305))


def test_isolated_pairs_are_linked_however_their_energy_is_spread(spark):
    draw, n, size = np.random.default_rng(9), 900, 32
    spread = np.ones((n, size))
    spread[300:600, size // 2:] = 0.3  # most of the energy in one half
    spread[600:, size // 2:] = 0  # all of it
    one, other = draw.standard_normal((2, n, size)) * spread
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = draw.uniform(0.901, 0.93, (n, 1))
    rows = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other])
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in linked_vectors(df).collect()}
    linked = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    assert (linked == 1).mean() > 0.9
    assert [got[i] for i in range(2 * n)] == linked.tolist()


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>", None, "", "<p>é</p>", "WARC/1.1\r\n\r\nnot a header", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_streams(warc.capture_records(pages, "2025-01-01T00:00:00Z", min_bytes=1).repartition(2), f"{scratch}/streams")
    warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/records")
    got = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, f"{scratch}/records").collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert got[i].record_type == ("revisit" if i == 3 else "response") and (i == 3 or bytes(got[i].payload) == data)
    assert got[3].refers_to == "<urn:page:0>"
    files = {r.path.split("name=")[1].split("/")[0]: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/records/kind=archive").select("path", "content").collect()}
    index = warc.read_index(spark, f"{scratch}/records").collect()
    assert len(index) == len(html)
    for r in index:  # every record can be read alone
        assert r.record_id.encode() in gzip.decompress(files[r.archive][r.offset:r.offset + r.length])


def test_archives_of_no_pages_and_of_pages_without_id(spark, scratch):
    for name, rows in (("none", []), ("no-id", [(None, None, "a"), (2, None, "a")])):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        warc.write_streams(warc.capture_records(pages, "2025-01-01T00:00:00Z"), f"{scratch}/{name}/streams")
        warc.normalise_archives(spark, f"{scratch}/{name}/streams", f"{scratch}/{name}/records")
        got = warc.read_archives(spark, f"{scratch}/{name}/records").orderBy("record_id").collect()
        assert [(r.record_id, r.record_type) for r in got] == [("<urn:page:2>", "response"), ("<urn:page:>", "response")][:len(rows)]
        assert warc.read_index(spark, f"{scratch}/{name}/records").count() == len(rows)


def test_many_members_inflate_in_linear_time():
    members = b"".join(gzip.compress(b"%d " % i * 40) for i in range(20_000))
    content = b"".join(b"%d " % i * 40 for i in range(20_000))
    assert b"".join(warc._inflated(members)) == content
    assert b"".join(warc._inflated(gzip.compress(b"0" * 50_000_000))) == b"0" * 50_000_000
    with pytest.raises(ValueError):
        list(warc._inflated(members[:-9]))
