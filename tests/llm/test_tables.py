"""Operators on vectors, pages and metadata against brute-force versions."""

from __future__ import annotations

import base64
import hashlib
import itertools
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import embeddings, sharding, warc
from tripmart.llm.components import connected_components, shared_root


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3), (60, 1)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {60: 1, 1: 1}
    assert dict(connected_components(spark.createDataFrame(edges, "a long, b long"), hot_edges=1).collect()) == got
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, base[:5], base[:1].repeat(40, 0)])
    # Cosines hold for vectors of any length, also when their squares are too small for a double.
    x[::7] *= 1e-200
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0], 1), (906, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x[::7] *= 1e200
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(len(x)) % 2
    links = (unit @ unit.T >= 0.93) & (same[:, None] == same) & ~np.eye(len(x), dtype=bool)
    for block in (1000, 10):
        got = {r.vec_id: r for r in embeddings.similar_vectors(frame, block=block).collect()}
        assert [got[i].n_links for i in range(len(x))] == links.sum(axis=1).tolist()
        assert all(got[i].component_id == got[int(j)].component_id for i, j in zip(*np.nonzero(links), strict=True))
        assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)
    assert embeddings.similar_vectors(frame.limit(0)).count() == 0


def test_archive_returns_the_records_written(spark):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "u", ""), (5, "u", "only once"), (6, "u", "<p>é</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.page_records(frame)
    path = f"{shared_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(records, warc.payloads(frame), path)
    bodies = {hashlib.sha256((h or "").encode()).hexdigest(): (h or "").encode() for _, _, h in pages}
    written = sorted(bytes(r.header) + bodies.get(r.digest, b"") + b"\r\n\r\n" for r in records.collect())
    read = warc.read_archive(spark, path).select(warc.record_bytes(F.col("header"), F.col("payload")))
    assert written == sorted(bytes(r[0]) for r in read.collect()) and len(written) == len(pages)
    assert spark.read.parquet(f"{path}/payloads").count() == 2
    got = {r.page_id: r for r in warc.page_index(warc.read_archive(spark, path)).collect()}
    last = {h or "": i for i, _, h in pages}
    for i, _, html in pages:
        data = (html or "").encode()
        first = last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want = ("response", None) if first == i else ("revisit", first)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == (len(data), digest, *want)
        assert got[i].stored_bytes == (len(data) if first == i else 0)


def test_damaged_archive_is_an_error(spark):
    frame = spark.createDataFrame([(1, "u", "one"), (2, "u", "two")], "page_id long, url string, html string")
    path = f"{shared_root(spark)}/archive-{uuid.uuid4().hex}"
    bodies = warc.payloads(frame)
    warc.write_archive(warc.page_records(frame), bodies.where("page_id = 1"), f"{path}-missing")
    warc.write_archive(warc.page_records(frame), bodies.withColumn("payload", F.lit(b"other")), f"{path}-damaged")
    for what in ("missing", "damaged"):
        with pytest.raises(Exception, match=f"{what} payload"):
            warc.read_archive(spark, f"{path}-{what}").collect()


def test_hilbert_curve_visits_neighbours():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
        place = sharding.hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1).max() == 1


def test_shards_are_even_and_narrow(spark):
    rows = [(i, f"s{i * 7 % 16:02d}", float(i * 31 % 1000), "x") for i in range(1001)] + [(None, None, None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size double, shard string")
    got = sharding.hilbert_shards(frame, ["source", "size"], ["doc_id"], shards=16).toPandas()
    groups = got.groupby("shard")
    assert groups.size().between(62, 63).all() and len(groups) == 16
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in groups)
    assert groups["source"].nunique().max() <= 10 and (groups["size"].max() - groups["size"].min()).mean() < 500
    few = sharding.hilbert_shards(frame.limit(3), ["source", "size"], ["doc_id"]).toPandas()
    assert sorted(few.shard) == [0, 1, 2]
    assert sharding.hilbert_shards(frame.limit(0), ["source", "size"], ["doc_id"]).count() == 0


def test_filters_skip_shard_files(spark):
    """A filter on source or size leaves out most shards, also when all sources begin alike."""
    rows = [(i, f"https://crawl.example/archive/{i * 7 % 16:02d}", float(i * 31 % 1000)) for i in range(1600)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size double")
    path = f"{shared_root(spark)}/shards-{uuid.uuid4().hex}"
    sharding.write_shards(sharding.hilbert_shards(frame, ["source", "size"], ["doc_id"], shards=16), path)
    stored = spark.read.parquet(path).toPandas()
    assert len(stored) == 1600 and sorted(stored["doc_id"]) == list(range(1600))
    spans = stored.groupby("shard").agg(first=("source", "min"), last=("source", "max"), least=("size", "min"), most=("size", "max"))
    reads = lambda low, high, value: ((spans[low] <= value) & (value <= spans[high])).sum()
    assert max(reads("first", "last", s) for s in stored["source"].unique()) <= 8
    assert max(reads("least", "most", v) for v in (10.0, 400.0, 900.0)) <= 8
