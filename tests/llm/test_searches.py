"""Search, clustering and inner products against brute-force versions. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import clusters, products, search

ODD_VECTORS = [(901, None), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [float("inf")] * 8), (905, []), (906, [1e300] * 8), (None, [1.0] * 8)]


def frame(spark, rows):
    return spark.createDataFrame([(i, x, "x", 1) for i, x in rows], "vec_id long, embedding array<double>, vector string, rank int")


def some_vectors(n: int, width: int = 8) -> list[tuple[int, list[float]]]:
    """Vectors of very different lengths, a third of them equal."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, width)) * rng.exponential(size=(n, 1))
    x[: n // 3] = x[0]
    return [(i, [float(v) for v in row]) for i, row in enumerate(x)]


def test_walsh_transform_orders_by_sign_changes_and_inverts():
    signs = clusters.walsh(np.eye(16, dtype=np.int64))
    assert (np.diff(signs) != 0).sum(axis=1).tolist() == list(range(16))
    rows = np.random.default_rng(1).integers(-1000, 1000, (5, 16))
    assert (clusters.walsh(clusters.walsh(rows)) == 16 * rows).all()


def expected_clusters(vectors, count, rounds, scale):
    ids = [i for i, _ in vectors]
    x = np.array([[math.floor(scale * v) for v in row] for _, row in vectors])
    start = sorted(range(len(ids)), key=lambda r: hashlib.sha256(f"2:{ids[r]}".encode()).hexdigest())
    centres = x[start[:count]].copy()
    apart = lambda: ((x[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(rounds):
        near = apart().argmin(axis=1)
        for c in set(near):
            centres[c] = x[near == c].sum(axis=0) // (near == c).sum()
    near, least = apart().argmin(axis=1), apart().min(axis=1)
    return {i: (near[r], least[r], least[near == near[r]].sum(), least.sum(), centres[near[r]].tolist()) for r, i in enumerate(ids)}


@pytest.mark.parametrize("count", [5, 300])
def test_clusters_match_plain_k_means(spark, count):
    vectors = some_vectors(200)
    rows = frame(spark, vectors + ODD_VECTORS + [(907, [1.0] * 4)])
    got = clusters.cluster_vectors(rows, clusters=count, rounds=3, width=8, slice_rows=7).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected_clusters(vectors, count, 3, 256)
    assert len(got) == len(vectors)


def test_clusters_of_nothing(spark):
    assert clusters.cluster_vectors(frame(spark, ODD_VECTORS), width=8).count() == 0


def expected_products(vectors, every, k, scale):
    whole = [(i, [math.floor(scale * v) for v in x]) for i, x in vectors]
    out = set()
    for q, x in whole:
        if q % every == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in whole if i != q)[:k]
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"head": 3, "block": 11}])
def test_products_match_all_pairs(spark, sizes):
    vectors = some_vectors(150) + [(500, [0.0] * 8), (505, [0.0] * 8)]
    got = products.top_products(frame(spark, vectors + ODD_VECTORS), "id % 5 = 0", k=6, **sizes).collect()
    assert set(map(tuple, got)) == expected_products(vectors, 5, 6, 64) and len(got) == 6 * 32


def test_products_keep_vector_lengths_apart(spark):
    short = [(1000 + i, x[:4]) for i, x in some_vectors(9)]
    got = products.top_products(frame(spark, some_vectors(30) + short), "id % 10 = 0", k=4).collect()
    assert set(map(tuple, got)) == expected_products(some_vectors(30), 10, 4, 64) | expected_products(short, 10, 4, 64)
    assert products.top_products(frame(spark, ODD_VECTORS), "id % 10 = 0").count() == 0
    assert products.top_products(frame(spark, some_vectors(30)), "id < 0").count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_matches(docs, items, k):
    counts = {i: Counter(terms(x)) for i, x in docs}
    size = {i: c.total() for i, c in counts.items()}
    n, total = sum(1 for c in counts.values() if c), sum(size.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            length = 75 + 25 * size[i] * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if c[t])
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"postings": 60, "item_bytes": 40}])
def test_search_matches_full_scoring(spark, sizes):
    rng = np.random.default_rng(9)
    words = ["the", "The", "of", "Ärger", "ÄRGER", "naïve", "x1", "東京", "it's", "a_b", "rare"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[int(i)] for i in (rng.random(n) ** 3 * len(words)))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(40)] + [(300, None), (301, ""), (302, "., !"), (303, "the " * 5000), (-4, "rare")]
    items = [(1, text(12)), (2, "the the of"), (3, "nowhere"), (4, None), (5, ""), (6, docs[3][1]), (7, "RARE, rare; x1")]
    corpus = spark.createDataFrame([(i, x, 0, 0) for i, x in docs], "doc_id long, text string, n long, counts int")
    asked = spark.createDataFrame([(i, x, 0) for i, x in items], "item_id long, text string, rank int")
    got = search.ranked_search(corpus, asked, k=7, **sizes).collect()
    assert set(map(tuple, got)) == expected_matches(docs, items, 7) and len(got) == len(set(got))
    assert search.ranked_search(corpus.limit(0), asked).count() == 0
    assert search.ranked_search(corpus, asked.limit(0)).count() == 0
