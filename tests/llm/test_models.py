"""Searches and models over text against brute force and held-out data, on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tributary.llm import jobs, neighbours, ngrams, quality


def test_neighbours_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 900)
    monkeypatch.setattr(neighbours, "QUERIES", 50)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [math.nan] * 24), (5060, [None] * 24), (5080, [1.0]), (None, [1.0] * 24), (5100, []), (40, vectors[40].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got: dict = {}
    for r in neighbours.search(df, F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = vectors.astype(float)
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21)) and q not in {f[1] for f in found}
        assert all(abs(s - exact[q] @ exact[i]) < 1e-9 for _, i, s in found)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        scores = exact @ exact[q]
        want = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len({f[1] for f in found} & set(want))
    assert hits / (20 * len(got)) >= 0.9
    assert [f[1] for f in got[120]] == [i for i in range(100, 121) if i != 120]


def test_neighbours_recall_on_the_embeddings_table(spark, small_dir):
    data = small_dir.replace("sf0.01", "sf0.1")
    rows = spark.read.parquet(f"{data}/embeddings.parquet").dropna().collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found: dict = {}
    for r in jobs.nearest_vectors(spark, data).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[i], -np.inf, vectors @ vectors[i])
        hits.append(len(found[ids[i]] & set(ids[np.lexsort((ids, -scores))[:20]].tolist())) / 20)
    assert np.mean(hits) >= 0.95


def test_copies_of_a_vector_hide_no_neighbours(spark):
    """A third of the rows alike, and near every query: what lies behind them is found all the same."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3600, 48)) + 0.6
    vectors[rng.permutation(3600)[:1200]] = 0.6
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in neighbours.search(df, F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for q, found in got.items():
        scores = (vectors @ vectors[q]).round(12)
        hits += len(found & set([i for i in np.lexsort((np.arange(3600), -scores)) if i != q][:20]))
    assert len(got) == 180 and hits / (20 * len(got)) >= 0.96


def test_neighbours_of_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (20, [2.0, 2.0])], "vec_id bigint, embedding array<double>")
    got = [tuple(r) for r in neighbours.search(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 20, 2.0), (0, 2, 1, 0.5), (20, 1, 1, 3.0), (20, 2, 0, 2.0)]
    assert neighbours.search(df.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0


def plain_scores(rows, prior):
    """Single-word and pair scores of every text from dictionaries of counts."""
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    single, pairs = Counter(), Counter()
    for i, _, train in rows:
        if train:
            single.update(tokens[i])
            pairs.update(zip([None, *tokens[i]], tokens[i], strict=False))
    n, v = sum(single.values()), len(single)
    p = lambda w: (single[w] + 1) / (n + v + 1)
    out = {}
    for i, words in tokens.items():
        both = [(pairs[c, w] + prior * p(w)) / (single[c] + prior) for c, w in zip([None, *words], words, strict=False)]
        out[i] = (len(words), sum(single[w] > 0 for w in words), n, sum(math.log10(p(w)) for w in words), sum(map(math.log10, both)))
    return out


def test_language_model_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr("tributary.llm.wordblocks.BLOCK_BYTES", 2_000)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["the", "The", "of", f"w{rng.randrange(40)}"]) for _ in range(rng.choice([0, 1, 50]))), i % 3 > 0) for i in range(200)]
    rows += [(300, None, True), (301, "unseen words here", False), (302, "the of " * 20_000, True)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, train boolean").withColumn("score", F.lit("clash"))
    got = {r["doc_id"]: tuple(r)[1:] for r in ngrams.score_texts(df, F.col("train")).collect()}
    want = plain_scores(rows, ngrams.PRIOR)
    assert set(got) == set(want)
    for i, row in want.items():
        assert got[i][:3] == row[:3]
        assert math.isclose(got[i][3], row[3], rel_tol=1e-9)
        assert math.isclose(got[i][4], row[4], rel_tol=1e-3)
    assert ngrams.score_texts(df.limit(0), F.col("train")).count() == 0
    untrained = ngrams.score_texts(df, F.lit(False)).where("n_known > 0 or train_tokens > 0").count()
    assert untrained == 0


def test_elias_fano_gives_back_its_values():
    rng = np.random.default_rng(1)
    for top, n in ((10, 500), (10**9, 300), (70_000, 70_000), (0, 1)):
        values = np.sort(rng.integers(0, top + 1, n))
        assert (ngrams.EliasFano(values).get(np.arange(n)) == values).all()


def test_quality_on_held_out_labels_and_sparse_hosts(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        host = f"h{rng.randrange(6)}" if i % 10 else f"rare{i}"
        good = rng.random() < (0.95 if host in ("h0", "h1", "h2") else 0.4)
        text = " ".join(rng.choice(["plain", "words", "of", "prose"] if good else ["$$$", "BUY", "!!", "of"]) for _ in range(30))
        rows.append((i, text, host, None if i % 7 == 0 else "p"))
        if i % 2:
            labels.append((i, int(good)))
        elif i % 40 == 0:
            labels.append((i, None))
    rows += [(700, None, None, None), (701, "", "h0", "p"), (None, "plain words", "h0", "p")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string").withColumn("evidence", F.lit("clash"))
    known = spark.createDataFrame(labels, "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in quality.score_documents(df, known, F.col("host"), F.col("path")).collect()}
    assert len(got) == len(rows)
    truth = {i: "$$$" not in t and "BUY" not in t and "!!" not in t for i, t, *_ in rows[:600]}
    assert sum(got[i]["good"] == truth[i] for i in range(0, 600, 2)) / 300 > 0.95
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert not got[700]["good"] and not got[701]["good"]
    overall = np.mean([r["evidence"] for r in got.values()])
    sparse = [r for i, r in got.items() if i in range(0, 600, 10)]
    # One document moves its host's mean less than its own evidence would.
    assert all(abs(r["host_mean"] - overall) < abs(r["evidence"] - overall) for r in sparse)
    assert quality.score_documents(df.limit(0), known.limit(0), F.col("host"), F.col("path")).count() == 0
