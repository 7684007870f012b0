"""Periodic runs, groups of similar texts and vector clusters against brute force."""

import math
from hashlib import sha256

import numpy as np
import pytest

from duesight.llm import periodic_runs, shingle_join, vector_clusters


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict(recursive=True) for r in df.collect()}


def prose(random, words, vocabulary=400):
    return [f"w{k}" for k in random.integers(0, vocabulary, words)]


def slow_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - begin + period >= max(least, 2 * period):
                    found.setdefault((begin, i - begin + period), period)
                begin = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_runs_of_numbers_equal_a_search_over_all_periods(letters):
    random = np.random.default_rng(letters)
    for _ in range(150):
        ids = random.integers(0, letters, random.integers(0, 120))
        if len(ids):
            at, period = random.integers(len(ids)), random.integers(1, 30)
            for i in range(at + period, min(len(ids), at + 4 * period)):
                ids[i] = ids[i - period]
        assert [tuple(r) for r in periodic_runs.find_runs(ids).tolist()] == slow_runs(ids.tolist())


def test_transform_multiplies_polynomials():
    random = np.random.default_rng(1)
    a, b = random.integers(0, 1000, (2, 3, 16)).astype(np.uint64)
    a[:, 8:] = b[:, 8:] = 0
    size = np.uint64(pow(16, periodic_runs.PRIME - 2, periodic_runs.PRIME))
    product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % np.uint64(periodic_runs.PRIME), inverse=True)
    for got, x, y in zip(product * size % np.uint64(periodic_runs.PRIME), a, b):
        assert got[:15].tolist() == np.convolve(x[:8], y[:8]).tolist()


def test_texts_lose_their_repetitions(make_docs, odd_texts):
    random = np.random.default_rng(2)
    loop = prose(random, 700)
    texts = [*odd_texts, " ".join(loop[:50] + 5 * loop[50:90] + loop[90:]), " ".join(3 * loop), "\n".join(["one line of text"] * 9),
             "one line of text " * 9, " ".join(prose(random, 40_000, 50))]
    got = by_id(periodic_runs.mark_periodic_runs(make_docs(texts).withColumnRenamed("lang", "runs")))
    assert len(got) == len(texts)
    for k, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = slow_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r.values()) for r in got[k]["runs"]] == runs
        assert got[k]["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.mark_periodic_runs(make_docs([])).collect() == []


def test_longest_run_is_reported_with_digests(make_docs):
    text = "a b c " * 5 + "x " * 15 + "end"
    row = by_id(periodic_runs.longest_run(periodic_runs.mark_periodic_runs(make_docs([text, None]))))
    assert [row[0][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 15, 3, 5000]
    assert row[0]["runs_sha256"] == sha256(b"0,15,3\n15,15,1\n").hexdigest()
    assert row[0]["collapsed_sha256"] == sha256(b"a b c x end").hexdigest()
    assert [row[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    assert row[1]["runs_sha256"] == row[1]["collapsed_sha256"] == sha256(b"").hexdigest()


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def slow_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def test_groups_of_similar_texts_equal_all_comparisons(make_docs, odd_texts):
    random = np.random.default_rng(3)
    texts = [*odd_texts, "Word", "a b c d", "A B c d", "a b c d e", "d c b a"]
    shared = prose(random, 60)
    for size in (12, 40, 90, 200):
        base = prose(random, size)
        for edits in (0, 1, 1, 2, 3, 4, 6, 9):
            own = list(base)
            for at in random.integers(0, size, edits):
                own[at] = f"new{random.integers(1 << 30)}"
            texts.append(" ".join(own))
            texts.append(" ".join(shared + own))
            texts.append(" ".join(own[: int(size * 0.85)]))
    sizes, groups = slow_groups(texts)
    got = by_id(shingle_join.similar_text_groups(make_docs(texts).withColumnRenamed("lang", "signature")))
    assert [got[k]["n_shingles"] for k in range(len(texts))] == sizes
    assert [got[k]["component_id"] for k in range(len(texts))] == groups
    assert len(set(groups)) < len(groups) - 20


def test_large_families_of_versions_form_one_group(make_docs, monkeypatch):
    """Made-up versions of one text, some alike only through others, and many texts with a common passage."""
    monkeypatch.setattr(shingle_join, "LARGE_COLUMN", 8)
    random = np.random.default_rng(4)
    base, passage = prose(random, 100), prose(random, 30)
    texts = []
    for k in range(90):
        own = list(base)
        for at in random.integers(0, 100, k % 5):
            own[at] = f"v{k}"
        texts.append(" ".join(own))
        texts.append(" ".join(passage + [f"t{k}x{i}" for i in range(k % 12)]))
    got = by_id(shingle_join.similar_text_groups(make_docs(texts)))
    assert [got[k]["component_id"] for k in range(len(texts))] == slow_groups(texts)[1]


def test_groups_of_no_repeated_and_unnamed_texts(make_docs):
    assert shingle_join.similar_text_groups(make_docs([])).collect() == []
    rows = shingle_join.similar_text_groups(make_docs([(3, "a b"), (3, "a b"), (None, "a b"), (None, None), (7, "")])).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"] or -1) for r in rows) == [
        (-1, 0, -1), (-1, 1, 3), (3, 1, 3), (3, 1, 3), (7, 0, 7)]


def slow_clusters(rows, clusters, rounds, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted((sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:clusters]]
    for turn in range(rounds + 1):
        placed = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
        for k in range(len(centroids)) if turn < rounds else ():
            own = [v for (_, v), (_, at) in zip(kept, placed) if at == k]
            if own:
                centroids[k] = [sum(c) // len(own) for c in zip(*own)]
    return sorted((i if i is not None else -1, k, d) for (i, _), (d, k) in zip(kept, placed)), centroids


def test_clusters_equal_plain_k_means(spark):
    random = np.random.default_rng(5)
    rows = [(k, (random.integers(-4, 5, 3) / 8).tolist()) for k in range(300)]
    rows += [(900, None), (901, []), (902, [0.1, None, 0.2]), (903, [math.nan, 0.0, 0.0]), (904, [math.inf, 0.0, 0.0]), (905, [0.5, 0.5]),
             (None, [0.5, 0.25, 0.0]), (7, [0.1, 0.2, 0.3]), (8, [-1e4, 0.2, 0.3])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, cluster int").repartition(4)
    placed, centroids = vector_clusters.cluster_vectors(vectors, 12, 4, dimensions=3, seed=9)
    expected, means = slow_clusters([(r["vec_id"], r["embedding"]) for r in vectors.collect()], 12, 4, 9)
    assert centroids.tolist() == means
    report = vector_clusters.with_inertia(placed, centroids).collect()
    assert sorted((r["vec_id"] if r["vec_id"] is not None else -1, r["cluster"], r["distance"]) for r in report) == expected
    for r in report:
        assert r["cluster_inertia"] == sum(d for _, k, d in expected if k == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in expected)
        assert r["centroid_sha256"] == sha256(",".join(map(str, means[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_and_unusable_vectors(spark):
    def table(rows):
        return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    placed, centroids = vector_clusters.cluster_vectors(table([(1, [1.0, 0.0]), (2, [0.0, 1.0])]), 40, 2, dimensions=2)
    assert len(centroids) == 2 and {r["distance"] for r in placed.collect()} == {0}
    for rows in ([], [(1, None)]):
        placed, centroids = vector_clusters.cluster_vectors(table(rows), dimensions=2)
        assert vector_clusters.with_inertia(placed, centroids).collect() == []
    with pytest.raises(Exception, match="smaller scale"):
        vector_clusters.cluster_vectors(table([(1, [1e9, 0.0])]), dimensions=2)
