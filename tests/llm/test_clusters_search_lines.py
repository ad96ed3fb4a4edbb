"""Clusters, ranked search and repeated lines against plain Python versions, on made-up rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklane.llm.clustering import assign, cluster_vectors
from stocklane.llm.lexical_search import rank_documents
from stocklane.llm.repeated_lines import drop_repeated_lines


def plain_clusters(rows, count, rounds):
    places = {k: [math.floor(256 * float(np.float32(x))) for x in v] for k, v in rows.items()}
    first = sorted(places, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:count]
    centroids = [places[k] for k in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = collections.defaultdict(list)
        for v in places.values():
            groups[nearest(v)[1]].append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    return {k: nearest(v) for k, v in places.items()}, centroids


def test_clusters_equal_plain_k_means(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((6, 8))
    rows = {k: (centres[k % 6] + draw.standard_normal(8) * 0.3).tolist() for k in range(300)}
    rows |= {300 + k: [0.5] * 8 for k in range(20)} | {400: [0.0, -0.0] * 4, 401: [-1e-9] * 8}
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8), (905, [float("inf")] * 8)]
    vectors = spark.createDataFrame(list(rows.items()) + odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    found = cluster_vectors(vectors, dimensions=8, count=7, rounds=4).collect()
    wanted, centroids = plain_clusters(rows, 7, 4)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == wanted and len(found) == len(wanted)
    sums = collections.Counter()
    for distance, cluster in wanted.values():
        sums[cluster] += distance
    for r in found:
        assert (r["cluster_inertia"], r["inertia"]) == (sums[r["cluster"]], sum(sums.values()))
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
    assert cluster_vectors(vectors.limit(0), dimensions=8).count() == 0
    few = cluster_vectors(vectors.where("vec_id < 3").unionAll(vectors.where("vec_id = 0")), dimensions=8)
    assert few.count() == 4 and few.agg(F.max("inertia")).first()[0] == 0


def test_bounds_spare_vectors_whose_centroids_came_back():
    """Centroids that wander and return have moved by nothing in total."""
    places = np.array([[0.0, 0.0], [100.0, 0.0]])
    history = [np.array([[0, 0], [100, 0]]), np.array([[0, 60], [100, 60]]), np.array([[1, 0], [99, 0]])]
    state = [np.zeros(2, dtype=np.int32), np.zeros(2), np.zeros(2), np.full(2, -1, dtype=np.int32)]
    assert len(assign(places, *state, np.array(history[:1]))) == 2
    assert len(assign(places, *state, np.array(history))) == 0
    assert state[0].tolist() == [0, 1]


def terms(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded)


def plain_ranks(documents, items, top):
    counts = [(k, collections.Counter(terms(t))) for k, t in documents]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(w for _, c in counts for w in c)
    out = {}
    for name, text in items:
        scored = []
        for k, c in counts:
            m = 25 + 75 * sum(c.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text))
            if score > 0:
                scored.append((-score, k))
        out[name] = [(i + 1, k, -s) for i, (s, k) in enumerate(sorted(scored)[:top])]
    return {k: v for k, v in out.items() if v}


@pytest.mark.parametrize("block_words", [30, 1 << 20])
def test_ranks_equal_brute_force(spark, monkeypatch, block_words):
    pick, names = random.Random(6), "a B c é 12 漢 dd Ee f g h".split()
    documents = [(k, " ".join(pick.choices(names, k=pick.choice([1, 3, 3, 40])))) for k in range(400)]
    documents += [(500, None), (501, ""), (502, "--"), (503, "a " * 50_000), (504, "dd"), (505, "dd"), (-3, "dd")]
    items = [(k, " ".join(pick.choices(names[: k + 1], k=12))) for k in range(10)] + [(20, None), (21, "zz"), (22, "")]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = collections.defaultdict(list)
    for r in rank_documents(table, asked, block_words=block_words).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    assert found == plain_ranks(documents, items, 10)
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def plain_lines(rows):
    def bare(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = collections.defaultdict(set)
    for k, text in rows:
        for line in (text or "").split("\n"):
            holders[bare(line)].add(k)
    gone = {line: max(ks) for line, ks in holders.items() if len(line) >= 40 and len(ks) >= 5}
    return {k: [x for x in (t or "").split("\n") if gone.get(bare(x), k) == k] for k, t in rows}


def test_lines_equal_brute_force(spark):
    pick = random.Random(8)
    common = [c * n for c in "abÉ漢" for n in (39, 40, 60)] + ["", "Short"]
    rows = []
    for k in range(60):
        lines = [pick.choice(["", " ", "\t\x0b"]) + pick.choice([str.upper, str])(pick.choice(common)) + pick.choice(["", "\r"]) for _ in range(pick.randint(0, 200))]
        rows.append((k * 40_000, "\n".join(lines)))
    rows += [(7, None), (8, ""), (9, "\n\n"), (11, "b" * 40 + "\n" + "x" * 100_000), (12, " " + "a" * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("x")).repartition(4)
    wanted, texts = plain_lines(rows), dict(rows)
    found = drop_repeated_lines(table).collect()
    assert len(found) == len(rows)
    for r in found:
        before, after = len((texts[r["doc_id"]] or "").split("\n")), wanted[r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["text"]) == (before, before - len(after), "\n".join(after))
    repeated = drop_repeated_lines(table.unionAll(table)).collect()
    assert collections.Counter(map(tuple, repeated)) == collections.Counter(map(tuple, found + found))
    assert drop_repeated_lines(table.limit(0)).count() == 0
