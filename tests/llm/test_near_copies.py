"""Near-duplicate, passage and link operators against brute force on small made-up rows."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from feira.llm import repeated_passages
from feira.llm.components import connected_components
from feira.llm.embedding_links import ProductCode, embedding_links
from feira.llm.repeated_passages import remove_repeated_passages
from feira.llm.simhash import fingerprint_links, near_duplicate_groups, text_fingerprint

DOCS = "doc_id long, text string, id string, mark string, component string"


def rows_of(texts):
    """Documents with extra columns whose names the operators use themselves."""
    return [(i, t, "x", "y", "z") for i, t in texts]


def smallest_reachable(ids, linked):
    lowest = {i: i for i in ids}
    for _ in ids:
        for a, b in itertools.combinations(ids, 2):
            if linked(a, b):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(0, 40)]
    star = [(100, k) for k in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (101, 100)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    texts = dict(enumerate([*base, *[b + " end" for b in base], base[0].upper(), base[1], None, "", "one", "one"]))
    prints = {i: text_fingerprint(t) & (2**64 - 1) for i, t in texts.items()}
    expected = smallest_reachable(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = near_duplicate_groups(spark.createDataFrame(rows_of(texts.items()), DOCS)).collect()
    assert {r.id: r.component_id for r in found} == expected
    assert expected[14] == expected[15] == 14 and expected[12] == 0


def test_the_fingerprint_index_is_not_broadcast(spark):
    links = fingerprint_links(spark.range(4).selectExpr("id * id AS fingerprint"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in links.collect()} == {(0, 1), (0, 9), (0, 4), (1, 4), (1, 9)}


@pytest.mark.parametrize("window", [3, 35, 60])
def test_passages_equal_brute_force(spark, window):
    rng = random.Random(window)
    words = [f"w{k}" for k in range(2000)]
    shared = rng.choices(words, k=window + 5)
    texts = {k: rng.choices(words, k=90) for k in range(8)}
    texts[1][10:10] = shared
    texts[2][40:40] = shared
    texts[3] = ["again"] * (window + 30)
    texts[4] = list(texts[5])
    texts[6] = ["Çedille,", " ", "x"]
    joined = {k: " \n".join(w) for k, w in texts.items()} | {8: None, 9: "  "}
    seen = Counter(tuple(w[k : k + window]) for w in texts.values() for k in range(len(w) - window + 1))
    expected = {8: (0, 0, ""), 9: (0, 0, "")}
    for doc, w in texts.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        expected[doc] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = remove_repeated_passages(spark.createDataFrame(rows_of(joined.items()), DOCS), window=window)
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 16))
    near = base[:10] + 0.05 * rng.standard_normal((10, 16))
    vectors = np.concatenate([base, near, base[:3], 2 * base[3:5]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    lowest = smallest_reachable(range(len(vectors)), lambda a, b: close[a, b])
    expected = {k: (int(close[k].sum()) - 1, lowest[k]) for k in range(len(vectors))}
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [None, *[1.0] * 15], 1), (93, [float("nan")] * 16, 1), (94, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, links long")
    found = {r.id: (r.n_links, r.component_id) for r in embedding_links(frame).collect()}
    assert found == expected | {k: (0, k) for k in range(90, 95)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_a_full_sketch_changes_no_passage(spark, monkeypatch):
    rng = random.Random(9)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(500)], k=400)) for _ in range(30)]
    texts += [texts[0] + " end", " ".join(texts[1].split()[50:120])]
    docs = spark.createDataFrame(rows_of(enumerate(texts)), DOCS)
    roomy = sorted(map(tuple, remove_repeated_passages(docs).collect()))
    # Every cell counts as hit more than once, so that all blocks go on to the exact pass.
    monkeypatch.setattr(repeated_passages, "repeated_cells", lambda *_: np.full((2, 1 << 17), 255, np.uint8))
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == roomy
    assert sum(row[2] for row in roomy) == 2 * 400 + 2 * 70


@pytest.mark.parametrize("text_bytes, most", [(10**6, 0.02), (10**9, 0.02), (7 * 10**9, 0.02)])
def test_few_single_anchors_pass_by_chance(text_bytes, most):
    load = text_bytes / 58 / 2 ** repeated_passages.sketch_bits(text_bytes)
    assert (1 - np.exp(-load)) ** repeated_passages.SKETCH_ROWS < most


@pytest.mark.parametrize("size", [16, 64, 384, 768])
def test_pairs_at_the_threshold_share_a_filter_at_any_dimension(size):
    rng = np.random.default_rng(size)
    a, noise = rng.standard_normal((2, 1500, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (a * noise).sum(1, keepdims=True) * a
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    code = ProductCode(size)
    first, second = (set(zip(*map(np.ndarray.tolist, code.filters(v)))) for v in (a, 0.95 * a + np.sqrt(1 - 0.95**2) * noise))
    assert len({row for row, _ in first & second}) >= 0.95 * len(a)
    assert len(first) <= 30 * len(a)
