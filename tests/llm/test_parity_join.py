"""The parity-sketch join against all pairs. All texts are made up for the test."""

import random

import numpy as np
import pytest

from rosterkit.llm.parity_join import bands, most_apart, shingle_links, short_sketch
from rosterkit.operators import components

SCHEMA = "doc_id bigint, text string, n bigint"


def groups_of_all_pairs(texts, size, percent):
    sets = []
    for text in texts:
        w = [x.lower() for x in (text or "").split()]
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def altered(rng, words, changes):
    """A copy with some words replaced, left out or added at the end."""
    words = list(words)
    for _ in range(changes):
        kind, at = rng.randrange(3), rng.randrange(len(words))
        words[at : at + (kind > 0)] = [f"new{rng.random()}"] if kind < 2 else []
        words = words or ["rest"]
    return words


@pytest.mark.parametrize("similarity, size", [(0.9, 3), (0.8, 5), (0.6, 2)])
def test_groups_match_all_pairs(spark, similarity, size):
    rng = random.Random(7)
    texts = [None, "", " \t", "one two", "ONE  two", "one"]
    for n in (9, 10, 12, 20, 40, 90, 200, 450):
        base = [f"w{rng.randrange(5000)}" for _ in range(n)]
        texts += [" ".join(altered(rng, base, rng.randrange(1 + n // 14))) for _ in range(25)]
        texts += [" ".join(base + [f"more{i}" for i in range(k)]) for k in (n // 9 - 1, n // 9, n // 9 + 1) if k > 0]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], SCHEMA)
    found = shingle_links(docs, size=size, similarity=similarity).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == groups_of_all_pairs(texts, size, round(100 * similarity))


def test_sketches_bound_the_difference():
    rng = np.random.default_rng(1)
    for _ in range(200):
        values = rng.integers(0, 2**63, rng.integers(1, 3000), np.uint64)
        a, b = values[: rng.integers(len(values) + 1)], values[rng.integers(len(values)) :]
        apart = len(set(a.tolist()) ^ set(b.tolist()))
        assert sum(int(x).bit_count() for x in (short_sketch(a) ^ short_sketch(b)).view(np.uint64)) <= apart
    assert bands(90)[0] == 9 and most_apart(8, 90) == 0 and most_apart(9, 90) == 1


def test_a_template_with_few_own_words_makes_no_links(spark):
    template = [f"t{i}" for i in range(240)]
    texts = [" ".join([*template[:k], *(f"own{i}-{k}-{j}" for j in range(15)), *template[k:]]) for i in range(40) for k in (60, 180)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    found = shingle_links(docs, size=3, similarity=0.9).collect()
    assert {r.id: r.component_id for r in found} == {i: i for i in range(80)}


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d", 0), (None, "a b c d", 0), (3, "a b c d", 0)], SCHEMA)
    assert sorted(map(tuple, shingle_links(docs).collect()), key=str) == [(3, 1, 3), (None, 1, None), (None, 1, None)]
    assert shingle_links(docs.limit(0)).count() == 0


def test_chains_take_few_rounds(spark, monkeypatch):
    written, stage = [], components.stage
    monkeypatch.setattr(components, "stage", lambda df, label: written.append(label) or stage(df, label))
    found = components.connected_components(spark.range(1000).selectExpr("id a", "id + 1 b")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(1001), 0)
    assert len(written) <= 18
