"""Periodic runs against a search of all periods. All texts are made up for the test."""

import random
from hashlib import sha256

import numpy as np

from rosterkit.llm.periodic_runs import find_periodic_runs, find_runs, run_summary


def all_runs(words):
    """(start, length, period) of every run, by trying every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start or i + q < len(words)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, n):
    unit = [rng.randrange(3) for _ in range(rng.randrange(1, 12))]
    words = []
    while len(words) < n:
        words += unit if rng.random() < 0.8 else [rng.randrange(2)]
    return words[:n]


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(1000):
        words = repetitive(rng, rng.randrange(90))
        found = find_runs(np.array(words, np.uint64), len(words))
        assert list(zip(*(f.tolist() for f in found))) == all_runs(words)


def test_the_same_word_over_and_over_is_one_run():
    assert [f.tolist() for f in find_runs(np.zeros(50_000, np.uint64), 50_000)] == [[0], [50_000], [1]]


def test_documents_are_searched_apart(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "same " * 30, "same " * 30, " ".join(["a"] * 11), "\ta b\n" * 7 + "a c é"]
    texts += [" ".join(f"w{w}" for w in repetitive(rng, 60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = find_periodic_runs(docs)
    figures = {r.id: r for r in run_summary(found).collect()}
    for row in found.collect():
        words = (texts[row.id] or "").split()
        runs = all_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), runs, kept)
        summary, longest = figures[row.id], min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (summary.n_runs, summary.start, summary.length, summary.period) == (len(runs), *longest)
        assert summary.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert summary.runs_sha256 == sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert summary.collapsed_sha256 == sha256(kept.encode()).hexdigest()
    assert find_periodic_runs(docs.limit(0)).count() == 0
