"""Periodic runs against a search of every period at every place."""

import random

import numpy as np
import pytest

from malthouse.llm.periods import collapse_runs, find_runs


def brute_runs(words, min_words=24, min_repeats=3):
    runs = {}
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i - start + q >= max(min_words, min_repeats * q):
                    runs.setdefault((start, i - start + q), q)  # the smallest period comes first
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    """Made-up words in which stretches repeat, also inside each other."""
    words = [rng.choice("abc") for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 14))]
        words += part * rng.randrange(1, 12) + part[: rng.randrange(len(part))]
        if rng.random() < 0.3:
            words += words[-60:] * 3
    return words


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (5, 2), (1, 4)])
def test_runs_match_brute_force(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(400):
        words = periodic_words(rng)
        codes = np.unique(words, return_inverse=True)[1]
        assert find_runs(codes, min_words, min_repeats) == brute_runs(words, min_words, min_repeats)


def test_collapsed_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "a " * 24, "a " * 23, "x\n" * 50_000, "é ü " * 40, *(" ".join(periodic_words(rng)) for _ in range(40))]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(4, texts[4], 0, None), (None, "b " * 30, 1, None)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id bigint, text string, id int, runs string")).collect()
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = brute_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i, [tuple(r) for r in runs], " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found], key=repr) == sorted(want, key=repr)
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
