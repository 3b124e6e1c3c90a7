"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from malthouse.llm.collocations import mine_collocations


def brute_collocations(rows, min_count, max_words, limit):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        scored = []
        for p, a in phrases.items():
            if inside[p] < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("min_count, max_words, limit", [(4, 5, 2000), (2, 3, 25)])
def test_collocations_match_plain_counts(spark, min_count, max_words, limit):
    # Made-up texts of few words, with copies, shared passages, long repeats and odd separators.
    rng = random.Random(min_count)
    words = ["The", "of", "new", "york", "ÉTÉ", "été", "x", "日本", "a\x1cb", *(f"w{i}" for i in range(40))]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(4)]

    def text():
        parts = rng.choices([*words, *words, "New York", ", ", ".", "\n", " \t ", "\r\n", "!?", rng.choice(passages)], k=rng.randrange(80))
        return " ".join(parts)

    rows = [(text(), rng.choice(["en", "de", None, "und"])) for _ in range(200)]
    rows += [rows[0]] * 5 + [(None, "en"), ("", "fr"), (" . , ", "fr"), ("the " * 20_000, "en"), ("lone", "es")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, a int, phrase string").repartition(3)
    found = [tuple(r) for r in mine_collocations(docs, min_count, max_words, limit).collect()]
    assert sorted(found) == brute_collocations(rows, min_count, max_words, limit)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
