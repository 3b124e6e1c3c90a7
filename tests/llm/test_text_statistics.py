"""The per-document statistics of the quality rules against a plain recount, on texts made up for the test."""

import random
import re
from collections import Counter

from malthouse.llm.lines import line_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_equal_a_plain_recount(spark):
    rng = random.Random(11)
    pieces = ["a", "b", "cc", "größe", "日本語", "👍🏽", "#", "<b>", "$5", " ", " x", "A"]
    gaps = [" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\n\n"]
    texts = [None, "", " \n ", "same line\nsame line\n same line", "a b c d e " * 4, "x" * 5000]
    for n in (4, 9, 10, 11, 30, 80, 400):
        for kinds in (2, 5, len(pieces)):
            texts += ["".join(rng.choice(pieces[:kinds]) + rng.choice(gaps) for _ in range(n)) for _ in range(4)]
    texts.append(" ".join(f"w{rng.randrange(3000)}" for _ in range(20000)))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r.doc_id: tuple(r)[1:] for r in line_verdicts(docs).select("doc_id", *columns).collect()}
    assert found == {i: recount(t) for i, t in enumerate(texts)}
