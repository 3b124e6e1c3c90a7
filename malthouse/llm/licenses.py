"""Licence scan with a positional index of rare words, in DataFrame functions only.

Notices are indexed by their rarest words, as the scanned texts themselves show
them, and by the words' positions. Where enough of a notice's rare words stand in a
text at the same distances, it is a candidate; the notice's key phrase, which must
be there word for word, confirms it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from malthouse.workspace import checkpoint_root

#: Names of licences that count wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, wording and key phrase of licence notices.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu general public license", "under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mit-release", "released under the mit license", "under the mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
]

_COMMON = {"a", "and", "any", "are", "for", "in", "is", "it", "of", "or", "the", "this", "to", "use", "with", "without", "you", "can", "0", "2", "3", "4", "v"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, notices: Sequence[tuple[str, str, str]] = TEMPLATES, rare_words: int = 16, min_share: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Find licence names and notices in whole texts.

    `notices` (label, wording, key phrase) may be of any length. A text carries one if
    it has the key phrase, and its words hold, at the right distances, `min_share` of the
    rarity of the notice's `rare_words` rarest words, and as much of those outside the key phrase.

    Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII
    characters. Returns one row per input row: the id, n_words, n_base (places
    of the names in PHRASES), first_word and last_word (the first and last place's
    start, counted in words from 0, null without one), base_labels, labels (the
    notices' too; both distinct, sorted and comma-joined) and score: the share of
    the rarity of a notice's words that the best match has, 0.5 for a name alone, else 0.

    Null and empty texts have no words and no labels. Repeated rows and rows without an id each get a row.
    """
    checkpoint_root(docs.sparkSession)
    lowered = F.translate(F.coalesce(text_col, F.lit("")), _UPPER, _LOWER)
    # Every word stands between spaces of its own: ' mit  license '.
    words = F.trim(F.regexp_replace(lowered, _BETWEEN_WORDS, "  "))
    spaced = docs.select(F.col(id_col).alias("id"), words.alias("words"))
    spaced = spaced.select("id", F.when(F.col("words") != "", F.concat(F.lit(" "), "words", F.lit(" "))).otherwise("").alias("words"))
    notices = [(label, _words(wording), " ".join(_words(key))) for label, wording, key in notices]
    vocabulary = sorted({w for _, wording, _ in notices for w in wording} - _COMMON)
    places = F.filter(
        F.transform(F.split(F.trim("words"), "  "), lambda w, i: F.struct(w.alias("word"), i.alias("place"))),
        lambda x: x["word"].isin(vocabulary),
    )
    likely = F.exists(F.array(*[F.lit(_spaced(w)) for w in vocabulary]), lambda w: F.contains(F.col("words"), w))
    found = spaced.select(
        "id", _count("words").alias("n_words"), *_names(F.col("words")),
        F.when(likely, places).alias("places"),
        F.when(likely, F.array_compact(F.array(*[F.when(F.contains("words", F.lit(_spaced(key))), F.lit(label)) for label, _, key in notices]))).alias("keys"),
    ).checkpoint().withColumn("row", F.monotonically_increasing_id())
    matches = _matches(found, notices, rare_words, min_share)
    labels = F.array_sort(F.array_distinct(F.concat("base", F.coalesce("templates", F.array().cast("array<string>")))))
    score = F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0))
    return found.join(matches, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score"),
    )


def _words(text: str) -> list[str]:
    return re.sub(_BETWEEN_WORDS, " ", text.translate(str.maketrans(_UPPER, _LOWER))).split()


def _spaced(phrase: str) -> str:
    return "".join(f" {w} " for w in phrase.split())


def _count(words: Column | str) -> Column:
    """The number of words in a run of spaced words."""
    words = F.col(words) if isinstance(words, str) else words
    gaps = (F.octet_length(words) - F.octet_length(F.replace(words, F.lit("  "), F.lit("")))) / 2
    return F.when(words == "", 0).otherwise(gaps + 1).cast("bigint")


def _names(words: Column) -> list[Column]:
    """n_base, first_word, last_word and base (labels) of the names in PHRASES."""
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        spaced = _spaced(phrase)
        held = F.contains(words, F.lit(spaced))
        counts.append(F.when(held, (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(spaced), F.lit("")))) / len(spaced)).otherwise(0))
        firsts.append(F.when(held, _count(F.substring_index(words, spaced, 1))))
        lasts.append(F.when(held, _count(words) - _count(F.substring_index(words, spaced, -1)) - len(phrase.split())))
        labels.append(F.when(held, F.lit(label)))
    return [
        reduce(Column.__add__, counts).cast("bigint").alias("n_base"), F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base"),
    ]


def _matches(found: DataFrame, notices: list[tuple[str, list[str], str]], rare_words: int, min_share: float) -> DataFrame:
    """Verified notices per row: (row, templates, share)."""
    spark = found.sparkSession
    postings = spark.createDataFrame(
        [
            (w, label, i, not key_at <= i < key_at + len(key.split()))
            for label, wording, key in notices for key_at in [_place(wording, key.split())]
            for i, w in enumerate(wording) if w not in _COMMON
        ],
        "word string, template string, at int, outside boolean",
    )
    hits = found.where(F.size("places") > 0).select("row", "keys", F.explode("places").alias("hit")).select("row", "keys", "hit.*")
    total = found.count()
    rarity = hits.groupBy("word").agg(F.count_distinct("row").alias("texts")).select(
        "word", F.log1p(F.lit(float(total)) / F.col("texts")).alias("idf")
    )
    weighed = postings.join(rarity, "word", "left").withColumn("idf", F.coalesce("idf", F.log1p(F.lit(float(total)))))
    # Rarest first, those inside and outside the key phrase apart, so both are always looked up.
    rarest = Window.partitionBy("template", "outside").orderBy(F.desc("idf"), "at")
    index = weighed.withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= rare_words).drop("rank")
    weight = [F.sum("idf").alias("all"), F.sum(F.when(F.col("outside"), F.col("idf")).otherwise(0.0)).alias("beyond")]
    full = index.groupBy("template").agg(*weight).select("template", F.col("all").alias("full"), F.col("beyond").alias("full_beyond"))
    # The notices' words are few, so every task gets them all and no common word fills one task.
    candidates = (
        hits.join(F.broadcast(index), "word").groupBy("row", "keys", "template", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.count(F.lit(1)).alias("n"), *weight).where("n >= 2").join(F.broadcast(full), "template")
        .where((F.col("all") >= min_share * F.col("full")) & (F.col("beyond") >= min_share * F.col("full_beyond")))
    )
    verified = candidates.where(F.array_contains("keys", F.col("template")))
    return verified.groupBy("row").agg(
        F.collect_set("template").alias("templates"), F.max(F.least(F.lit(1.0), F.col("all") / F.col("full"))).alias("share")
    )


def _place(wording: list[str], key: list[str]) -> int:
    """Where the key phrase stands in the wording."""
    for i in range(len(wording) - len(key) + 1):
        if wording[i : i + len(key)] == key:
            return i
    raise ValueError(f"the key phrase {' '.join(key)!r} is not part of its notice")
