"""All stages of the corpus pipeline on a small table with odd rows and columns, and on an empty one."""

import os
import random

import corpus_pipeline


def test_all_stages(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    copied, passage = text(120), text(60)
    # Made-up documents: clean ones, copies, one shared passage, a repeated row, and rows without text or id.
    rows = [(i, text(80), "en", f"s{i % 3}", 0) for i in range(20)]
    rows += [(100 + i, copied, "en", "s0", 0) for i in range(5)] + [(200 + i, f"{text(40)} {passage} {text(40)}", "en", "s1", 0) for i in range(3)]
    rows += [rows[0], (300, None, None, None, None), (301, "", "en", "s1", 0), (None, text(70), "en", None, 0)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint, place int, places string")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "").checkpoint()
        assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert found.keys() == {*range(20), 100, 200, 201, 202, None} and kept.count() == len(found)
    assert passage in found[200] and passage not in found[201] and len(found[201].split()) == 80
    mixed = corpus_pipeline.source_mix(spark, kept, "").checkpoint()
    assert {r.doc_id for r in mixed.collect()} <= found.keys() and mixed.columns.count("place") == 1
    assert corpus_pipeline.packed_sequences(spark, mixed, "").where("start = 0").count() == mixed.count()


def test_an_empty_corpus(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    empty.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
