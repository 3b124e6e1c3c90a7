"""Source targets, language predictions and dialogues over whole tables, against plain recounts."""

import os
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from malthouse.llm import queries


def documents(spark, data_root, scale):
    return spark.read.parquet(os.path.join(data_root, scale, "documents.parquet")).collect()


def plain_targets(sizes, weights, share, most):
    """Each source's share by weight; what a full source cannot take is shared out again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        targets = {s: Fraction(most * sizes[s]) if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_source_reaches_its_target(spark, data_root, scale):
    docs = {r.doc_id: r for r in documents(spark, data_root, scale)}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    sizes, taken = Counter(), Counter()
    for i, r in docs.items():
        sizes[r.source] += size[i]
    targets = plain_targets(sizes, [5, 2, 1], Fraction(3, 2), 2)
    found = queries.source_mix(spark, os.path.join(data_root, scale)).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    for r in found:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source])
        assert r.target == pytest.approx(float(targets[source])) and r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())


def test_languages_of_documents_that_were_not_learned_from(spark, data_root):
    lang = {r.doc_id: r.lang for r in documents(spark, data_root, "sf0.01") if r.lang and re.search(r"[^\W\d_]", r.text or "")}
    found = queries.language_predictions(spark, os.path.join(data_root, "sf0.01")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    judged = [(r.lang_pred, lang[r.doc_id]) for r in found if r.held_out and r.doc_id in lang]
    right = sum(p == t for p, t in judged) / len(judged)
    assert len(judged) > 100 and right >= 0.97
    assert right > max(Counter(t for _, t in judged).values()) / len(judged)


def plain_perspectives(turns):
    """Every turn of a dialogue as each of its speakers would see it: (dialogue, perspective, turn, role, name, rendered, learned)."""
    dialogues = defaultdict(list)
    for t in turns:
        dialogues[t.conv_id].append(t)
    clean = lambda text: text.replace("<|", "< |").replace("|>", "| >")
    for conv, said in dialogues.items():
        for me in {t.role for t in said} - {None, "system"}:
            for t in said:
                role = "assistant" if t.role == me else "system" if t.role == "system" else "user"
                name = t.role if role == "user" else None
                head = role if name is None else f"{role} name={clean(re.sub('[\\r\\n]+', ' ', name))}"
                body = clean(t.text or "") + "<|end|>\n"
                yield conv, me, t.turn, role, name, f"<|{head}|>\n{body}", body if role == "assistant" else ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_speaker_sees_every_turn(spark, data_root, scale):
    turns = spark.read.parquet(os.path.join(data_root, scale, "conversations.parquet")).collect()
    found = queries.dialogue_perspectives(spark, os.path.join(data_root, scale)).collect()
    shown = [(*r[:6], r.rendered[r.mask_start : r.mask_start + r.mask_length]) for r in found]
    assert Counter(shown) == Counter(plain_perspectives(turns))
