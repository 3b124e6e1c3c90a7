"""Language identification with error-correcting output codes.

Every language has a codeword, and a binary n-gram classifier predicts each of
its bits. Codewords differ in at least half of their bits, so some wrong bits do
not change the answer. Decoding picks the codeword with the smallest loss,
where classifiers that separate their two sides better weigh more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from malthouse.llm.text import texts_of
from malthouse.shipping import ship_by_value

ship_by_value(__name__)

_FEATURES = 1 << 13  # hashed byte trigrams
_GROUPS = 64  # partial sums per language before the last one
UNKNOWN = "und"
# ASCII letters lower-cased, other ASCII characters as spaces, all other bytes unchanged.
_LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


@dataclass
class LanguageModel:
    """Languages, their codewords (+1 / -1 per bit), and the classifiers' weights and reliabilities."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(n: int) -> np.ndarray:
    """n rows of a Walsh code without its constant column: any two differ in half of a power of two bits."""
    size = 1 << n.bit_length()
    rows = [[1 - 2 * ((i & b).bit_count() & 1) for b in range(1, size)] for i in range(1, n + 1)]
    codes = np.array(rows, np.float64).reshape(n, size - 1)
    return codes[:, np.abs(codes.sum(0)) < n]  # a bit that is equal for all languages tells nothing


def trigrams(text: bytes) -> np.ndarray:
    """Hashed trigram counts of a text."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    hashed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
    return np.bincount(hashed, minlength=_FEATURES)


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on all rows with a text and a language.

    Only trigram counts per language leave the tasks, and they are summed in two
    steps, so their size does not grow with the number of rows. The driver gets
    one vector of 64 KB per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(texts_of(batch.column(0)), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + trigrams(text)
        part = TaskContext.get().partitionId() % _GROUPS
        yield from (_sums(lang, part, total) for lang, total in sums.items())

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.Table.from_batches([_sums(table["lang"][0].as_py(), 0, total)])

    schema = "lang string, part int, counts binary"
    rows = labelled.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    parts = rows.mapInArrow(count, schema).groupBy("lang", "part").applyInArrow(add, schema)
    found = sorted(parts.groupBy("lang").applyInArrow(add, schema).collect())
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in found], np.float64).reshape(len(found), _FEATURES)
    shares = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * _FEATURES)
    codes = codewords(len(found))
    ones, zeros = codes > 0, codes < 0
    positive = ones.T @ shares / np.maximum(ones.sum(0), 1)[:, None]
    negative = zeros.T @ shares / np.maximum(zeros.sum(0), 1)[:, None]
    weights = np.log(positive / negative).T
    reliability = ((positive - negative) * weights.T).sum(1)
    return LanguageModel([r.lang for r in found], codes, weights, reliability / max(reliability.sum(), 1e-12))


def _sums(lang: str, part: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({
        "lang": pa.array([lang], pa.string()), "part": pa.array([part], pa.int32()),
        "counts": pa.array([counts.astype(np.int64).tobytes()], pa.binary()),
    })


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every row's whole text: (id, lang_pred, score, ambiguous).

    score is the share of the best language after decoding, from 0 to 1.
    ambiguous marks texts whose second language comes close. Null texts and
    texts without a letter are 'und' with score 0, as is every text when no
    language was learned. One row per input row, repeated ones included.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decode(model, text) for text in texts_of(batch.column(1))]
            yield pa.record_batch({
                "id": batch.column(0),
                "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()),
                "ambiguous": pa.array([f[2] for f in found], pa.bool_()),
            })

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean"
    return source.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def decode(model: LanguageModel, text: bytes | None) -> tuple[str, float, bool]:
    """(language, score, ambiguous) of one text."""
    if not text or not model.languages or not any(map(str.isalpha, text.decode())):
        return UNKNOWN, 0.0, False
    if len(model.languages) == 1:
        return model.languages[0], 1.0, False
    counts = trigrams(text)
    used = np.flatnonzero(counts)
    margins = counts[used] @ model.weights[used] / np.sqrt(counts.sum())
    loss = np.logaddexp(0, -model.codes * margins) @ model.reliability
    share = np.exp(len(model.reliability) * (loss.min() - loss))
    share /= share.sum()
    second, best = np.sort(share)[-2:]
    return model.languages[int(loss.argmin())], float(best), bool(second > 0.5 * best)
