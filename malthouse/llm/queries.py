"""The training-data operators applied to whole tables, with production settings.

Each function takes (spark, tables_dir) and returns the operator's full result,
reduced to ids, counts and digests where the operator itself returns texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.llm.bpe import decode_tokens, encode_texts
from malthouse.llm.collocations import mine_collocations
from malthouse.llm.dialogues import rotate_perspectives
from malthouse.llm.jaccard import shingle_components
from malthouse.llm.language import predict_languages, train_languages
from malthouse.llm.licenses import scan_licenses
from malthouse.llm.lines import line_verdicts
from malthouse.llm.mixing import mix_sources
from malthouse.llm.nearest import exact_top_k
from malthouse.llm.packing import pack_documents
from malthouse.llm.passages import remove_repeated_passages
from malthouse.llm.periods import collapse_runs
from malthouse.llm.text import SPACE
from malthouse.llm.warc import read_archives, write_archives
from malthouse.sources.tables import load_table


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeated passages, and a digest of the kept words."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of 3-word shingles and the smallest id that links of 90 % similarity lead to."""
    return shingle_components(load_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a packed document: where it stands, and a checksum of its token ids.

    `tokenizer_dir` (default: the environment variable TOKENIZER_DIR) holds word_bpe_49k.json.
    """
    pieces = pack_documents(load_table(spark, tables_dir, "documents"), tokenizer_json(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def tokenizer_json(tokenizer_dir: str | None = None) -> str:
    """The content of the packing tokenizer's file."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words a mix of 1.5 times the corpus takes, sources weighing 5, 2, 1 in turn."""
    return mix_sources(load_table(spark, tables_dir, "documents"), [5, 2, 1]).drop("places")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: what its record says after all pages went through web archives."""
    records = read_archives(write_archives(load_table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding: the ten others with the largest integer inner products."""
    component = lambda x: F.when(F.abs(x) < float("inf"), F.floor(F.lit(1024.0) * x.cast("double")))
    vectors = load_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", component).alias("vector")
    )
    found = exact_top_k(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language as predicted by classifiers that learned from four fifths of the documents."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_languages(docs.where(~held_out))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licences that it names or whose notices it carries."""
    return scan_licenses(load_table(spark, tables_dir, "documents"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every dialogue, rendered once for each speaker as the assistant."""
    return rotate_perspectives(load_table(spark, tables_dir, "conversations"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: text statistics, the words in lines that its host repeats, and whether to keep it."""
    return line_verdicts(load_table(spark, tables_dir, "documents")).drop("text_hash", "shared_lines")


def encoded_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of byte-level tokens, and digests of their ids and of what they decode to.

    `tokenizer_dir` (default: the environment variable TOKENIZER_DIR) holds byte_bpe_multi_50k.tiktoken.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        rank_file = f.read()
    encoded = encode_texts(load_table(spark, tables_dir, "documents"), rank_file)
    return decode_tokens(encoded, rank_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of periodic runs, the one with the most periods, and digests of
    all runs and of the text without their repetitions."""
    ratio = lambda r: r["length"] / r["period"]
    ranked = F.transform("runs", lambda r: F.struct((-ratio(r)).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return collapse_runs(docs).withColumn("best", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of up to five words that stick together most."""
    return mine_collocations(load_table(spark, tables_dir, "documents"))
