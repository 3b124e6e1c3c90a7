"""From crawled documents to training sequences, one written table per stage.

Each stage takes (spark, docs, sf_dir): docs is what the stage before it kept,
sf_dir the folder of the input tables. All but the last stage return the columns of documents;
source_mix adds place, the order in which they are packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.llm.jaccard import shingle_components
from malthouse.llm.lines import drop_shared_lines, line_verdicts
from malthouse.llm.mixing import mix_sources
from malthouse.llm.packing import pack_documents
from malthouse.llm.passages import remove_repeated_passages
from malthouse.llm.queries import tokenizer_json
from malthouse.llm.text import without
from malthouse.sources.tables import load_table
from malthouse.workspace import new_workdir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats across documents, and documents that fail the rules."""
    return _counted(drop_shared_lines(docs, line_verdicts(docs)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (80 % of 5-word shingles).

    Rows that repeat an id are one document, of which any one row stays.
    """
    groups = shingle_components(docs, shingle_words=5, percent=80)
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    first = docs.join(later, "doc_id", "left_anti").select(*docs.columns)
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return first
    # Rows without an id are documents of their own.
    return first.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(first.where("doc_id IS NULL"))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that an earlier document has; texts left without a word go."""
    cut = remove_repeated_passages(docs, min_words=50).where("n_words > n_removed")
    return _counted(cut.select(*docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix does: its words taken over its words, rounded to whole documents.

    The documents come in the order of the mix, each repeat at a place of its own.
    Documents without an id are taken once, at places spread over the mix.
    A column that is already called place gives way to the new one.
    """
    docs = without(docs, ["place", "places", "mixed_id"])
    mixed = mix_sources(docs, [5, 2, 1]).where("size > 0 AND doc_id IS NOT NULL")
    times = F.round(F.sum("taken") / F.sum("size")).cast("int")
    places = F.slice(F.array_sort(F.flatten(F.collect_list("places"))), F.lit(1), times)
    placed = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(places.alias("places")).checkpoint()
    end = placed.agg(F.max(F.array_max("places"))).first()[0] or 0
    spread = F.array(F.pmod(F.xxhash64("text"), F.lit(end + 1)))
    joined = docs.join(placed, F.col("doc_id") == F.col("mixed_id"), "left")
    taken = joined.withColumn("place", F.explode(F.when(F.col("doc_id").isNull(), spread).otherwise(F.col("places"))))
    return taken.select(*docs.columns, "place").orderBy("place", "doc_id")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents in the order of the mix and cut them into sequences of 2,048 tokens."""
    return pack_documents(docs.orderBy("place", "doc_id"), tokenizer_json())  # files are not read in the order they were written


def _counted(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result under spark.checkpoint.dir."""
    docs = load_table(spark, sf_dir, "documents")
    folder = new_workdir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
