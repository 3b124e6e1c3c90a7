"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are laid end to end in a shuffled order and cut into
blocks of equal size. A schedule of slots decides which source comes next: the
golden-ratio sequence runs through the cumulative target weights, so every
stretch of the schedule holds the sources in nearly their target proportions.
The n-th slot of a source takes its n-th block, starting again after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from malthouse.llm.text import WORD
from malthouse.workspace import checkpoint_root

_GOLDEN = 0.6180339887498949
_CHUNK = 1 << 16  # slots or documents ranked by one task


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Share `share` times all words among sources (source, source_size) by weight.

    Sources in code point order, null last, take the weights in turn. A target
    stops at `most` times the source's size and the excess is shared out again
    by weight. Adds weight and target; one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    # By size per weight, sources fill up in this order. What is left after the fuller
    # ones is shared by the rest; the first source whose part of it fits ends the filling.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    fits = F.col("level") * F.col("weight") <= most * F.col("source_size")
    leveled = weighed.withColumn("level", level).withColumn("final", F.max(F.when(fits, F.col("level"))).over(everything))
    full = most * F.col("source_size")
    return leveled.withColumn("target", F.least(F.coalesce(F.col("final") * F.col("weight"), full), full)).drop("level", "final")


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, block_words: int = 2048,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes from every document.

    Returns one row per input row: the id, size (words), source_size, target
    (the source's), taken (words, repeats counted; at most `most`, rounded up,
    times the size) and places: where in the mix the document begins each time it
    is taken, ascending, with `block_words` places to a slot of the schedule.
    A source's taken words equal its target, rounded down. Reruns agree.

    Null texts have no words, null sources form one source, and rows without
    an id are shuffled like others. Repeated rows are documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    source = F.col(source_col).cast("string")
    sized = docs.select(
        F.col(id_col).alias("id"), source.alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit("shuffle"), F.col(id_col)).alias("place"),
    ).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = targets.withColumn("source_key", _key()).drop("source").checkpoint()

    laid = _lay_out(sized.withColumn("source_key", _key()))
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    pieces = laid.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    slots = schedule(targets, block_words).groupBy("source_key", "block", "words").agg(F.collect_list("slot").alias("slots"))
    at = F.col("block") * block_words
    overlap = F.least(F.col("start") + F.col("size"), at + F.col("words")) - F.greatest("start", at)
    times = F.coalesce(F.array_size("slots"), F.lit(0))
    taken = F.sum(F.greatest(F.coalesce(overlap, F.lit(0)), F.lit(0)) * times).cast("bigint")
    begun = F.when((F.col("start") >= at) & (overlap > 0), F.transform("slots", lambda s: s * block_words + F.col("start") - at))
    places = F.array_sort(F.flatten(F.collect_list(begun)))
    counted = pieces.join(slots, ["source_key", "block"], "left").groupBy("source_key", "part", "turn", "id", "size").agg(
        taken.alias("taken"), places.alias("places")
    )
    return counted.join(targets, "source_key").select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "places")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The order in which the mix takes blocks: (slot, source_key, block, words).

    `targets` has source_key, source_size and target. words is the part of the
    block that is taken: less than the block only at a source's end and where its target is reached.
    """
    spark = targets.sparkSession
    wanted = F.floor("target").cast("bigint")
    blocks = F.ceil(F.col("source_size") / block_words)
    rounds = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    rest = F.when(F.col("source_size") > 0, wanted - rounds * F.col("source_size")).otherwise(0)
    running = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("target").over(Window.partitionBy())
    plan = (
        targets.withColumn("wanted", wanted).withColumn("blocks", blocks)
        .withColumn("slots", (rounds * blocks + F.ceil(rest / block_words)).cast("bigint"))
        .withColumn("high", F.sum("target").over(running) / whole)
        .withColumn("low", F.col("high") - F.col("target") / whole)
        .where("slots > 0").checkpoint()
    )
    total, sources = plan.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count(F.lit(1))).first()
    cells = max(64, sources)
    point = F.col("id") * _GOLDEN - F.floor(F.col("id") * _GOLDEN)
    points = spark.range(total).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * cells).alias("cell"))
    spans = plan.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    drawn = points.join(spans, "cell").where("point >= low AND point < high").select("slot", "source_key")
    # The n-th slot of a source: slots before its chunk, then its rank within the chunk.
    chunk = F.expr(f"slot div {_CHUNK}")
    drawn = drawn.withColumn("chunk", chunk)
    earlier = Window.partitionBy("source_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = drawn.groupBy("source_key", "chunk").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("source_key", "chunk").orderBy("slot"))
    ranked = drawn.join(counts, ["source_key", "chunk"]).withColumn("turn", F.col("before") + within - 1)
    # Rounding can leave a source a few slots short of its target; they follow at the end.
    reached = counts.groupBy("source_key").agg(F.sum("n").alias("drawn"))
    short = plan.join(reached, "source_key", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < slots")
    late = short.select("source_key", "drawn", F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("turn"))
    late = late.select((F.lit(total) + F.col("turn") - F.col("drawn")).alias("slot"), "source_key", "turn")
    turns = ranked.select("slot", "source_key", "turn").union(late).join(plan, "source_key").where("turn < slots")
    block = F.pmod("turn", "blocks").cast("bigint")
    before = F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size") + block * block_words
    words = F.least(F.lit(block_words), F.col("source_size") - block * block_words, F.col("wanted") - before)
    return turns.select("slot", "source_key", block.alias("block"), words.cast("bigint").alias("words"))


def _key() -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("s"), "source"), F.lit("none"))


def _lay_out(sized: DataFrame) -> DataFrame:
    """Add `start`, the words before a document in its source's shuffled order, and its (part, turn) there."""
    parts = max(1, sized.count() // _CHUNK)
    split = sized.withColumn("part", F.pmod("place", F.lit(parts)))
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = split.groupBy("source_key", "part").agg(F.sum("size").alias("words"))
    sums = sums.select("source_key", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_key", "part").orderBy("place", "id", "size")
    upto = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = split.withColumn("upto", upto).withColumn("turn", F.row_number().over(within))
    return placed.join(sums, ["source_key", "part"]).withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
