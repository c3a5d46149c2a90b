"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and cut into blocks of equal word count.
The schedule's slots are golden-ratio points: slot t falls at the fraction of
t * 0.618..., and the source in whose stretch of cumulative weights the point
lies takes the slot. Every stretch of the schedule thus holds the sources in
nearly their target shares. A source's slots take its blocks in turn, starting
over when all are taken, until its target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodgewatch.llm.common import row_key, spare_name, stored
from lodgewatch.operators.joins import hot_keys, salted_join

BLOCK_WORDS = 256
GOLDEN = 0.6180339887498949
# Slots each source gets beyond those it needs: how far the number of points in a
# stretch can be off its length.
SPARE_SLOTS = 8
# Cells of the unit interval that points and stretches are joined on.
CELLS = 4096
# Running sums are taken within this many ranges of a source's shuffled order.
RANGES_LOG2 = 10
_SLOT_RANGE = 1 << 16


def _running(df: DataFrame, group: str, part: Column, order: list, value: Column, out: str) -> DataFrame:
    """Sum of ``value`` over earlier rows of the group, by ``part`` (which follows
    the order), so that no task sorts more than one part of a group."""
    df = df.withColumn("_part", part).withColumn("_value", value)
    before = W.partitionBy(group).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "_part").agg(F.sum("_value").alias("_sum"))
        .select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    within = W.partitionBy(group, "_part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (
        df.withColumn(out, F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(offsets, [group, "_part"])
        .withColumn(out, F.col(out) + F.col("_before"))
        .drop("_part", "_value", "_before")
    )


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, max_epochs: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has source and size. Sources in code-point order, null last, take
    the weights in turn and share ``total_share`` times all words. No target is
    above ``max_epochs`` times its source; what is over goes to the others by
    weight. Columns: source_no, source, source_size, documents, weight, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("source_no", F.lit(len(weights))) + 1)
    full = F.col("source_size") * F.lit(float(max_epochs))
    # Sources fill up in the order of full / weight. One is full if its share of
    # what the ones before it leave is at least what it may take.
    by_ratio = W.orderBy(full / F.col("weight"), "source_no")
    so_far = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(1))
    left = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(so_far), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(W.currentRow, W.unboundedFollowing))
    is_full = full / F.col("weight") <= left / open_weight
    flagged = totals.withColumn("source_no", number).withColumn("weight", weight).withColumn("_full", is_full)
    rest = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("_full"), full)).over(everything), F.lit(0.0)
    )
    open_weights = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything)
    return flagged.withColumn(
        "target", F.when(F.col("_full"), full).otherwise(F.least(full, rest * F.col("weight") / open_weights))
    ).drop("_full")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix in order: slot, source_no, block and the words to take of it."""
    size, target = F.col("source_size"), F.floor("target").cast("long")
    plan = targets.filter((size > 0) & (target > 0)).select(
        "source_no",
        "source_size",
        target.alias("words"),
        F.ceil(size / block_words).cast("long").alias("blocks"),
    )
    needed = F.floor(F.col("words") / F.col("source_size")) * F.col("blocks") + F.ceil(
        F.col("words") % F.col("source_size") / block_words
    )
    plan = plan.withColumn("needed", needed + SPARE_SLOTS)
    all_slots = F.sum("needed").over(W.partitionBy(F.lit(1)))
    upto = F.sum("needed").over(W.orderBy("source_no"))
    plan = stored(
        plan.withColumn("low", (upto - F.col("needed")) / all_slots).withColumn("high", upto / all_slots), "mix-plan"
    )
    n_slots = plan.agg(F.sum("needed")).first()[0] or 0
    point = F.pmod(F.col("id") * GOLDEN, F.lit(1.0))
    points = plan.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.alias("point"), F.floor(point * CELLS).alias("cell")
    )
    last_cell = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    stretches = plan.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last_cell)))
    dealt = points.join(stretches, "cell").filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
    ranked = _running(dealt, "source_no", F.floor(F.col("slot") / _SLOT_RANGE), ["slot"], F.lit(1).cast("long"), "turn")
    block = F.col("turn") % F.col("blocks")
    taken_before = F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size") + block * block_words
    return ranked.select(
        "slot", "source_no", block.alias("block"), F.least(F.lit(block_words), F.col("words") - taken_before).alias("take")
    ).filter("take > 0")


def mix_sources(
    sizes: DataFrame, weights: list[float], total_share: float, max_epochs: float = 2.0, block_words: int = BLOCK_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The mix, and what it takes of each document.

    ``sizes`` has doc_id, source and size (words, 0 or more). The mix has a row
    per slot and document: slot, doc_id, from_word, to_word; in slot order it is
    the training stream. The second table has a row per row of ``sizes``:
    doc_id, size, source, source_size, target, taken. Documents without words
    are never taken. The shuffle is drawn from the ids, so reruns agree. Rows
    that repeat an id take part one by one. Empty tables give empty results.
    """
    targets = stored(source_targets(sizes, weights, total_share, max_epochs), "mix-targets")
    key = lambda c: F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), c))
    keyed_targets = targets.select(key(F.col("source")).alias("_source"), "source_no", "source_size", "target", "documents")
    numbered = salted_join(
        sizes.select("doc_id", "source", "size", key(F.col("source")).alias("_source")),
        keyed_targets.drop("documents"),
        ["_source"],
        hot=hot_keys(keyed_targets, ["_source"], "documents"),
    ).drop("_source")
    shuffled = numbered.withColumn("_at", F.xxhash64("doc_id", F.lit("mix")))
    placed = stored(
        _running(
            shuffled, "source_no", F.shiftright("_at", 64 - RANGES_LOG2), ["_at", "doc_id", "size"], F.col("size"), "start"
        ).drop("_at"),
        "mix-places",
    )
    end = F.col("start") + F.col("size")
    pieces = (
        placed.filter("size > 0")
        .select(
            "doc_id", "source_no", "start", end.alias("end"),
            F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"),
        )
    )
    first = F.col("block") * block_words
    mix = (
        schedule(targets, block_words)
        .join(pieces, ["source_no", "block"])
        .select(
            "slot", "doc_id", "source_no", "start",
            (F.greatest("start", first) - F.col("start")).alias("from_word"),
            (F.least("end", first + F.col("take")) - F.col("start")).alias("to_word"),
        )
        .filter("to_word > from_word")
    )
    taken = mix.groupBy("source_no", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    per_document = placed.join(
        taken.withColumn("_words", F.lit(True)), (placed.source_no == taken.source_no) & (placed.start == taken.start) & (placed["size"] > 0), "left"
    ).select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return mix.select("slot", "doc_id", "from_word", "to_word"), per_document


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of each document; null texts have none."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), words.cast("long").alias("size"))


def mix_documents(docs: DataFrame, weights: list[float], total_share: float, max_epochs: float = 2.0) -> DataFrame:
    """``docs`` as often as the mix takes them, to the nearest whole document.

    Documents of which it takes less than half, and those without words, go. Rows that
    repeat an id, or have none, are mixed one by one; rows that also have the same text
    and source share evenly what the mix takes of them.
    """
    key, copies, copy = (spare_name(docs, name) for name in ("_row_key", "_copies", "_copy"))
    row = row_key(F.xxhash64(F.coalesce("text", F.lit(""))), F.col("doc_id"), F.col("source"))
    sizes = stored(word_counts(docs.select(row.alias("doc_id"), "source", "text")), "document-sizes")
    _, per_document = mix_sources(sizes, weights, total_share, max_epochs)
    taken = (
        per_document.filter("size > 0")
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.floor(F.sum("taken") / F.sum("size") + 0.5).cast("int").alias(copies))
        .filter(F.col(copies) > 0)
    )
    return (
        docs.withColumn(key, row)
        .join(taken, key)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
