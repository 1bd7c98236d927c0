"""Mix sources to target weights using a low-discrepancy schedule.

Each source is a stream of words, split into equal-sized blocks. Slot ``i`` of the schedule is assigned
to the source whose cumulative weight interval contains the ``i``-th van der Corput point. As a result,
every prefix of the schedule matches each source's share to within a few blocks.

Only built-in Spark functions are used, and planning works on document sizes rather than texts. No step
processes an entire source in a single task, and there is no limit on the number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.corpus import (
    ROW_KEY,
    get_shuffle_partitions,
    text_key,
    text_or_empty,
    split_words,
)
from tallydock.operators.joins import lookup_join
from tallydock.operators.running import add_preceding_aggregates
from tallydock.session import scratch_table

_DOCUMENT_KEY = (*ROW_KEY, "source")
_POINTS_PER_TASK_ROW = 4_096


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Documents are keyed by ``doc_id``, ``text_key`` and ``source``."""

    # One row per document, with its ``size`` in words.
    sizes: DataFrame
    # One row per source, with its ``source_size`` and its ``target`` in words.
    targets: DataFrame
    # Read order. Each row places ``n_words`` words of a document's copy for ``epoch``, starting at
    # ``first_word``, at ``block_offset`` in the block at ``position``. All indices are zero-based.
    schedule: DataFrame

    def per_document(self) -> DataFrame:
        """Return every document with its source's totals and its sampled word count (``taken``), including repeats.

        ``positions`` lists the schedule blocks that contain any of those words, in ascending order.
        """
        positions = F.sort_array(F.collect_set("position")).alias("positions")
        sampled_counts = self.schedule.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("n_words").alias("taken"), positions
        )
        with_targets = lookup_join(self.sizes, self.targets, ["source"])
        documents = lookup_join(with_targets, sampled_counts, _DOCUMENT_KEY).fillna(
            {"taken": 0}
        )
        return documents.withColumn("positions", F.coalesce("positions", F.array()))

    def apply(self, documents: DataFrame) -> DataFrame:
        """Repeat each document in the plan as many times as it is sampled, preserving the input columns.

        Texts are never truncated: the copy that crosses a source's target is included if at least
        half of it is sampled. Only the counts are applied; the read order is in ``schedule``.
        """
        # Using the same key type on both sides lets the join reuse the deduplication shuffle.
        join_key = (
            F.struct(*_DOCUMENT_KEY)
            .cast("struct<doc_id: bigint, text_key: bigint, source: string>")
            .alias("row")
        )
        copy_counts = self.schedule.groupBy(join_key, "size").agg(
            F.expr("int(round(sum(n_words) / size)) AS copies")
        )
        packed = documents.select(
            "doc_id", text_key(), "source", F.struct("*").alias("document")
        )
        sampled = (
            packed.select(join_key, "document")
            .dropDuplicates(["row"])
            .join(copy_counts, "row")
        )
        return sampled.select(F.inline(F.array_repeat("document", F.col("copies"))))


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Compute and materialize each document's ``size`` in words. No other planning step reads the texts.

    Null texts have size 0. Rows are deduplicated by id, text and source.
    """
    size = F.size(split_words(text_or_empty())).cast("bigint").alias("size")
    return scratch_table(
        documents.select("doc_id", text_key(), "source", size).distinct()
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    ranked = _add_prefix_sums(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2_048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``sizes``, the output of :func:`compute_document_sizes`.

    The budget is split across sources by their ``weight`` in ``weights``. Each source is capped at ``max_epochs``
    times its size; any excess is redistributed to the others by weight, up to their own caps.
    Each source contributes its target, rounded to the nearest word. It uses all its documents before repeating
    any, and at most one of its blocks has fewer than ``block_words`` words. The same ``seed`` gives the same mix.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Documents with no words are never sampled. Empty inputs give an empty mix.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The budget can't be negative, and epochs and blocks must be positive."
        )
    targets = _compute_source_targets(sizes, weights, budget, max_epochs)
    quotas = targets.withColumn("words", F.expr("bigint(round(target))"))
    quotas = quotas.withColumn(
        "blocks", F.expr(f"(words + {block_words - 1}) div {block_words}")
    )
    quotas = scratch_table(_add_prefix_sums(quotas, ["source"], first_point="blocks"))

    slots = _rank_schedule_slots(quotas)
    blocks = add_preceding_aggregates(
        _enumerate_blocks(quotas).select("source", "block"),
        ["source"],
        [F.xxhash64(F.lit(seed), "source", "block"), "block"],
        sums={"rank": F.lit(1)},
    )
    # Blocks are exploded from one row per source, so without the hint Spark would underestimate and broadcast them.
    block_positions = lookup_join(blocks, slots, ["source", "rank"], hint="merge").drop(
        "rank"
    )
    schedule = lookup_join(
        _slice_into_blocks(sizes, quotas, max_epochs, block_words, seed),
        block_positions,
        ["source", "block"],
        hint="merge",
    )
    return MixPlan(
        sizes, quotas.select("source", "source_size", "target"), schedule.drop("block")
    )


def _add_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **sums: Column | str
) -> DataFrame:
    """Add exclusive prefix sums over the entire DataFrame, ordered by ``order_by``."""
    return add_preceding_aggregates(
        df.withColumn("everything", F.lit(0)), ["everything"], order_by, sums
    ).drop("everything")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets its weight times a common level, up to its cap."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = lookup_join(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        positive_weights,
        ["source"],
    )
    sources = scratch_table(
        sources.withColumn("most", F.col("source_size") * max_epochs)
    )
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    # Compute a candidate level per source, assuming those that saturate earlier are capped and the others split
    # the remainder. No candidate exceeds the true level and one equals it, so take the maximum.
    saturation_order = [F.col("most") / F.col("weight"), "source"]
    candidates = _add_prefix_sums(
        sources.filter("weight > 0"),
        saturation_order,
        full_words="most",
        full_weight="weight",
    )
    level = (budget * total_words - F.col("full_words")) / F.greatest(
        total_weight - F.col("full_weight"), "weight"
    )
    allocation = F.coalesce(
        F.col("weight") * candidates.agg(F.max(level)).first()[0], F.lit(0.0)
    )
    return sources.select(
        "source",
        "source_size",
        F.least(allocation, F.col("most").cast("double")).alias("target"),
    )


def _enumerate_blocks(quotas: DataFrame) -> DataFrame:
    """Return one row per ``block`` of each source, repartitioning large sources across tasks before exploding them."""
    step = _POINTS_PER_TASK_ROW
    block_ranges = quotas.filter("blocks > 0").selectExpr(
        "*", f"explode(sequence(0L, blocks - 1, {step})) AS run"
    )
    block_ranges = block_ranges.repartition(
        get_shuffle_partitions(quotas), "source", "run"
    )
    return block_ranges.selectExpr(
        "*", f"explode(sequence(run, least(run + {step}, blocks) - 1)) AS block"
    )


def _rank_schedule_slots(quotas: DataFrame) -> DataFrame:
    """Return each slot's ``position`` in the schedule, its ``source``, and its ``rank`` within that source.

    The first ``2**bits`` van der Corput points, scaled by ``2**bits``, are a permutation of the integers
    below ``2**bits``: slot ``i`` maps to the bit reversal of ``i``. A source assigned ``n`` points therefore
    gets exactly ``n`` slots. Points beyond the last source are skipped.
    """
    n_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    first_point = F.col("first_point")
    point = first_point + F.col("block")

    def count_earlier_points(upper_bound: Column) -> Column:
        # Another point precedes this one if it has a 0 at their lowest differing bit. For each such
        # bit those points are evenly spaced, so they can be counted without a sort.
        def add_bit_contribution(acc: Column, bit: Column) -> Column:
            bit_value = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            n_points = F.call_function(
                "shiftright",
                upper_bound - point % bit_value + 2 * bit_value - 1,
                bit + 1,
            )
            return acc + F.when(point.bitwiseAND(bit_value) != 0, n_points).otherwise(0)

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(n_blocks.bit_length())),
            F.lit(0).cast("bigint"),
            add_bit_contribution,
        )

    return _enumerate_blocks(quotas).select(
        "source",
        (
            count_earlier_points(first_point + F.col("blocks"))
            - count_earlier_points(first_point)
        ).alias("rank"),
        count_earlier_points(F.lit(n_blocks)).alias("position"),
    )


def _slice_into_blocks(
    sizes: DataFrame, quotas: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them into blocks up to its target."""
    copies = sizes.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    shuffled_order = ["epoch", F.xxhash64(F.lit(seed), "epoch", *ROW_KEY), *ROW_KEY]
    with_offsets = add_preceding_aggregates(
        copies, ["source"], shuffled_order, sums={"start": "size"}
    )
    return (
        lookup_join(with_offsets, quotas.select("source", "words"), ["source"])
        .filter("start < coalesce(words, 0)")
        .selectExpr("*", "least(start + size, words) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS cut")
        .selectExpr(
            *_DOCUMENT_KEY,
            "size",
            "epoch",
            "block",
            f"cut % {block_words} AS block_offset",
            "cut - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - cut AS n_words",
        )
    )
