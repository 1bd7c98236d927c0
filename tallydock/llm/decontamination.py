"""Benchmark decontamination using spaced seeds.

A spaced seed hashes only the tokens that a mask selects, so a substitution elsewhere doesn't change
it. A family of masks is lossless if, wherever the substitutions fall in a window, at least one mask
avoids them all. See Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005).

Only built-in Spark functions are used. Documents are hashed map-side, and only the few tokens
around each seed match are shuffled.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.corpus import ROW_KEY, text_key, text_or_empty, join_results
from tallydock.operators.joins import lookup_join
from tallydock.session import scratch_table

# Tokens are runs of letters and digits in lowercased text, so matching ignores case, punctuation and layout.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_to_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks that detect any ``window`` of aligned tokens with at most ``substitutions`` mismatches.

    Shorter items with at least ``short_window`` tokens are detected with up to ``short_substitutions`` mismatches.
    Each ``1`` in a mask selects a token to hash. Raises ``ValueError`` if the masks could miss such a window or item.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    window: int = 13
    substitutions: int = 2
    short_window: int = 10
    short_substitutions: int = 1

    def __post_init__(self):
        self._require_lossless(self.window, self.substitutions)
        for length in range(self.short_window, self.window):
            self._require_lossless(length, self.short_substitutions)

    def _require_lossless(self, length: int, substitutions: int) -> None:
        placements = [
            {start + offset for offset in _mask_to_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for mismatch_positions in itertools.combinations(range(length), substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks miss a window of {length} tokens with substitutions at {mismatch_positions}."
                )

    @property
    def lead(self) -> int:
        """Maximum number of tokens between the start of a window and a seed it contains."""
        return self.window - min(map(len, self.masks))


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    broadcast_seeds: int = 2_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag and the sorted ``item_ids`` of the benchmark items that each text overlaps.

    A text overlaps an item if ``family.window`` consecutive tokens of each differ in at most
    ``family.substitutions`` positions; positions past the end of the text count as mismatches. Shorter items
    must match in full: with at most ``family.short_substitutions`` mismatches if they have at least
    ``family.short_window`` tokens, and exactly otherwise. Items that have no text or are shorter than every mask
    never match. Items that share a passage are all listed. Items with a null id are matched but not listed.

    If the benchmark has at most ``broadcast_seeds`` seeds, they are broadcast as a prefilter. Otherwise
    all document seeds are shuffled, with the same result.

    Null and empty texts are never flagged. Each row is checked on its full text, even if its id is null or
    duplicated. Other columns pass through unless an output column has the same name.
    """
    # Verify each match once, however many items share its context, then look up their ids by the ``owners`` key.
    seed_index = scratch_table(
        _extract_seeds(benchmark, family, "item_id")
        .groupBy("seed", "context")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("owners", F.xxhash64("item_ids"))
    )
    item_seeds = seed_index.select(
        "seed", F.col("context").alias("item_context"), "owners"
    )
    doc_seeds = _extract_seeds(
        documents.select("doc_id", "text", text_key()), family, *ROW_KEY
    )
    if item_seeds.count() <= broadcast_seeds:
        doc_seeds = doc_seeds.join(
            F.broadcast(item_seeds.select("seed")), "seed", "left_semi"
        )

    matches = lookup_join(doc_seeds, item_seeds, ["seed"], "inner").filter(
        _is_overlap(F.col("context"), F.col("item_context"), family)
    )
    item_id_lookup = seed_index.select("owners", "item_ids").distinct()
    overlaps = (
        lookup_join(
            matches.select(*ROW_KEY, "owners").distinct(), item_id_lookup, ["owners"]
        )
        .select(*ROW_KEY, F.explode_outer("item_ids").alias("item_id"))
        .groupBy(*ROW_KEY)
        .agg(
            F.lit(True).alias("contaminated"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    defaults = {"contaminated": F.lit(False), "item_ids": F.array()}
    return join_results(documents, overlaps).withColumns(
        {name: F.coalesce(name, defaults[name]) for name in defaults}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contamination`, preserving the input columns."""
    packed = documents.select("doc_id", "text", F.struct("*").alias("whole_row"))
    return (
        flag_contamination(packed, benchmark, family)
        .filter("NOT contaminated")
        .select("whole_row.*")
    )


def _extract_seeds(texts: DataFrame, family: SeedFamily, *keys: str) -> DataFrame:
    """Return one row per token position and mask, with the ``seed`` hash and its ``context`` tokens.

    The context spans every window that contains the seed, and is null-padded beyond the ends of the text.
    """
    hashes = F.transform(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TOKEN_PATTERN), 0),
        lambda token: F.xxhash64(token),
    )
    left_pad, right_pad = (
        F.array_repeat(F.lit(None).cast("bigint"), count)
        for count in (family.lead, family.window)
    )
    # Exploding a one-element array keeps the optimizer from repeating tokenization for every reference.
    padded = texts.select(
        *keys, F.explode(F.array(F.concat(left_pad, hashes, right_pad))).alias("tokens")
    )

    tokens, position = F.col("tokens"), F.col("at")
    seeds = [
        F.when(
            F.get(tokens, position + len(mask) - 1).isNotNull(),
            F.xxhash64(
                F.lit(mask_index),
                *[
                    F.get(tokens, position + offset)
                    for offset in _mask_to_offsets(mask)
                ],
            ),
        )
        for mask_index, mask in enumerate(family.masks)
    ]
    return (
        padded.select("*", F.posexplode(tokens).alias("at", "token"))
        .filter("token IS NOT NULL")
        .select(*keys, tokens, position, F.explode(F.array(*seeds)).alias("seed"))
        .filter("seed IS NOT NULL")
        .select(
            *keys,
            "seed",
            F.slice(
                tokens, position - family.lead + 1, family.lead + family.window
            ).alias("context"),
        )
    )


def _is_overlap(
    doc_context: Column, item_context: Column, family: SeedFamily
) -> Column:
    """Check whether aligned contexts match within the substitution limit, over one window or an entire short item."""
    matches = F.zip_with(
        doc_context,
        item_context,
        lambda doc_token, item_token: F.when(doc_token == item_token, 1),
    )

    def is_matching_window(start: Column) -> Column:
        return (
            F.size(F.array_compact(F.slice(matches, start, family.window)))
            >= family.window - family.substitutions
        )

    n_item_tokens = F.size(F.array_compact(item_context))
    has_matching_window = F.exists(
        F.sequence(F.lit(1), F.lit(family.lead + 1)), is_matching_window
    )
    max_substitutions = F.when(
        n_item_tokens >= family.short_window, family.short_substitutions
    ).otherwise(0)
    matches_full_item = (
        F.size(F.array_compact(matches)) >= n_item_tokens - max_substitutions
    )
    return F.when(n_item_tokens < family.window, matches_full_item).otherwise(
        has_matching_window
    )
