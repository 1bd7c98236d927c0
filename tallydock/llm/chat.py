"""Prefix deduplication and template formatting for chat logs.

A chat service logs the whole history with every request, so one dialogue of n exchanges appears as n
conversations, each a prefix of the next. Training on all of them would count the first exchange n
times. Rolling hashes over the turns detect these prefixes without pairwise comparisons.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.corpus import text_or_empty
from tallydock.operators.joins import semi_join, lookup_join, anti_join
from tallydock.operators.running import add_preceding_aggregates
from tallydock.session import scratch_table

# Maps role aliases found in chat logs to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}
UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 256

_TURN_COLUMNS = ("conv_id", "turn", "role", "digest")
_PART_KEY = ("conv_id", "part")
_PREFIX_FIELDS = ("n_turns", "hash_a", "hash_b")
_PREFIX_TYPE = "struct<n_turns: bigint, hash_a: decimal(38), hash_b: decimal(38)>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``separator``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape template markers by inserting a space, so that content can't inject a fake turn."""
        for marker in (self.before_role, self.after_role, self.end_of_turn):
            if len(marker := marker.strip()) > 1:
                content = F.regexp_replace(
                    content, f"{re.escape(marker[0])}(?={re.escape(marker[1:])})", "$0 "
                )
        return content


def get_deduplicated_turns(
    conversations: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the turns of each conversation that is not a prefix of a longer one.

    The output has ``conv_id``, zero-based ``position``, ``role``, ``text`` and ``n_copies``. Identical
    conversations are deduplicated to the smallest id, and ``n_copies`` records how many there were.

    Turns are ordered by ``turn``, nulls last, then by role and a hash of the text. Only that order
    matters, not the turn numbers. Roles are trimmed, lowercased and mapped through ``ROLE_ALIASES``; null
    or blank roles become ``unknown``. Null text is treated as empty. Duplicate rows count once, rows with
    a null ``conv_id`` are dropped, and other columns are ignored. A conversation may be too large for one
    task, so turns are collected in parts of at most ``turns_per_part``, which doesn't affect the result.
    """
    turns = _get_deduplicated_parts(conversations, turns_per_part).selectExpr(
        "*", "posexplode(turns) AS (place, turn)"
    )
    position_expr = f"part * {turns_per_part} + place AS position"
    return turns.selectExpr(
        "conv_id", position_expr, "turn.role", "turn.text", "n_copies"
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render conversations. See :func:`get_deduplicated_turns` for null and duplicate handling.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, the rendered ``text``, and its
    ``trained_spans``: the ``start`` and exclusive ``stop``, as zero-based code point offsets, of each
    message from the trained role, including the end marker. A conversation with more than ``turns_per_part``
    turns is split across several rows, whose texts concatenate in ``part`` order.
    """

    def format_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role),
            template.defused(turn["role"]),
            F.lit(template.after_role),
        )
        body = F.concat(template.defused(turn["text"]), F.lit(template.end_of_turn))
        is_trained = turn["role"] == template.trained_role
        return F.struct(
            header.alias("header"), body.alias("body"), is_trained.alias("is_trained")
        )

    parts = _get_deduplicated_parts(conversations, turns_per_part).withColumn(
        "turns", F.transform("turns", format_turn)
    )
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(turn["header"], turn["body"], F.lit(template.separator)),
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.concat_ws("", rendered).alias("text"),
        _compute_loss_spans(F.col("turns"), len(template.separator)).alias(
            "trained_spans"
        ),
    )


def _get_deduplicated_parts(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each ``part`` of the deduplicated conversations, with its sorted ``turns`` and the conversation's ``n_copies``.

    Deduplication uses only digests. The texts are shuffled once, for both the aggregation and the final join.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn.")
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", _normalize_role(), text_or_empty().alias("text")
    )
    turns = turns.withColumn("digest", _md5_digest(F.col("text")))
    long_conv_ids = scratch_table(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    turns = _assign_parts(turns, long_conv_ids, turns_per_part)

    prefix_hashes = _compute_prefix_hashes(turns, long_conv_ids, turns_per_part)
    conv_hashes = (
        prefix_hashes.groupBy("conv_id")
        .agg(F.expr("max(element_at(prefixes, -1)) AS last"))
        .select("conv_id", "last.*")
    )
    distinct_convs = conv_hashes.groupBy(*_PREFIX_FIELDS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefix_hashes.selectExpr(
        "inline(slice(prefixes, 1, size(prefixes) - 1))"
    ).distinct()
    deduplicated_convs = anti_join(distinct_convs, proper_prefixes).select(
        "conv_id", "n_copies"
    )
    retained_keys = lookup_join(
        prefix_hashes.select(*_PART_KEY), deduplicated_convs, ["conv_id"], "inner"
    )

    def add_sort_key(turn: Column) -> Column:
        return _turn_sort_key(
            turn["turn"], turn["role"], _md5_digest(turn["text"])
        ).withField("text", turn["text"])

    parts = turns.groupBy(*_PART_KEY).agg(
        F.collect_set(F.struct("turn", "role", "text")).alias("turns")
    )
    return parts.join(retained_keys.hint("merge"), [*_PART_KEY]).withColumn(
        "turns", F.sort_array(F.transform("turns", add_sort_key))
    )


def _normalize_role() -> Column:
    role = F.nullif(F.lower(F.trim("role")), F.lit(""))
    aliases = F.create_map(
        *[F.lit(name) for pair in ROLE_ALIASES.items() for name in pair]
    )
    return F.coalesce(F.try_element_at(aliases, role), role, F.lit(UNKNOWN_ROLE)).alias(
        "role"
    )


def _md5_digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _turn_sort_key(turn: Column, role: Column, digest: Column) -> Column:
    """Build the sort key for turns within a conversation."""
    return F.struct(
        turn.isNull().alias("is_late"),
        turn.alias("turn"),
        role.alias("role"),
        digest.alias("digest"),
    )


def _assign_parts(
    turns: DataFrame, long_conv_ids: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add each turn's ``part``. Only conversations in ``long_conv_ids`` can span parts, so only they are sorted."""
    keys = semi_join(turns.select(*_TURN_COLUMNS), long_conv_ids).distinct()
    keys = add_preceding_aggregates(
        keys,
        ["conv_id"],
        [_turn_sort_key(*map(F.col, _TURN_COLUMNS[1:]))],
        sums={"position": F.lit(1)},
    )
    part_lookup = scratch_table(
        keys.selectExpr(
            *_TURN_COLUMNS, f"position div {turns_per_part} AS part"
        ).filter("part > 0")
    )
    return lookup_join(turns, part_lookup, _TURN_COLUMNS).fillna({"part": 0})


def _compute_prefix_hashes(
    turns: DataFrame, long_conv_ids: DataFrame, turns_per_part: int
) -> DataFrame:
    """Compute each part's ``prefixes``: the cumulative turn count and 128-bit hash at its start and after each turn.

    The rolling hash is a running sum of the hashes of each turn and its position. Unlike a chained
    hash, a sum can be computed independently for each part.
    """

    def hash_turn(turn: Column, index: Column) -> Column:
        position = F.col("part") * turns_per_part + index
        hashes = [
            F.xxhash64(F.lit(name), position, turn["role"], turn["digest"]).alias(name)
            for name in _PREFIX_FIELDS[1:]
        ]
        return F.struct(F.lit(1).alias("n_turns"), *hashes)

    parts = turns.groupBy(*_PART_KEY).agg(
        F.sort_array(
            F.collect_set(_turn_sort_key(*map(F.col, _TURN_COLUMNS[1:])))
        ).alias("turns")
    )
    parts = scratch_table(
        parts.select(*_PART_KEY, F.transform("turns", hash_turn).alias("steps"))
    )

    total = F.element_at(
        _accumulate_prefixes([F.lit(0)] * len(_PREFIX_FIELDS)), -1
    ).alias("total")
    sums = {name: f"total.{name}" for name in _PREFIX_FIELDS}
    initial_prefixes = add_preceding_aggregates(
        semi_join(parts, long_conv_ids).select(*_PART_KEY, total),
        ["conv_id"],
        ["part"],
        sums,
    )
    joined = lookup_join(
        parts, scratch_table(initial_prefixes.drop("total")), _PART_KEY
    )
    return joined.select(
        *_PART_KEY,
        _accumulate_prefixes(
            [F.coalesce(name, F.lit(0)) for name in _PREFIX_FIELDS]
        ).alias("prefixes"),
    )


def _accumulate_prefixes(initial_prefix: list[Column]) -> Column:
    """Return the running sums of ``steps``, with ``initial_prefix`` as the starting value and first element."""

    def append_prefix(prefixes: Column, step: Column) -> Column:
        last = F.element_at(prefixes, -1)
        return F.array_append(
            prefixes,
            F.struct(*[last[name] + step[name] for name in _PREFIX_FIELDS]).cast(
                _PREFIX_TYPE
            ),
        )

    return F.aggregate(
        "steps", F.array(F.struct(*initial_prefix).cast(_PREFIX_TYPE)), append_prefix
    )


def _compute_loss_spans(turns: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        stop = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        spans = F.when(
            turn["is_trained"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct((stop + separator_length).alias("length"), spans.alias("spans"))

    initial_value = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
