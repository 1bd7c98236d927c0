"""Find CSV record boundaries in parallel, even when quoted fields contain line breaks.

Spark's multiline reader assigns a whole file to one task, since a task that starts mid-file can't tell
whether it is inside quotes. However, the quote state at the *end* of each line can be computed for both
starting states. A first pass aggregates this into one row per block to find the blocks that start inside
quotes. Each task then merges its own lines into records. Only records that span blocks are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Matches any complete fields followed by an unclosed quoted field. A bare CR also terminates a field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\r]*+[,\r])*+"(?:[^"]++|"")*+\z'
)

_RECORD_COLUMNS = ["file_name", "is_header", "text"]


def merge_multiline_records(text_df: DataFrame) -> DataFrame:
    """Reassemble records that ``spark.read.text`` split at an LF inside a quoted field.

    Returns the merged ``text``, its ``file_name`` and ``is_header``, which marks each file's first record.
    """
    has_quotes = F.col("value").contains('"')
    lines_df = text_df.select(
        "value",
        "_metadata.*",
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        (has_quotes & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "from_outside"
        ),
        (
            ~has_quotes | F.concat(F.lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("from_inside"),
    )
    origin_by_block, file_paths = _find_continuation_blocks(lines_df)
    records_df = (
        _merge_lines_within_blocks(lines_df, origin_by_block)
        .filter("began_in IS NULL")
        .select(_RECORD_COLUMNS)
    )
    if not origin_by_block:
        return records_df

    has_cross_block_record = F.col("file_path").isin(file_paths) & F.col("block").isin(
        {*origin_by_block, *origin_by_block.values()}
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("file_block_start", "text"))
    )["text"]
    cross_block_df = (
        _merge_lines_within_blocks(
            lines_df.filter(has_cross_block_record), origin_by_block
        )
        .filter("began_in IS NOT NULL")
        .groupBy("began_in", "file_name")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_fragments, "\n").alias("text"),
        )
    )
    return records_df.union(cross_block_df.select(_RECORD_COLUMNS))


def _find_continuation_blocks(lines_df: DataFrame) -> tuple[dict[int, int], set[str]]:
    """Map each block that starts inside quotes to the block where that record began, and list their files.

    ``from_outside`` and ``from_inside`` indicate whether a line ends inside quotes when it starts outside
    or inside them. Each line therefore preserves the quote state, toggles it, or resets it to a fixed value.
    One row per block is collected to the driver, which is no larger than Spark's own list of input splits.
    """
    block_summaries_df = (
        lines_df.filter("file_block_length < file_size")
        .withColumn("line_no", F.monotonically_increasing_id())
        .groupBy("file_path", "file_block_start", "block")
        .agg(
            F.expr(
                "max(if(from_outside = from_inside, 2 * line_no + int(from_outside), NULL)) AS last_settling"
            ),
            F.expr(
                "collect_list(if(from_outside AND NOT from_inside, 2 * line_no, NULL)) AS flips"
            ),
            F.expr("any(NOT from_inside) AS closes"),
        )
        .withColumn(
            "flips",
            F.expr("size(filter(flips, flip -> flip > coalesce(last_settling, -1)))"),
        )
    )
    origin_by_block, file_paths = {}, set()
    for path, summaries in itertools.groupby(
        sorted(block_summaries_df.collect()), lambda row: row.file_path
    ):
        in_quotes, origin_block = False, None
        for summary in summaries:
            if in_quotes:
                origin_by_block[summary.block] = origin_block
                file_paths.add(path)
            if summary.closes or not in_quotes:
                origin_block = summary.block
            in_quotes = (
                (in_quotes if summary.last_settling is None else summary.last_settling)
                + summary.flips
            ) % 2 == 1
    return origin_by_block, file_paths


def _merge_lines_within_blocks(
    lines_df: DataFrame, origin_by_block: dict[int, int]
) -> DataFrame:
    """Merge each block's lines into records. Cross-block fragments carry their origin block in ``began_in``."""
    origin_blocks = set(origin_by_block.values())

    def compute_quote_states(
        chunk: pa.RecordBatch, starts_in_quotes: bool
    ) -> np.ndarray:
        from_outside, from_inside = (
            chunk[name].to_numpy(zero_copy_only=False)
            for name in ("from_outside", "from_inside")
        )
        toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(chunk)), -1)
        )
        return (
            np.where(
                last_reset >= 0, (from_outside ^ toggled)[last_reset], starts_in_quotes
            )
            ^ toggled
        )

    def merge_block(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch(
            texts: pa.Array, is_first: bool, origin_block: int | None
        ) -> pa.RecordBatch:
            metadata = {
                name: first_row[name] for name in ("file_name", "file_block_start")
            }
            metadata["is_header"] = is_first and first_row["file_block_start"] == 0
            metadata["began_in"] = pa.scalar(origin_block, pa.int64())
            metadata_columns = {
                name: pa.repeat(value, len(texts)) for name, value in metadata.items()
            }
            return pa.record_batch({"text": texts} | metadata_columns)

        first_chunk = next(chunks)
        [first_row] = first_chunk[:1].to_pylist()
        block = first_row["block"]
        buffer = []
        is_first_record = True
        in_quotes = block in origin_by_block
        for chunk in itertools.chain([first_chunk], chunks):
            quote_states = compute_quote_states(chunk, in_quotes)
            end_offsets = np.flatnonzero(~quote_states) + 1 + sum(map(len, buffer))
            buffer = [*buffer, chunk["value"]]
            in_quotes = quote_states[-1]
            if len(end_offsets):
                lines = pa.concat_arrays(buffer)
                texts = pc.binary_join(
                    pa.ListArray.from_arrays(np.append(0, end_offsets), lines), "\n"
                )
                yield build_batch(
                    texts[:1],
                    is_first_record,
                    origin_by_block.get(block) if is_first_record else None,
                )
                yield build_batch(texts[1:], False, None)
                buffer = [lines[end_offsets[-1] :]]
                is_first_record = False
        if in_quotes:
            origin_block = (
                origin_by_block.get(block, block) if is_first_record else block
            )
            text = pa.array(["\n".join(pa.concat_arrays(buffer).to_pylist())])
            yield build_batch(
                text,
                is_first_record,
                origin_block if origin_block in origin_blocks else None,
            )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:stop]
            for batch in batches
            for start, stop in itertools.pairwise(
                [0, *pc.run_end_encode(batch["block"]).run_ends.to_pylist()]
            )
        )
        for _, block_chunks in itertools.groupby(
            chunks, lambda chunk: chunk["block"][0]
        ):
            yield from merge_block(block_chunks)

    projected_df = lines_df.select(
        "file_name", "file_block_start", "block", "from_outside", "from_inside", "value"
    )
    schema = "text string, file_name string, file_block_start bigint, is_header boolean, began_in bigint"
    return projected_df.withColumn("value", F.make_valid_utf8("value")).mapInArrow(
        merge_partition, schema
    )
