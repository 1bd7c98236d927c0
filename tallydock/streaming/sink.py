"""An exactly-once streaming sink for the warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallydock.session import scratch_scope
from tallydock.sources.filesystem import Folder
from tallydock.sources.warehouse import Draft, Warehouse


def apply_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and commits its writes.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    not applied twice. If the checkpoint is lost, the query fails rather than restarting batch IDs
    from 0. Streaming aggregations emit only updated rows. If ``every`` sets a trigger interval,
    such as ``"5 minutes"``, the query keeps running; otherwise it stops after processing all
    available data.
    """
    checkpoint = f"{warehouse.location}/streams/{job}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Folder(warehouse.spark, checkpoint).read_text("metadata")
        )["id"]
        committed_query_id, last_batch_id = warehouse.snapshot().marks.get(
            job, (query_id, -1)
        )
        if committed_query_id != query_id:
            raise RuntimeError(
                f"The tables of {job} come from another checkpoint than {checkpoint}; restore that one."
            )
        if batch_id <= last_batch_id:
            # This batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), warehouse.draft() as txn:
            process_batch(txn, batch_df)
            txn.mark(job, [query_id, batch_id])

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()
