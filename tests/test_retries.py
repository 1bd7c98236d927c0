"""Test that retrying tasks that fail after processing, as on executor loss, does not affect counts or tables."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from datetime import date

from pyspark import TaskContext

from tallydock.feeds import FULFILLMENT, ORDERS
from tallydock.plans.runs.daily import run_daily_loads, read_published_fill_rate
from tallydock.session import build_session
from tallydock.sources.warehouse import Warehouse
from tests.support import order, rows_of, shipment, make_export_df

RECORD_COUNT = 400


def run_with_dying_tasks(location: str) -> tuple:
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost the executor")

    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": f"{location}/catalog",
    }
    with build_session("local[4, 2]", conf) as spark:
        records = {
            ORDERS: [order(i) for i in range(RECORD_COUNT)],
            FULFILLMENT: [shipment(i, i, shipped_qty=7) for i in range(RECORD_COUNT)],
        }
        exports = {
            feed: make_export_df(spark, feed, rows).mapInArrow(
                fail_on_first_attempt, feed.text_schema
            )
            for feed, rows in records.items()
        }
        warehouse = Warehouse(spark, location)
        [run] = run_daily_loads(warehouse, {date(2026, 1, 1): exports})
        mart = rows_of(
            read_published_fill_rate(warehouse),
            "total_ordered_qty",
            "total_shipped_qty",
        )
        return (
            run.status,
            [load.record_count for load in run.loads],
            warehouse.read(FULFILLMENT.table).count(),
            mart,
        )


def test_daily_run_counts_and_stores_records_exactly_once(tmp_path):
    # Enabling task retries requires a separate Spark application.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        status, load_counts, stored_count, mart = pool.submit(
            run_with_dying_tasks, str(tmp_path)
        ).result()
    assert (status, load_counts, stored_count) == (
        "published",
        [RECORD_COUNT, RECORD_COUNT],
        RECORD_COUNT,
    )
    assert mart == {(10 * RECORD_COUNT, 7 * RECORD_COUNT): 1}
