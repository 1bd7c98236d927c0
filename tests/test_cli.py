"""End-to-end CLI tests, from loading CSV files to querying the marts with SQL."""

import pytest

from tallydock.cli import main
from tallydock.feeds import FULFILLMENT, ORDERS
from tallydock.jobs import discover_jobs
from tests.support import assert_rows, order, shipment, write_csv


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tallydock.cli.build_session", lambda: spark)
    return lambda *args: main([*args, "--warehouse", warehouse.location])


@pytest.fixture
def exports(tmp_path):
    def write_exports(*orders):
        order_file = write_csv(tmp_path / "in/orders/a.csv", ORDERS, orders)
        shipment_file = write_csv(
            tmp_path / "in/fulfillment/a.csv",
            FULFILLMENT,
            [shipment(1, 1, shipped_qty=7)],
        )
        return "--orders", order_file, "--fulfillment", shipment_file

    return write_exports


def test_refresh_publishes_queryable_marts(run, exports, capsys):
    assert run("refresh", "--date", "2026-01-05", *exports(order(1))) == 0
    assert run("refresh", "--date", "2026-01-06", *exports(order("x"))) == 1
    assert (
        "2026-01-06: orders_rejected; readers see 2026-01-05" in capsys.readouterr().out
    )
    assert run("sql", "SELECT fill_rate_pct FROM marts.mart_fill_rate") == 0
    assert "0.7" in capsys.readouterr().out
    assert run("status") == 0
    assert capsys.readouterr().out.count("2026-01-05") == 3


def test_report_runs_on_loaded_tables_with_job_options(run, exports, warehouse, capsys):
    assert (
        run(
            "load",
            "--date",
            "2026-01-05",
            *exports(order(1, requested_ship_date="2025-01-01"))
        )
        == 0
    )
    assert run("run", "backlog_aging", "--report-date", "2025-01-09") == 0
    assert_rows(warehouse.read("results.backlog_aging"), [("WEST", "8-30", 1, 0, 3, 3)])
    assert run("status") == 0
    assert "raw.orders holds the export of 2026-01-05" in capsys.readouterr().out


def test_job_persists_its_tables_to_warehouse(run, warehouse, awkward, awkward_dir):
    assert run("run", "stg_orders", "--data", awkward_dir, "--rows", "0") == 0
    assert warehouse.read("staging.stg_orders").count() == len(awkward["raw_orders"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    tokens = set(capsys.readouterr().out.split())
    assert {
        "mart_fill_rate",
        "stream_fill_rate",
    } <= discover_jobs().keys() <= tokens and "read_orders" not in tokens


def test_duplicate_order_loads_but_fails_checks(run, exports, capsys):
    assert run("load", *exports(order(1), order(1))) == 0
    assert run("check") == 1
    assert capsys.readouterr().out.count("|fail ") == 2


def test_build_publishes_tables_only_when_checks_pass(run, exports, spark):
    assert run("load", *exports(order(1))) == 0 and run("build") == 0
    assert run("load", *exports(order(2), order(2))) == 0 and run("build") == 1
    assert_rows(spark.sql("SELECT order_id FROM staging.stg_orders"), [(1,)])


def test_salvage_drops_invalid_records_and_inbox_rejects_whole_files(
    run, exports, warehouse, tmp_path
):
    assert run("salvage", *exports(order(1), order("x"))) == 0
    assert warehouse.read("raw.orders").count() == 1
    assert run("inbox", str(tmp_path / "in")) == 0
    assert warehouse.read("raw.orders").count() == 0


def test_undated_load_clears_previous_export_date(run, exports, capsys):
    assert run("load", "--date", "2026-01-05", *exports(order(1))) == 0
    assert run("salvage", *exports(order(2))) == 0
    assert run("status") == 0
    assert "2026-01-05" not in capsys.readouterr().out


def test_load_requires_an_export(run):
    with pytest.raises(SystemExit):
        run("load")
