from datetime import date, datetime
from shutil import copy

import pytest

from starloom.cli import build_parser, main
from starloom.model import F_ORDER, ORDER_RECORDS
from starloom.operators.constraints import ConstraintError
from starloom.sources.records import ORDER_TABLES
from starloom.sources.sql import DISTINCT_RECORDS
from starloom.storage.store import TableStore
from starloom.warehouse.sql import INITIAL_LOAD_ORDERS
from tests.support import assert_matches_sql, query_rows


def run(command: str, **options):
    main([*command.split(), *(f"--{name}={value}" for name, value in options.items())])


def test_parser_converts_options_to_parameter_types():
    parse = build_parser().parse_args
    load_args = parse(
        "load --sources a --warehouse b --at 2025-01-01T02:00 --changed-only".split()
    )
    assert (load_args.at, load_args.changed_only, load_args.strict) == (
        datetime(2025, 1, 1, 2),
        True,
        False,
    )
    query_args = parse(
        "query watermark_advance --location a --run-dates 2024-01-01 2024-02-01".split()
    )
    assert query_args.run_dates == [date(2024, 1, 1), date(2024, 2, 1)]


def test_strict_build_fails_on_constraint_violation(spark, hostile, tmp_path):
    with pytest.raises(ConstraintError, match="report_period"):
        run("build-mart --strict", warehouse=hostile, marts=tmp_path / "marts")


def test_maintenance_commands_keep_mart_consistent(spark, small, tmp_path, capsys):
    store_paths = {"warehouse": tmp_path / "warehouse", "marts": tmp_path / "marts"}
    run("adopt", exported=small, warehouse=store_paths["warehouse"])
    run("refresh-mart", **store_paths)
    run("update-details", sources=small, marts=store_paths["marts"])
    run("repair", warehouse=store_paths["warehouse"])
    run("purge", warehouse=store_paths["warehouse"])
    run("compact", store=store_paths["marts"])
    run("rebuild-months", first="2022-01-01", last="2024-12-31", **store_paths)
    run("audit-mart", output=tmp_path / "drift", **store_paths)
    assert spark.read.parquet(str(tmp_path / "drift")).isEmpty()

    capsys.readouterr()
    run("obsolete --keep-versions 1", store=store_paths["marts"])
    assert capsys.readouterr().out.count("/customer_report/") == 2


def test_compact_writes_nothing_to_non_store_directory(spark, tmp_path):
    run("compact", store=tmp_path)
    assert not list(tmp_path.iterdir())


def test_stream_commands_load_feed(spark, small, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    feeds_dir = tmp_path / "feeds"
    store_dir = tmp_path / "store"
    for table in ORDER_TABLES:
        spark.read.parquet(f"{small}/{table.name}.parquet").write.parquet(
            str(feeds_dir / table.name)
        )
    run("stream-conform", feeds=feeds_dir, sources=small)
    run("stream-staging", feeds=feeds_dir, store=store_dir)
    run("stream-load", feeds=feeds_dir, warehouse=store_dir)

    snapshot = TableStore(spark, str(store_dir)).snapshot()
    assert_matches_sql(snapshot.read(ORDER_RECORDS), small, DISTINCT_RECORDS)
    assert snapshot.read(F_ORDER).count() == len(query_rows(small, INITIAL_LOAD_ORDERS))
