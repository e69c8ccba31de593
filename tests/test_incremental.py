"""Test that incremental loads match a full rebuild, even when repeated or interrupted."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from profitloom.incremental import RestatedMaster, jobs, master, queries
from profitloom.sources.schemas import LEDGER
from profitloom.specs import get_query_sql
from profitloom.storage import state
from tests.support import files, odd_tables, tables
from tests.support.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_report,
)


@pytest.fixture
def load(spark, tmp_path, tmp_path_factory):
    """Run a job on the given rows, using a new input directory and the same target table each time."""

    def run_job(job, **rows_by_table):
        data_dir = tables.write_tables(tmp_path_factory.mktemp("load"), **rows_by_table)
        return job(spark, data_dir, str(tmp_path))

    return run_job


def fail_before_marking_loaded(patch, module, folder):
    """Make the job fail after writing its data but before creating its commit marker."""
    original_create_marker = module.create_marker

    def failing_create_marker(spark, path):
        if f"/{folder}/" in path:
            raise ConnectionError("stopped for the test")
        original_create_marker(spark, path)

    patch.setattr(module, "create_marker", failing_create_marker)


def test_resumed_refresh_does_not_duplicate_rows(load, odd_dir, monkeypatch):
    rows_by_table = odd_tables.generate_raw_tables()
    ledger = rows_by_table.pop("order_ledger")
    load(jobs.refresh_master, order_ledger=ledger[:50], **rows_by_table)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_marking_loaded(patch, master, "progress")
        load(jobs.refresh_master, order_ledger=ledger[:500], **rows_by_table)
    load(jobs.refresh_master, order_ledger=ledger, **rows_by_table)
    stored_df = load(jobs.refresh_master, order_ledger=ledger, **rows_by_table)
    assert_matches_sql(
        stored_df.drop("load_id"), get_query_sql("build_master"), odd_dir
    )


def test_refresh_does_not_rewrite_unaffected_month_partitions(load, tmp_path):
    def get_february_mtimes():
        paths = (tmp_path / "rows" / "order_month=2024-02").rglob("*")
        return {path: path.stat().st_mtime_ns for path in paths}

    ledger = [
        tables.make_order_line(day=day)
        for day in ("2024-01-05", "2024-02-05", "2024-01-06")
    ]
    load(jobs.refresh_master, order_ledger=ledger[:2])
    mtimes_before = get_february_mtimes()
    stored_df = load(jobs.refresh_master, order_ledger=ledger)
    assert mtimes_before and get_february_mtimes() == mtimes_before
    load_ids_df = stored_df.select("order_month", "load_id")
    assert_rows_equal(load_ids_df, [("2024-01", 0), ("2024-02", 0), ("2024-01", 1)])


def test_late_arriving_line_moves_customer_to_earlier_cohort(load):
    load(jobs.update_retention, order_ledger=[tables.make_order_line(day="2024-02-01")])
    stored_df = load(
        jobs.update_retention, order_ledger=[tables.make_order_line(day="2023-12-31")]
    )
    assert_rows_equal(stored_df, [("2023-12", 0, 1, 1, 1.0), ("2023-12", 2, 1, 1, 1.0)])


def test_retention_matches_full_rebuild_after_interrupted_and_repeated_loads(
    load, odd_dir, monkeypatch
):
    ledger = odd_tables.generate_raw_tables()["order_ledger"]
    load(jobs.update_retention, order_ledger=ledger[0::3])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_marking_loaded(patch, state, "activity")
        load(jobs.update_retention, order_ledger=ledger[1::3])
    for batch_index in (2, 1, 2):
        stored_df = load(jobs.update_retention, order_ledger=ledger[batch_index::3])
    assert_matches_sql(stored_df, get_query_sql("cohort_retention"), odd_dir)


def make_export_row(file_name, day, **profiles):
    payload = json.dumps(
        {f"usr_profile_{key}": value for key, value in profiles.items()}
    )
    return {
        "file_name": file_name,
        "exported_at": datetime(2024, 1, day),
        "file_text": payload,
    }


def test_older_export_does_not_overwrite_newer_export(load, tmp_path):
    initial_profiles = [
        tables.make_profile_row(key, tier="Basic", channel="Email")
        for key in ("a", "b", "c")
    ]
    gold_profile = tables.make_profile_document(tier="Gold", lock=True)
    stale_profile = tables.make_profile_document(tier="Stale")
    newer_export = make_export_row("1.json", 9, a=gold_profile, b=None, d=gold_profile)
    older_export = make_export_row("2.json", 1, a=stale_profile, d=stale_profile)
    # The JSON is intentionally truncated.
    malformed_export = make_export_row("3.json", 20) | {
        "file_text": '{"usr_profile_c": {}, "usr'
    }
    load(
        jobs.merge_profiles,
        customer_profiles=initial_profiles,
        profile_exports=[newer_export, malformed_export],
    )
    load(jobs.merge_profiles, profile_exports=[newer_export])
    assert_rows_equal(
        load(jobs.merge_profiles, profile_exports=[older_export]),
        [
            ("usr_profile_a", "updated", "1.json", None, "Gold", None, True),
            ("usr_profile_b", "updated", "1.json", None, None, None, False),
            ("usr_profile_c", "unchanged", None, "Email", "Basic", None, False),
            ("usr_profile_d", "inserted", "1.json", None, "Gold", None, True),
        ],
    )
    (skipped,) = read_csv_report(tmp_path / "reports" / "merge_1_skipped.csv")
    assert skipped["file_name"] == "3.json"


def test_refresh_handles_appended_and_out_of_order_database_files(
    spark, tmp_path, monkeypatch
):
    ledger_dir = tmp_path / "order_ledger.db"
    ledger_dir.mkdir()
    for name in ("customer_profiles", "sku_catalog"):
        pq.write_table(tables.make_arrow_table(name, []), tmp_path / f"{name}.parquet")

    def write_and_refresh(**row_counts):
        table_ddl = f"transactions_master ({', '.join(LEDGER.headers)})"
        for name, row_count in row_counts.items():
            lines = (
                tables.make_order_line(order_id=f"{name}{number}")
                for number in range(1, row_count + 1)
            )
            rows = [[line.get(field.name) for field in LEDGER.fields] for line in lines]
            (ledger_dir / f"{name}.db").write_bytes(
                files.build_sqlite_db({table_ddl: rows})
            )
        return jobs.refresh_master(spark, str(tmp_path), str(tmp_path / "stored"))

    write_and_refresh(b=1, c=1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_marking_loaded(patch, master, "progress")
        write_and_refresh(a=1)
    stored_df = write_and_refresh(b=2)
    assert_rows_equal(
        stored_df.select("order_id", "load_id"),
        [("b1", 0), ("c1", 0), ("a1", 1), ("b2", 1)],
    )
    assert stored_df.select("row_id").distinct().count() == 4


def test_backfill_adds_misdated_lines_once_and_quarantines_unrecoverable_lines(
    load, spark, tmp_path, monkeypatch
):
    raw_dates = [
        "2024-01-15",
        " 03/04/2024 ",
        "25/12/2024 10:20:30",
        "2024-05-06T07:08:09.25",
    ]
    raw_dates += ["3/4/2024", "31/02/2024", None]
    rows_by_table = {
        "order_ledger": [
            *(tables.make_order_line(day=day) for day in raw_dates),
            tables.make_order_line(None, "03/04/2024"),
        ],
        "customer_profiles": [
            tables.make_profile_row("CUST-1", channel="Referral"),
            tables.make_profile_row("usr_profile_CUST-1", channel="Email"),
        ],
    }
    load(jobs.refresh_master, **rows_by_table)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_marking_loaded(patch, master, "progress")
        load(queries.backfill_misdated_lines, **rows_by_table)
    load(queries.backfill_misdated_lines, **rows_by_table)
    recovered_rows = [
        (2, raw_dates[1], "month_first", datetime(2024, 3, 4), 2, "Email"),
        (3, raw_dates[2], "day_first", datetime(2024, 12, 25, 10, 20, 30), 2, "Email"),
        (
            4,
            raw_dates[3],
            "fractional",
            datetime(2024, 5, 6, 7, 8, 9, 250_000),
            2,
            "Email",
        ),
    ]
    unrecoverable_rows = [
        (row_id, raw_dates[row_id - 1], None, None, 0, None) for row_id in (5, 6, 7)
    ]
    assert_rows_equal(
        load(queries.backfill_misdated_lines, **rows_by_table),
        recovered_rows + unrecoverable_rows,
    )
    backfilled_df = (
        master.StoredMaster(spark, str(tmp_path)).read().filter("load_id > 0")
    )
    expected = [(row[3], f"{row[3]:%Y-%m}", 3.0) for row in recovered_rows]
    assert_rows_equal(
        backfilled_df.select("order_date", "order_month", "line_margin"), expected * 2
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine.parquet")).select(
            "row_id", "reason"
        ),
        [
            (5, "unreadable_date"),
            (6, "unreadable_date"),
            (7, "missing_date"),
            (8, "missing_customer"),
        ],
    )


def test_master_restatement_from_exports_is_atomic_and_idempotent(
    load, spark, tmp_path, monkeypatch
):
    rows_by_table = {
        "order_ledger": [
            tables.make_order_line(customer) for customer in ("a", "a", "b", "c", "d")
        ],
        "customer_profiles": [
            tables.make_profile_row(key, channel="Email", ltv=10) for key in "abd"
        ],
    }
    video_profile = tables.make_profile_document(channel="Video", ltv=40)
    exports = [
        make_export_row(
            "1.json",
            1,
            usr_profile_a=video_profile,
            b=tables.make_profile_document(lock=True),
            c=video_profile,
        )
    ]
    load(queries.restate_master_profiles, **rows_by_table)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_marking_loaded(patch, state, "master")
        load(queries.restate_master_profiles, profile_exports=exports, **rows_by_table)
    assert RestatedMaster(spark, str(tmp_path)).read().count() == 5
    load(queries.restate_master_profiles, profile_exports=exports, **rows_by_table)
    assert_rows_equal(
        load(queries.restate_master_profiles, profile_exports=exports, **rows_by_table),
        [
            ("2024-01", "Email", 4, 3, 40.0, 30.0, 10.0, 10.0),
            ("2024-01", "Video", 0, 3, 0.0, 30.0, None, 40.0),
            ("2024-01", "(none)", 1, 1, 10.0, 10.0, None, None),
        ],
    )
    assert len(list((tmp_path / "master" / "commits").rglob("0*"))) == 2
