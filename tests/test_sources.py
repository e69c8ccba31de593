"""Tests for reading raw inputs in their native source formats.

All files are synthetic, and some are intentionally corrupted.
"""

import csv
import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from profitloom.errors import MissingSourceError, SchemaError
from profitloom.registry import FULL_RUNS, JOBS
from profitloom.sources import Sources, schemas
from profitloom.sources.keyed_json import flatten_profiles
from profitloom.sources.queries import scan_keyed_json, scan_spend_files
from profitloom.sources.sqlite import DatabaseFiles
from profitloom.specs import get_query_sql
from tests.support import files, odd_tables, tables
from tests.support.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_report,
)

LEDGER_DEFINITION = f"transactions_master ({', '.join(schemas.LEDGER.headers)})"


def values(table, rows):
    return [[row.get(field.name) for field in table.fields] for row in rows]


@pytest.fixture(scope="module")
def native_dir(small_dir, tmp_path_factory):
    """Write the sample tables as SQLite, keyed JSON, CSV, Excel and text log files."""
    data_dir = tmp_path_factory.mktemp("native files é")

    def read_rows(table):
        return values(
            table, pq.read_table(f"{small_dir}/{table.name}.parquet").to_pylist()
        )

    db_tables = {"settings (name)": [], LEDGER_DEFINITION: read_rows(schemas.LEDGER)}
    (data_dir / "order_ledger.db").write_bytes(files.build_sqlite_db(db_tables))
    entries = ",\n".join(
        f"{json.dumps(key)}: {text}" for key, text in read_rows(schemas.PROFILES)
    )
    (data_dir / "customer_profiles.json").write_text(
        f"{{{entries}}}", encoding="utf-8-sig"
    )
    log_text = "\n".join(line for (line,) in read_rows(schemas.SHIFT_LOG))
    (data_dir / "ops_log.sys").write_text(log_text, encoding="utf-8")
    for table in (schemas.CATALOG, schemas.PNL):
        with (data_dir / f"{table.name}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file).writerows([table.headers, *read_rows(table)])
    for table in (schemas.SPEND, schemas.RATE_CARD):
        padded_headers = [f" {header}\t" for header in table.headers]
        (data_dir / f"{table.name}.xlsx").write_bytes(
            files.build_xlsx([padded_headers, *read_rows(table)])
        )
    return str(data_dir)


@pytest.mark.parametrize("name", FULL_RUNS)
def test_native_formats_match_parquet_results(spark, native_dir, small_dir, name):
    assert_matches_sql(JOBS[name](spark, native_dir), get_query_sql(name), small_dir)


@pytest.mark.parametrize("name", FULL_RUNS)
def test_missing_source_error_lists_expected_files(spark, tmp_path, name):
    for table in tables.TABLES.keys() - {"order_ledger"}:
        pq.write_table(
            tables.make_arrow_table(table, []), tmp_path / f"{table}.parquet"
        )
    with pytest.raises(
        MissingSourceError, match="order_ledger.parquet or order_ledger.db"
    ):
        JOBS[name](spark, str(tmp_path))


@pytest.mark.parametrize(
    "name", ["sku_contribution", "monthly_merged_table", "bi_full_run"]
)
def test_rate_card_without_fee_column_raises_schema_error(spark, tmp_path, name):
    tables.write_tables(tmp_path)
    rate_card = pa.table({"category": ["Bedding"], "handling_type": ["Standard"]})
    pq.write_table(rate_card, tmp_path / "rate_card.parquet")
    with pytest.raises(SchemaError, match="no column monthly_storage_fee_per_unit"):
        JOBS[name](spark, str(tmp_path))


def test_trims_headers_and_casts_numeric_types(spark, tmp_path):
    spend = pa.table(
        {"AdSpend ": [5], "\tchannel": ["Email"], " Month\xa0": ["2024-01"], "x": [0]}
    )
    pq.write_table(spend, tmp_path / "marketing_spend.parquet")
    assert_rows_equal(Sources(spark, str(tmp_path)).spend, [("2024-01", "Email", 5.0)])


def test_truncated_required_file_fails_job(spark, tmp_path):
    (tmp_path / "customer_profiles.json").write_text('{"usr_profile_CUST-1": {}')
    with pytest.raises(PySparkException, match="Cannot read customer_profiles.json"):
        Sources(spark, str(tmp_path)).profiles.collect()


@pytest.mark.parametrize(
    ("file_name", "table"),
    [
        ("order_ledger.db", "ledger"),
        ("customer_profiles.json", "profiles"),
        ("rate_card.xlsx", "rate_card"),
        ("sku_catalog.csv", "catalog"),
    ],
)
def test_zero_byte_file_raises_schema_error(spark, tmp_path, file_name, table):
    (tmp_path / file_name).touch()
    with pytest.raises(SchemaError, match=file_name.partition(".")[0]):
        getattr(Sources(spark, str(tmp_path)), table)


def test_duplicate_profile_field_uses_last_value(spark):
    status_json = '{"status": {"tier": "a", "reward_points": 1}, "status": {"tier": "b", "tier": "c"}}'
    rows = [
        {
            "profile_key": "k",
            "profile_json": f'{{"financial_metrics_v2": {status_json}}}',
        }
    ]
    profiles_df = tables.make_dataframe(spark, "customer_profiles", rows)
    assert_rows_equal(
        flatten_profiles(profiles_df, "loyalty_tier", "reward_points"),
        [("k", "c", None)],
    )


def test_unreadable_exports_are_reported(spark, odd_dir, tmp_path):
    scan_keyed_json(spark, odd_dir, str(tmp_path))
    skipped = read_csv_report(tmp_path / "profile_exports_skipped.csv")
    assert {row["file_name"] for row in skipped} == {
        f"{n}.json" for n in (9, 11, 12, 13, 14, 15)
    }


@pytest.mark.parametrize(
    ("table", "name"),
    [
        ("profile_exports", "scan_keyed_json"),
        ("spend_files", "scan_spend_files"),
        ("shop_databases", "shop_purchase_behavior"),
    ],
)
def test_directory_input_matches_file_table_input(
    spark, small_dir, tmp_path, table, name
):
    (tmp_path / table).mkdir()
    for row in tables.read_tables(small_dir)[table]:
        content = row["file_text"].encode() if "file_text" in row else row["file_bytes"]
        (tmp_path / table / row["file_name"]).write_bytes(content)
    assert_rows_equal(
        JOBS[name](spark, str(tmp_path)), JOBS[name](spark, small_dir).collect()
    )


def test_mixed_format_spend_files_load_into_common_schema(spark, tmp_path):
    empty_cells = [None] * 26
    sheet = [
        [" AdSpend", "Notes", *empty_cells, "Channel\xa0", "Month"],
        [1.5, "x", *empty_cells, " Print & Café ", date(2024, 1, 30)],
        [" 2.5 ", None, *empty_cells, "Print & Café", date(2024, 1, 31)],
        ["1,204.50", None, *empty_cells, "Print & Café", " 2024-01-09"],
        [True, None, *empty_cells, "EMAIL", "2024-02"],
        [9, None, *empty_cells, " ", "2024-02"],
        [],
    ]
    ignored_sheet = [["Month", "Channel", "AdSpend"], ["1999-01", "Email", 1]]
    contents = {
        "shared.xlsx": files.build_xlsx(sheet, ignored_sheet),
        "inline.xlsx": files.build_xlsx(sheet, shared_strings=False),
        "a.xlsx - Sheet1.csv": '\ufeffMonth,Notes,Channel,AdSpend\r\n2024-03,"a\n""b""",Email,4\r\n'
        "2024-03,,Email\r\n\r\n".encode(),
        "cut.xlsx": files.build_xlsx(sheet)[:-30],
        "latin.csv": "Month,Channel,AdSpend\n2024-01,Café,1".encode("latin-1"),
        "short.csv": b"Month,AdSpend\n2024-01,1",
        "empty.csv": b"",
    }
    rows = [
        {"file_name": name, "file_bytes": content} for name, content in contents.items()
    ]
    spend_df = scan_spend_files(
        spark, tables.write_tables(tmp_path, spend_files=rows), str(tmp_path)
    )

    monthly_totals = [("2024-01", "Print & Café", 3, 4.0), ("2024-02", "EMAIL", 1, 0.0)]
    workbook_rows = [
        (name, *row)
        for name in ("shared.xlsx", "inline.xlsx")
        for row in monthly_totals
    ]
    assert_rows_equal(
        spend_df, [*workbook_rows, ("a.xlsx - Sheet1.csv", "2024-03", "Email", 2, 4.0)]
    )
    report = read_csv_report(tmp_path / "spend_files_skipped.csv")
    errors_by_file = {row["file_name"]: row["problem"] for row in report}
    assert errors_by_file.keys() == {"cut.xlsx", "latin.csv", "short.csv", "empty.csv"}
    assert errors_by_file["short.csv"] == "no column Channel"


def test_sqlite_read_partitions_evenly_with_sparse_row_ids(spark, tmp_path):
    ledger_rows = odd_tables.generate_raw_tables()["order_ledger"][:400]
    row_ids = [-(2**63), *range(198), *range(10**15, 10**15 + 200), 2**63 - 1]
    rows = [
        [row_id, *row]
        for row_id, row in zip(row_ids, values(schemas.LEDGER, ledger_rows))
    ]
    ddl = LEDGER_DEFINITION.replace("(", "(row_id INTEGER PRIMARY KEY, ")
    db_bytes = files.build_sqlite_db({ddl: rows})
    (tmp_path / "ledger.db").write_bytes(db_bytes)

    ledger_df = DatabaseFiles(spark, str(tmp_path)).read_ledger(rows_per_task=100)
    assert_rows_equal(
        ledger_df, [[None if cell != cell else cell for cell in row] for row in rows]
    )
    partition_sizes_df = (
        ledger_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert [row["count"] for row in partition_sizes_df.collect()] == [100] * 4
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [db_bytes]


@pytest.mark.parametrize("in_place", [True, False])
def test_row_ids_are_unique_across_database_files(spark, tmp_path, in_place):
    lines = [
        tables.make_order_line(day=f"2024-01-0{n}", quantity=q)
        for n, q in enumerate([2.0, "3", "two"])
    ]
    rows = values(schemas.LEDGER, lines)
    without_rowid_ddl = LEDGER_DEFINITION.replace(
        ")", ", PRIMARY KEY (OrderID)) WITHOUT ROWID"
    )
    for name, ddl in {"a.db": LEDGER_DEFINITION, "b.db": without_rowid_ddl}.items():
        (tmp_path / name).write_bytes(files.build_sqlite_db({ddl: rows}))
    actual_rows = sorted(
        DatabaseFiles(spark, str(tmp_path), in_place).read_ledger().collect()
    )
    assert [row.quantity for row in actual_rows] == [2, 3, None] * 2
    assert len({row.row_id for row in actual_rows}) == 6


def test_missing_ledger_table_error_includes_file_name(spark, tmp_path):
    (tmp_path / "good.db").write_bytes(files.build_sqlite_db({LEDGER_DEFINITION: []}))
    (tmp_path / "other.db").write_bytes(files.build_sqlite_db({"settings (name)": []}))
    with pytest.raises(SchemaError, match="other.db has no table transactions_master"):
        DatabaseFiles(spark, str(tmp_path)).read_ledger()


def test_export_must_be_single_json_object_regardless_of_escaping(spark, tmp_path):
    profile_json = json.dumps(tables.make_profile_document(channel="Email"))
    double_encoded = json.dumps(profile_json)
    payloads = {
        "members": f'{{"a": {profile_json}}},"b":{profile_json}',
        "values": f'{{"a": {profile_json}}},{{}}',
        "closed": f'{{"a": {profile_json}}}],"b":[1',
        "strings": f'{{"plain": {double_encoded}, "escaped": "\\u007b{double_encoded[2:]}, "object": {profile_json}}}',
        "keys": f'{{"k": {profile_json}, "\uffffk": null, "{{\\"": 1}}',
    }
    exports = [
        {"file_name": name, "file_text": text} for name, text in payloads.items()
    ]
    data_dir = tables.write_tables(tmp_path, profile_exports=exports)
    assert_rows_equal(
        scan_keyed_json(spark, data_dir, data_dir).select("profile_key", "utm_medium"),
        [("object", "Email"), ("k", "Email")]
        + [(key, None) for key in ("plain", "escaped", "\uffffk", '{"')],
    )
    skipped = read_csv_report(tmp_path / "profile_exports_skipped.csv")
    assert sorted(row["file_name"] for row in skipped) == [
        "closed",
        "members",
        "values",
    ]


def test_duplicate_parent_key_with_different_type_overrides_first_value(spark):
    source_field = '"source": {"utm_medium": "Email"}'
    locked_profile_json = json.dumps(
        tables.make_profile_document(channel="Email", lock=True, goals=["a"])
    )
    payloads = {
        "scalar": locked_profile_json[:-1] + ', "financial_metrics_v2": 5}',
        "inner": f'{{"acquisition_telemetry": {{{source_field}, "source": "{{}}"}}}}',
        "restored": f' {{"acquisition_telemetry": [], "acquisition_telemetry": {{{source_field}}}}}',
        "list": locked_profile_json.replace('["a"]', '["a"], "secondary_goals": 1'),
        "trailing": locked_profile_json + ',"x":1',
    }
    rows = [
        {"profile_key": key, "profile_json": text} for key, text in payloads.items()
    ]
    profiles_df = tables.make_dataframe(spark, "customer_profiles", rows)
    assert_rows_equal(
        flatten_profiles(profiles_df, "acq_channel", "is_locked", "secondary_goals"),
        [
            ("scalar", "Email", False, ["a"]),
            ("inner", None, False, None),
            ("restored", "Email", False, None),
            ("list", "Email", True, None),
            ("trailing", None, False, None),
        ],
    )


def test_zero_byte_files_are_reported(spark, tmp_path):
    for subdir in ("profile_exports", "spend_files", "shop_databases"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "failed é+100%").touch()
    (tmp_path / "profile_exports" / "fine é+100%").write_text('{"a": {}}')
    data_dir = str(tmp_path)
    assert scan_keyed_json(spark, data_dir, data_dir).count() == 1
    assert scan_spend_files(spark, data_dir, data_dir).isEmpty()
    for source in ("profile_exports", "spend_files"):
        (skipped,) = read_csv_report(tmp_path / f"{source}_skipped.csv")
        assert skipped["file_name"] == "failed é+100%"
    status_df = JOBS["discover_order_table"](spark, data_dir).select(
        "file_name", "file_status"
    )
    assert_rows_equal(status_df, [("failed é+100%", "no_tables")])
