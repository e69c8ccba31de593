"""Tests for compression and data integrity of large master table exports."""

import gzip
import json

import pytest

from profitloom.cli import main
from profitloom.registry import JOBS
from profitloom.specs import get_query_sql
from tests.support.comparison import assert_matches_sql


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_large_export_is_compressed_and_round_trips(
    spark, bulky_dir, tmp_path, file_format
):
    job_name = f"export_master_{file_format}"
    assert_matches_sql(
        JOBS[job_name](spark, bulky_dir, str(tmp_path)),
        get_query_sql(job_name),
        bulky_dir,
    )
    part_files = (tmp_path / f"master_transactions.{file_format}").glob("part-*")
    compressed = b"".join(path.read_bytes() for path in part_files)
    assert len(compressed) < 0.7 * len(gzip.decompress(compressed))


@pytest.mark.usefixtures("spark")
def test_large_export_compression_can_be_disabled(bulky_dir, tmp_path):
    dir_args = ["--data-dir", bulky_dir, "--output-dir", str(tmp_path)]
    assert main(["run", "export_master_json", *dir_args, "--compression", "none"]) == 0
    part_files = (tmp_path / "master_transactions.json").glob("part-*")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
    assert {len(record) for record in records} == {35}
