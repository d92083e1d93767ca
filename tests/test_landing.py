"""Tests for landing file ingestion. The malformed lines are synthetic test data."""

import hashlib
from collections import Counter

import pytest

from tallyhouse.plans.landing import generated
from tallyhouse.plans.landing.deliveries import restore_files
from tallyhouse.plans.landing.loading import (
    LandingTables,
    load_good_lines,
    load_whole_files,
)
from tallyhouse.reports import RowCounts
from tallyhouse.session import session_settings
from tallyhouse.sources.inputs import LANDING_LINES
from tests.support import Stopped, day, create_source_df, listed, stop_publishing

MONDAY = day("2025-03-03")
TUESDAY = day("2025-03-04")


@pytest.fixture
def tables(spark, tmp_path):
    return LandingTables(spark, str(tmp_path / "tables"))


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a b+c%.csv").write_bytes(
        b'\xef\xbb\xbfid,value\r\n1,x\r\n 2 ,"y, ""z"""\r\n'
    )
    (landing_dir / "bad.csv").write_bytes(b"id,value\n3,x\n\nid,value")
    (landing_dir / "empty.csv").write_bytes(b"id,value\n")
    return landing_dir


def test_whole_file_load_ingests_valid_files_once_and_retries_fixed_files(
    tables, landing
):
    assert load_whole_files(tables, str(landing)) == RowCounts(2)
    assert listed(tables.rows.read()) == [
        ("a b+c%.csv", 1, "x"),
        ("a b+c%.csv", 2, 'y, "z"'),
    ]
    assert listed(tables.file_report.read()) == [
        ("a b+c%.csv", 2, 0, None, None),
        ("bad.csv", 0, 2, "bad_id", "id,value"),
        ("empty.csv", 0, 0, None, None),
    ]
    (landing / "bad.csv").write_text("id,value\n3,x\n")
    assert load_whole_files(tables, str(landing)) == RowCounts(1)


@pytest.mark.parametrize("load", [load_whole_files, load_good_lines])
def test_files_are_identified_by_path_and_report_matches_loaded_rows(
    tables, tmp_path, load
):
    landing_dir = tmp_path / "land ing%"
    for subdir, lines in (
        ("d1", "1,a"),
        ("d2", "1,b\n2,b"),
        ("d1", "1,overwritten\n2,c"),
    ):
        (landing_dir / subdir).mkdir(parents=True, exist_ok=True)
        (landing_dir / subdir / "data.csv").write_text(f"id,value\n{lines}\n")
        load(tables, f"{landing_dir}/")
    assert listed(tables.rows.read()) == [
        ("d1/data.csv", 1, "a"),
        ("d2/data.csv", 1, "b"),
        ("d2/data.csv", 2, "b"),
    ]
    report = listed(tables.file_report.read(), "file_name", "lines_loaded", "reason")
    assert report == [
        ("d1/data.csv", 1, "changed_after_load"),
        ("d2/data.csv", 2, None),
    ]


def test_malformed_lines_are_quarantined_once(tables, landing):
    assert [load_good_lines(tables, str(landing)) for _ in range(2)] == [
        RowCounts(3, skipped=2),
        RowCounts(),
    ]
    assert listed(tables.quarantine.read(), "reason", "raw_line") == [
        ("bad_id", "id,value"),
        ("bad_shape", ""),
    ]


@pytest.mark.parametrize("lines_per_volume", [700, 10_000])
def test_only_header_is_skipped_when_large_file_is_split(
    spark, tables, tmp_path, lines_per_volume
):
    lines_df = create_source_df(
        spark, LANDING_LINES, *(("big.csv", i, f"{i},v") for i in range(1, 3001))
    )
    restore_files(lines_df.repartition(7), str(tmp_path / "landing"), lines_per_volume)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        load_good_lines(tables, str(tmp_path / "landing"))
    assert listed(tables.rows.read()) == [("big.csv", i, "v") for i in range(2, 3001)]
    assert tables.quarantine.is_empty


def test_generated_values_are_deterministic_uniform_and_vary_by_day(spark):
    monday, monday_rerun, tuesday = (
        listed(generated.generate_rows(spark, run_date, 1, 50_000))
        for run_date in (MONDAY, MONDAY, TUESDAY)
    )
    assert monday == monday_rerun
    assert [row_id for row_id, _ in monday] == list(range(1, 50_001))
    counts = Counter(value for _, value in monday)
    assert counts.keys() == {
        hashlib.md5(f"row_{i}".encode()).hexdigest() for i in range(1000)
    }
    assert max(counts.values()) < 90
    assert len(set(monday) & set(tuesday)) < 90


def test_daily_load_is_idempotent_on_retry(spark, tmp_path):
    target = generated.get_feed_table(spark, str(tmp_path / "feed"))
    exchange_dir = str(tmp_path / "exchange")
    with stop_publishing("feed"), pytest.raises(Stopped):
        generated.load_day(target, exchange_dir, TUESDAY, seed=1)
    insert_counts = [
        generated.load_day(target, exchange_dir, run_date, seed=1).inserted
        for run_date in (TUESDAY, MONDAY, TUESDAY)
    ]
    assert (insert_counts, target.read().count()) == ([100, 100, 0], 200)


@pytest.mark.parametrize(
    ("line", "error"), [("x,a", "FAILED_READ_FILE"), (",a", "null in id")]
)
def test_invalid_id_fails_entire_daily_load(spark, tmp_path, line, error):
    processed_dir = tmp_path / "exchange" / "processed" / str(MONDAY)
    processed_dir.mkdir(parents=True)
    (processed_dir / "rows.csv").write_text(f"id,value\n1,a\n{line}\n")
    target = generated.get_feed_table(spark, str(tmp_path / "feed"))
    with pytest.raises(Exception, match=error):
        generated.load_day(target, str(tmp_path / "exchange"), MONDAY, seed=1)
    assert target.is_empty
