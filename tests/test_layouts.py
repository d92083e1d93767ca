import itertools

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.layout import joins, queries
from tallyhouse.schemas import INT, TEXT, create_local_df, build_schema
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.inputs import LOANS, PAYMENTS
from tests.support import at, get_executed_plan, listed


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\t",
        " ",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "😀",
        "a",
    ]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    texts += [None, "NULL", "null", "\\N", "я" * 100_000]
    schema = build_schema(id=INT, inner=TEXT, last=TEXT)
    rows = [(row_id, text, text) for row_id, text in enumerate(texts)]
    write_csv(
        create_local_df(spark, rows, schema), str(tmp_path / "out"), rows_per_file=100
    )
    assert listed(read_csv(spark, str(tmp_path / "out"), schema)) == rows
    assert all(
        file.read_bytes().startswith(b"id,inner,last\n")
        for file in (tmp_path / "out").glob("*.csv")
    )


def test_small_loans_join_broadcasts_loans_without_shuffling_payments(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(queries.payments_join_small_loans(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_hot_key_loans_above_row_limit_are_not_broadcast(
    spark, awkward_dir, as_if_large, monkeypatch
):
    input_dfs = PAYMENTS.read(spark, awkward_dir), LOANS.read(spark, awkward_dir)
    expected = listed(joins.join_colocated(*input_dfs))
    monkeypatch.setattr(joins, "MAX_BROADCAST_LOANS", 0)
    joined_df = joins.join_colocated(*input_dfs)
    assert listed(joined_df) == expected
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_partition_footprint_reports_file_count_and_size(spark, awkward_dir):
    partitions = queries.partition_footprint(spark, awkward_dir).collect()
    assert all(
        partition.file_count == 1 and partition.stored_bytes > 0
        for partition in partitions
    )
