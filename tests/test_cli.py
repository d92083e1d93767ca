import pytest

from tallyhouse.catalog import get_all_queries
from tallyhouse.cli import main
from tallyhouse.plans.history.corrections import get_corrected_fact_table
from tallyhouse.plans.landing.generated import get_feed_table
from tests.support import day


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_output_directory(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "first_window_bounds",
            "--sources",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_rejects_unknown_query(spark, sample_dir):
    with pytest.raises(SystemExit, match="no query is named"):
        main(["query", "--name", "nothing", "--sources", sample_dir])


def test_flags_have_defaults(spark, tmp_path):
    main(
        [
            "daily-feed",
            f"--exchange={tmp_path}/files",
            f"--target={tmp_path}/feed",
            "--day=2025-03-01",
            "--seed=1",
        ]
    )
    assert get_feed_table(spark, f"{tmp_path}/feed").read().count() == 100


def test_flags_accept_date_lists(spark, sample_dir, tmp_path):
    months = ["2024-01-01", "2024-02-01"]
    main(
        [
            "reload-months",
            f"--sources={sample_dir}",
            f"--fact={tmp_path}",
            "--run-at=2025-04-01",
            "--months",
            *months,
        ]
    )
    assert get_corrected_fact_table(spark, str(tmp_path)).months == set(
        map(day, months)
    )
