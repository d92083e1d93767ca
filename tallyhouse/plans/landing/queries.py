"""Named queries over daily files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.landing import generated
from tallyhouse.plans.landing.deliveries import restore_files
from tallyhouse.plans.landing.loading import (
    LandingTables,
    load_good_lines,
    load_whole_files,
)
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.inputs import LANDING_LINES, POSTINGS
from tallyhouse.sources.workspace import new_work_path

FEED_DAYS = (date(2025, 3, 30), date(2025, 3, 31))
FEED_SEED = 42


def _restore_landing_files(spark: SparkSession, data_dir: str) -> str:
    landing_path = new_work_path(spark, "landing")
    restore_files(LANDING_LINES.read(spark, data_dir), landing_path)
    return landing_path


def landing_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files that have no invalid lines and return their rows."""
    tables = LandingTables(spark, new_work_path(spark, "landed"))
    load_whole_files(tables, _restore_landing_files(spark, data_dir))
    return tables.rows.read()


def landing_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files and return every line, either loaded or quarantined with a reason."""
    tables = LandingTables(spark, new_work_path(spark, "landed"))
    load_good_lines(tables, _restore_landing_files(spark, data_dir))
    return tables.rows.read().unionByName(
        tables.quarantine.read(), allowMissingColumns=True
    )


def generated_rows_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return two days of the synthetic feed, each with as many rows as the landing archive has lines."""
    row_count = LANDING_LINES.read(spark, data_dir).count()
    target = generated.get_feed_table(spark, new_work_path(spark, "feed"))
    staging_path = new_work_path(spark, "exchange")
    for day in FEED_DAYS:
        generated.load_day(target, staging_path, day, FEED_SEED, row_count)
    return target.read()


def postings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all postings to CSV and read them back."""
    export_path = new_work_path(spark, "export")
    write_csv(POSTINGS.read(spark, data_dir), export_path)
    return read_csv(spark, export_path, POSTINGS.schema)
