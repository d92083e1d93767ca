"""Load landing files into tables, either rejecting files with invalid lines or quarantining those lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.plans.landing.deliveries import parsed_deliveries, scan_lines
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.schemas import BIGINT, INT, TEXT, build_schema
from tallyhouse.sources.table import Table
from tallyhouse.sources.workspace import snapshot


@dataclass(frozen=True)
class LandingTables:
    """Target tables for landing file ingestion."""

    spark: SparkSession
    root: str

    @property
    def rows(self) -> Table:
        """Loaded records, including duplicates."""
        return Table(
            self.spark,
            f"{self.root}/rows",
            build_schema(file_name=TEXT, id=INT, value=TEXT),
        )

    @property
    def quarantine(self) -> Table:
        """Invalid lines in their raw form."""
        return Table(
            self.spark,
            f"{self.root}/quarantine",
            build_schema(file_name=TEXT, reason=TEXT, raw_line=TEXT),
        )

    @property
    def file_report(self) -> Table:
        """Load results for each file in the folder, with a sample invalid line if it has any."""
        schema = build_schema(
            file_name=TEXT,
            lines_loaded=BIGINT,
            bad_lines=BIGINT,
            reason=TEXT,
            raw_line=TEXT,
        )
        return Table(self.spark, f"{self.root}/file_report", schema)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed into an id and a value."""
    return parsed.where(col("id").isNotNull())


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have a rejection reason."""
    return parsed.where(col("reason").isNotNull())


def load_whole_files(tables: LandingTables, folder: str) -> RowCounts:
    """Load files that are not yet loaded, rejecting the whole file if any line is invalid."""
    with (
        parsed_deliveries(scan_lines(tables.spark.read, folder), folder) as parsed,
        snapshot(_summarize_files(parsed), "summaries") as file_summaries,
    ):
        accepted = semi_join(
            filter_valid_lines(parsed),
            file_summaries.where(col("bad_lines") == 0),
            "file_name",
        )
        inserted = _append_new_files(tables.rows, accepted, file_summaries)
        _report_files(tables, file_summaries)
    return log_outcome(tables.rows.path, RowCounts(inserted=inserted))


def load_good_lines(tables: LandingTables, folder: str) -> RowCounts:
    """Load the valid lines of files that are not yet loaded, and quarantine their invalid lines."""
    with (
        parsed_deliveries(scan_lines(tables.spark.read, folder), folder) as parsed,
        snapshot(_summarize_files(parsed), "summaries") as file_summaries,
    ):
        inserted = _append_new_files(
            tables.rows, filter_valid_lines(parsed), file_summaries
        )
        skipped = _append_new_files(
            tables.quarantine, bad_lines(parsed), file_summaries
        )
        _report_files(tables, file_summaries)
    return log_outcome(tables.rows.path, RowCounts(inserted=inserted, skipped=skipped))


def _append_new_files(table: Table, lines: DataFrame, file_summaries: DataFrame) -> int:
    if table.is_empty:
        return table.append(lines)
    with snapshot(
        table.fetch(file_summaries, "file_name").select("file_name").distinct(),
        "loaded",
    ) as loaded_files:
        return table.append(anti_join(lines, loaded_files, "file_name"))


def _content() -> Column:
    """Return an aggregate expression for an order-independent checksum of a file's valid lines."""
    return F.sum(when(isnotnull("id"), F.hash("id", "value")))


def _summarize_files(parsed: DataFrame) -> DataFrame:
    file_stats = parsed.groupBy("file_name").agg(
        _content().alias("content"), count("reason").alias("bad_lines")
    )
    error_samples = (
        bad_lines(parsed)
        .groupBy("file_name")
        .agg(F.min(struct("reason", "raw_line")).alias("example"))
    )
    return file_stats.join(
        error_samples.select("file_name", "example.*"), "file_name", "left"
    )


def _report_files(tables: LandingTables, file_summaries: DataFrame) -> None:
    """Overwrite the file report, counting lines in the target table and flagging files changed after loading."""
    loaded = tables.rows.fetch(file_summaries, "file_name").groupBy("file_name")
    loaded = loaded.agg(
        count("*").alias("lines_loaded"), _content().alias("stored_content")
    )
    reason = when(
        col("content") != col("stored_content"), "changed_after_load"
    ).otherwise(col("reason"))
    report = file_summaries.join(loaded, "file_name", "left").fillna(
        {"lines_loaded": 0}
    )
    tables.file_report.replace(report.withColumn("reason", reason))
