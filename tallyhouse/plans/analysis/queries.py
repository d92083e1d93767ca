"""Named analysis queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.columns import holds
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.plans.analysis import (
    anomalies,
    duplicates,
    forecast,
    name_matching,
    type_imputation,
)
from tallyhouse.reports import log_outcome
from tallyhouse.session import cached
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    BRANCH_ORGANIZATIONS,
    ORGANIZATIONS,
    POSTINGS,
    read_sources,
)
from tallyhouse.sources.workspace import materialize, publish_work_table, new_work_path

TRAINING_CUTOFF = date(2025, 1, 1)


def double_entered_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that duplicate another within ten minutes under a different id."""
    return anomalies.find_duplicate_postings(POSTINGS.read(spark, data_dir))


def unusual_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose amount is an outlier for their account and type."""
    return anomalies.find_amount_outliers(POSTINGS.read(spark, data_dir))


def organization_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each organization id to the master id of its company."""
    return publish_work_table(
        duplicates.find_duplicate_groups(ORGANIZATIONS.read(spark, data_dir)),
        "master_ids",
    )


def organization_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate organizations that match on name and address but share no identifier."""
    return name_matching.suggest_matches(ORGANIZATIONS.read(spark, data_dir))


def branch_organization_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run name and address matching across registered organizations and those entered manually at branches."""
    registered, branch_entered = read_sources(
        spark, data_dir, ORGANIZATIONS, BRANCH_ORGANIZATIONS
    )
    return name_matching.suggest_matches(
        registered.unionByName(branch_entered, allowMissingColumns=True)
    )


def posting_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for unlabelled postings and for the holdout set (2025 onwards)."""
    model = type_imputation.get_model_table(spark, new_work_path(spark, "type_model"))
    is_training = (
        holds(col("transaction_date") < timestamp_literal(TRAINING_CUTOFF))
        & col("known_type").isNotNull()
    )
    with cached(
        type_imputation.label_postings(POSTINGS.read(spark, data_dir))
    ) as postings:
        type_imputation.train_type_model(postings.where(is_training), model)
        predictions = publish_work_table(
            type_imputation.predict_types(postings.where(~is_training), model),
            "predicted_types",
        )
    log_outcome("held-out accuracy", type_imputation.compute_accuracy(predictions))
    return predictions


def turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual turnover per ledger account for the first quarter of 2025."""
    monthly = forecast.compute_monthly_turnover(
        *read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    )
    mart = publish_work_table(
        forecast.forecast_turnover(materialize(monthly, "turnover"), TRAINING_CUTOFF),
        "forecast",
    )
    log_outcome("turnover forecast", forecast.compute_forecast_errors(mart))
    return mart.drop("baseline_turnover")
