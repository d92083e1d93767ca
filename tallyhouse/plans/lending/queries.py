"""Named lending queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.business_calendar import TODAY
from tallyhouse.plans.lending import overdue_risk, repayment
from tallyhouse.reports import log_outcome
from tallyhouse.sources.inputs import LOANS, PAYMENTS, read_sources
from tallyhouse.sources.workspace import materialize, new_work_path

TRAINING_CUTOFF = date(2024, 1, 1)
MATURITY_CUTOFF = date(2024, 7, 1)
DEFAULT_RISK = 0.5


def loan_repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amount paid on each loan and the time since its last payment."""
    return repayment.summarize_repayments(
        *read_sources(spark, data_dir, LOANS, PAYMENTS), TODAY
    )


def loan_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realized annual return of each closed loan."""
    return repayment.compute_effective_rates(
        *read_sources(spark, data_dir, LOANS, PAYMENTS)
    )


def loan_overdue_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score loans started in 2024 or later with a model trained on earlier loans."""
    features = materialize(
        overdue_risk.build_loan_features(
            *read_sources(spark, data_dir, LOANS, PAYMENTS)
        ),
        "loans",
    )
    is_training = col("start_date") < TRAINING_CUTOFF
    training_set = features.where(is_training)
    holdout_set = features.where(~is_training)
    if training_set.isEmpty():
        return holdout_set.select(
            LOANS.key, "is_overdue", lit(DEFAULT_RISK).alias("risk")
        )
    model_path = new_work_path(spark, "overdue_model")
    overdue_risk.train_risk_model(training_set, model_path)
    scored = overdue_risk.score_loans(holdout_set, model_path)
    mature_loans = scored.where(col("start_date") < MATURITY_CUTOFF)
    log_outcome(
        "held-out area under the ROC curve", overdue_risk.area_under_roc(mature_loans)
    )
    return scored.select(LOANS.key, "is_overdue", "risk")
