"""Predict a loan's overdue risk from its terms and its first four months of payments.

Newer loans have an incomplete observation window, which the model treats as missed instalments. Compare
scores only between loans with the full four months of history.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    log1p,
    months_between,
)

from tallyhouse.functions.columns import clamp, holds
from tallyhouse.functions.money import share
from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.schemas import DOUBLE
from tallyhouse.sources.inputs import LOAN_OVERDUE, LOANS, PAYMENTS

OBSERVED_DAYS = 120

_INSTALMENTS_DUE = 3
_DAYS_EARLY_ALLOWED = 5
_FEATURE_COLUMNS = (
    "size",
    "term",
    "worst_delay",
    "mean_delay",
    "missed",
    "shortfall",
    "repaid",
)


def build_loan_features(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one row per started loan with ``start_date``, the ``is_overdue`` label and the model features."""
    started_loans = LOANS.latest(loans).dropna(subset="start_date")
    start_dates = started_loans.select(LOANS.key, "start_date")
    joined = lookup_join(
        payments,
        start_dates,
        LOANS.key,
        how="inner",
        salting=Salting(payments, PAYMENTS.key),
    )
    observed = joined.where(
        datediff("payment_date", "start_date").between(0, OBSERVED_DAYS)
        & (col("amount") > 0)
    )
    instalment = floor(
        months_between(date_add("payment_date", _DAYS_EARLY_ALLOWED), "start_date")
    ).cast("int")
    delay_days = clamp(
        datediff(
            "payment_date", add_months("start_date", greatest(instalment, lit(1)))
        ),
        0,
    )
    payment_stats = observed.groupBy(LOANS.key).agg(
        count("*").alias("payments"),
        F.max(delay_days).alias("worst_delay"),
        avg(delay_days).alias("mean_delay"),
        F.sum("amount").alias("paid"),
        share(F.min("amount"), F.max("amount")).alias("evenness"),
    )
    repaid_ratio = clamp(share("paid", "amount"), 0, 1)
    # Missed or uneven instalments are irrelevant once the loan is paid off.
    outstanding_ratio = 1 - repaid_ratio
    feature_exprs = {
        "size": log1p(clamp(col("amount").cast(DOUBLE), 0)),
        "term": log1p(clamp(datediff("end_date", "start_date"), 0)),
        "worst_delay": log1p("worst_delay"),
        "mean_delay": log1p("mean_delay"),
        "missed": clamp(_INSTALMENTS_DUE - coalesce("payments", lit(0)), 0)
        * outstanding_ratio,
        "shortfall": (1 - col("evenness")) * outstanding_ratio,
        "repaid": repaid_ratio,
    }
    return started_loans.join(payment_stats, LOANS.key, "left").select(
        LOANS.key,
        "start_date",
        holds(col("status") == LOAN_OVERDUE).alias("is_overdue"),
        "product_id",
        *(
            coalesce(feature_exprs[name], lit(0.0)).alias(name)
            for name in _FEATURE_COLUMNS
        ),
    )


def train_risk_model(features: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to a new directory. ``features`` must not be empty."""
    hasher = FeatureHasher(
        inputCols=["product_id", *_FEATURE_COLUMNS],
        categoricalCols=["product_id"],
        outputCol="features",
        numFeatures=1024,
    )
    regression = LogisticRegression(
        regParam=0.02, maxIter=30, tol=1e-4, family="binomial"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    labelled = features.select(
        "*", col("is_overdue").cast(DOUBLE).alias("label", metadata=label_metadata)
    )
    Pipeline(stages=[hasher, regression]).fit(labelled).save(model_path)


def score_loans(features: DataFrame, model_path: str) -> DataFrame:
    """Score ``features`` with the saved model, adding the predicted overdue probability as ``risk``."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("risk")
    )


def area_under_roc(scored: DataFrame) -> float:
    """Compute the ROC AUC of ``risk`` against ``is_overdue``: 0.5 is chance and 1 is perfect."""
    labelled = scored.select("risk", col("is_overdue").cast(DOUBLE).alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
