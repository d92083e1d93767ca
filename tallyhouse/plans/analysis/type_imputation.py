"""Imputation of posting types from description and amount.

The model is a lookup table with backoff. Each posting maps to increasingly specific contexts, from a global
default to its description phrase and amount bucket. The model stores the most frequent label of each context
with enough labelled postings, and a prediction uses the most specific context available.
Training is one aggregation and prediction is a few lookup joins, so both scale with the number of postings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    lit,
    log10,
    min_by,
    posexplode,
    regexp_replace,
    signum,
    struct,
    substring_index,
    xxhash64,
)

from tallyhouse.functions.text import normalize_code
from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.plans.ledger import POSTING_ID
from tallyhouse.schemas import BIGINT, DOUBLE, INT, TEXT, build_schema
from tallyhouse.sources.inputs import POSTINGS
from tallyhouse.sources.table import Table

MIN_SUPPORT = 30

_BANDS_PER_DECADE = 2


def get_model_table(spark: SparkSession, path: str) -> Table:
    """Return the model table, with one prediction per specificity level and hashed context."""
    return Table(
        spark,
        path,
        build_schema(level=INT, context=BIGINT, predicted_type=TEXT, confidence=DOUBLE),
    )


def label_postings(postings: DataFrame) -> DataFrame:
    """Return the latest postings with their normalized type as ``known_type`` (null if missing)."""
    return POSTINGS.latest(postings).select(
        POSTING_ID,
        "transaction_date",
        "description",
        "amount",
        normalize_code("transaction_type").alias("known_type"),
    )


def _context_features() -> Column:
    """Build a posting's context hashes, least specific first. Digits are document numbers and do not predict the type."""
    first_word = substring_index("description", " ", 1)
    phrase = regexp_replace("description", "[0-9]+", "")
    amount_bucket = signum("amount") * ceil(
        _BANDS_PER_DECADE * log10(F.abs("amount") + 1)
    )
    return array(
        lit(0).cast(BIGINT),
        xxhash64(first_word),
        xxhash64(first_word, phrase),
        xxhash64(first_word, phrase, amount_bucket),
    )


_MIN_SUPPORT_BY_LEVEL = (1, 1, MIN_SUPPORT, MIN_SUPPORT)


def train_type_model(training: DataFrame, model: Table) -> None:
    """Train on labelled postings and overwrite the model table. Ties go to the smallest label."""
    label_counts = (
        training.select(
            "known_type", posexplode(_context_features()).alias("level", "context")
        )
        .groupBy("level", "context", "known_type")
        .count()
    )
    support = F.sum("count")
    top_labels = label_counts.groupBy("level", "context").agg(
        min_by("known_type", struct(-col("count"), "known_type")).alias(
            "predicted_type"
        ),
        ((F.max("count") + 1) / (support + 2)).alias("confidence"),
        support.alias("support"),
    )
    model.replace(
        top_labels.where(
            col("support") >= lit(list(_MIN_SUPPORT_BY_LEVEL))[col("level")]
        )
    )


def predict_types(postings: DataFrame, model: Table) -> DataFrame:
    """Return each posting's ``known_type`` with the model's ``predicted_type`` and ``confidence``."""
    levels = range(len(_MIN_SUPPORT_BY_LEVEL))

    def read_model_level(level: int) -> DataFrame:
        prediction = struct("predicted_type", "confidence").alias(f"decision_{level}")
        return (
            model.read()
            .where(col("level") == level)
            .select(col("context").alias(f"context_{level}"), prediction)
        )

    features = postings.select(
        POSTING_ID,
        "known_type",
        *(_context_features()[i].alias(f"context_{i}") for i in levels),
    )
    predictions = features.withColumn(
        "decision_0", read_model_level(0).select("decision_0").scalar()
    )
    # A few common phrases cover most postings, so the context join keys are heavily skewed.
    for level in levels[1:]:
        predictions = lookup_join(
            predictions,
            read_model_level(level),
            f"context_{level}",
            salting=Salting(features, POSTING_ID),
        )
    most_specific = coalesce(*(f"decision_{level}" for level in reversed(levels)))
    return predictions.withColumn("decision", most_specific).select(
        POSTING_ID, "known_type", "decision.*"
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled postings predicted correctly, or None if there are no labelled postings."""
    return predictions.agg(
        avg((col("predicted_type") == col("known_type")).cast(DOUBLE))
    ).first()[0]
