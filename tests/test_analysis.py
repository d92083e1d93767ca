"""Tests for the analysis plans. All company names, addresses and emails are fictional."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import isnotnull, lit

from tallyhouse.plans.analysis import (
    anomalies,
    forecast,
    name_matching,
    queries,
    type_imputation,
)
from tallyhouse.plans.analysis.duplicates import master_ids
from tallyhouse.plans.analysis.name_matching import suggest_matches
from tallyhouse.plans.quality.cleansing import registration_number
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    BRANCH_ORGANIZATIONS,
    ORGANIZATIONS,
    POSTINGS,
    read_sources,
)
from tests.support import (
    make_account,
    at,
    day,
    get_executed_plan,
    create_source_df,
    listed,
    make_organization,
    posting,
    work_done,
    write_tables,
)


def test_long_chain_of_duplicate_postings_resolves_to_one_original(spark, as_if_large):
    start = at("2024-01-01")
    chain = [posting(i, start + timedelta(seconds=600 * i)) for i in range(200)]
    outside_window = posting(200, start + timedelta(seconds=600 * 200, microseconds=1))
    duplicates_df = anomalies.find_duplicate_postings(
        create_source_df(spark, POSTINGS, *chain, outside_window)
    )
    assert listed(duplicates_df, "transaction_id", "previous_id", "original_id") == [
        (n, n - 1, 0) for n in range(1, 200)
    ]


def test_names_match_across_legal_form_script_and_typos(spark):
    rows = [
        make_organization(
            1,
            "ООО «Жёлтый Хутор»",
            address="г. Цветск, ул. Южная, д. 11",
            contact_info="a@test.example",
        ),
        make_organization(
            2, "Khutor Zhyoltyy Trading Ltd", address="Tsvetsk,\nYuzhnaya 11"
        ),
        make_organization(
            3, " ЖЕЛТЫЙ\u00a0ХУТОР, АО", address="г. Цветск, ул. Южная, д. 1"
        ),
        make_organization(
            4, "Артель Жёлтый Хутар", address="г. Цветск, ул. Южная, д. 11"
        ),
        make_organization(5, "Жёлтый Хутор", contact_info="A@test.example"),
        make_organization(
            6, "ООО «Синий Берег»", address="г. Цветск, ул. Южная, д. 11"
        ),
        make_organization(7, "ООО"),
        make_organization(8, "ООО"),
        make_organization(9, None),
        make_organization(None, "Жёлтый Хутор"),
    ]
    assert listed(
        suggest_matches(create_source_df(spark, ORGANIZATIONS, *rows)),
        "organization_id",
        "match_id",
        "evidence",
    ) == [
        (2, 1, "same_name_and_address"),
        (4, 1, "similar_name_same_address"),
    ]


def matches(spark, *entries):
    rows = [
        make_organization(org_id, name, address=address)
        for org_id, (name, address) in enumerate(entries, start=1)
    ]
    return listed(
        suggest_matches(create_source_df(spark, ORGANIZATIONS, *rows)),
        "organization_id",
        "match_id",
        "evidence",
    )


def test_address_disambiguates_organizations_with_same_name(spark):
    assert matches(
        spark,
        ("Ромашка", "г. Омск, ул. Морская, д. 9"),
        ("Ромашка", "г. Сочи, ул. Морская, д. 9"),
        ("Romashka", "Morskaya 9, Sochi"),
        ("Romashka LLC", "9 Mosrkaya Street, office 12, Sochi"),
        ("Ромашка", None),
        ("ООО Вектор", "Тверь, Лесная 1"),
        ("Общество с ограниченной ответственностью Вектор", "Тверь, Лесная 1"),
        ("Vektor", " "),
    ) == [
        (3, 2, "same_name_and_address"),
        (4, 2, "same_name_similar_address"),
        (7, 6, "same_name_and_address"),
        (8, 6, "same_name_no_address"),
    ]


def test_fuzzy_variants_are_generated_once_per_distinct_key(spark, monkeypatch):
    monkeypatch.setattr(name_matching, "_FORMS_PER_TASK", 4, raising=False)
    duplicates = [("Северная Звезда", "Новгород, Набережная 12")] * 1000
    with work_done(spark) as metrics:
        actual = matches(
            spark, ("Северная Звезда", "Новгород, Набрежная 12"), *duplicates
        )
    fuzzy_matches = [
        (org_id, 1, "same_name_similar_address") for org_id in range(2, 1002)
    ]
    assert actual == sorted(
        fuzzy_matches
        + [(org_id, 2, "same_name_and_address") for org_id in range(3, 1002)]
    )
    assert metrics.wrote < 10 * len(duplicates)


def test_precision_and_recall_with_masked_identifiers(spark, data_root):
    registered_df, branch_df = read_sources(
        spark, f"{data_root}/sf0.1", ORGANIZATIONS, BRANCH_ORGANIZATIONS
    )
    organizations_df = registered_df.unionByName(branch_df, allowMissingColumns=True)
    identified_df = organizations_df.where(
        isnotnull(registration_number("registration_number"))
    ).select("organization_id")
    ground_truth = dict(
        listed(
            master_ids(organizations_df).join(
                identified_df, "organization_id", "left_semi"
            )
        )
    )
    masked_df = organizations_df.withColumns(
        dict.fromkeys(["registration_number", "contact_info"], lit(""))
    )
    cluster_by_id = {}
    for pair in listed(suggest_matches(masked_df), "organization_id", "match_id"):
        merged_cluster = frozenset().union(
            *(cluster_by_id.get(org_id, [org_id]) for org_id in pair)
        )
        cluster_by_id |= dict.fromkeys(merged_cluster, merged_cluster)

    def count_matching_pairs(key_fn):
        return sum(
            size * (size - 1) // 2
            for size in Counter(map(key_fn, ground_truth)).values()
        )

    true_positives = count_matching_pairs(
        lambda org_id: (ground_truth[org_id], cluster_by_id.get(org_id, org_id))
    )
    assert (
        true_positives
        / count_matching_pairs(lambda org_id: cluster_by_id.get(org_id, org_id))
        > 0.98
    )
    assert true_positives / count_matching_pairs(ground_truth.get) > 0.75


def test_type_prediction_avoids_nested_loop_join_and_salts_common_phrases(
    spark, tmp_path, as_if_large
):
    postings_df = type_imputation.label_postings(
        create_source_df(spark, POSTINGS, *map(posting, range(100)))
    )
    model = type_imputation.get_model_table(spark, str(tmp_path))
    type_imputation.train_type_model(postings_df, model)
    plan = get_executed_plan(type_imputation.predict_types(postings_df, model))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert plan.count("Generate explode(sequence") == 3


def test_type_prediction_outperforms_first_word_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    postings = (
        type_imputation.label_postings(POSTINGS.read(spark, data_dir))
        .toArrow()
        .to_pandas()
    )
    postings["word"] = postings.description.str.split(" ").str[0]
    training = postings[
        (postings.transaction_date < "2025-01-01") & postings.known_type.notna()
    ]
    predictions = queries.posting_type_imputation(spark, data_dir).toArrow().to_pandas()
    assert len(predictions) == len(postings) - len(training)
    assert predictions.confidence.between(0, 1).all()
    held_out = predictions.dropna(subset="known_type").merge(postings)
    baseline_predictions = held_out.word.map(
        training.groupby("word").known_type.agg(lambda labels: labels.mode()[0])
    )
    baseline_accuracy = (
        baseline_predictions.fillna(training.known_type.mode()[0])
        == held_out.known_type
    ).mean()
    assert (held_out.predicted_type == held_out.known_type).mean() > baseline_accuracy


@pytest.mark.parametrize(
    "training", [[], [posting(1, "2024-12-31", transaction_type=" FEE")]]
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, training):
    held_out = [
        posting(posting_id, "2025-01-01", transaction_type="new")
        for posting_id in range(2, 50)
    ]
    predictions_df = queries.posting_type_imputation(
        spark, write_tables(tmp_path, postings=training + held_out)
    )
    assert listed(predictions_df, "predicted_type") == [
        ("fee" if training else None,)
    ] * len(held_out)


def test_forecast_outperforms_prior_year_monthly_average(spark, data_root):
    monthly_df = forecast.compute_monthly_turnover(
        *read_sources(spark, f"{data_root}/sf0.1", POSTINGS, ANALYTIC_ACCOUNTS)
    )
    errors = forecast.compute_forecast_errors(
        forecast.forecast_turnover(monthly_df, queries.TRAINING_CUTOFF)
    )
    assert errors.forecast < errors.baseline


def test_forecast_ignores_outliers_and_data_after_cutoff(spark):
    history = [
        posting(month, f"2024-{month:02d}-10", 10_000 if month == 5 else -100)
        for month in range(1, 13)
    ]
    postings_df = create_source_df(
        spark, POSTINGS, *history, posting(99, "2025-01-10", 777)
    )
    monthly_df = forecast.compute_monthly_turnover(
        postings_df, create_source_df(spark, ANALYTIC_ACCOUNTS, make_account("A"))
    )
    result_df = forecast.forecast_turnover(monthly_df, day("2025-01-01"), months=2)
    assert listed(result_df, "actual_turnover", "forecast_turnover") == [
        (0, 100.0),
        (777, 100.0),
    ]
