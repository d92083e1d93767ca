"""Test the operators against brute-force results, covering hot keys, null keys and ties."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id, when

from tallyhouse.operators import joins, ordered, skew
from tallyhouse.operators.components import link_to_smallest, find_connected_components
from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.operators.quantiles import (
    compute_lower_medians,
    percentile_of,
    value_distribution,
)
from tallyhouse.operators.rows import (
    align_to_schema,
    get_distinct_new_rows,
    get_latest_rows,
)
from tallyhouse.operators.temporal import as_of_join
from tallyhouse.schemas import BIGINT, TEXT, create_local_df, build_schema
from tallyhouse.session import session_settings
from tests.support import get_executed_plan, listed, work_done


def create_bigint_df(spark, column_names, rows):
    return create_local_df(
        spark, rows, build_schema(**dict.fromkeys(column_names.split(), BIGINT))
    )


@pytest.fixture(params=["whole", "sliced"])
def either_path(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed():
    rng = random.Random(1)
    keys = [1] * 150 + [None] * 60 + [rng.randrange(2, 60) for _ in range(150)]
    return [
        (key, step, rng.randrange(-20, 20))
        for step, key in enumerate(rng.sample(keys, len(keys)))
    ]


def group_values_by_key(rows):
    grouped = defaultdict(list)
    for key, step, value in rows:
        grouped[key].append((step, value))
    return grouped


def test_ordered_measures_match_brute_force(spark, skewed, either_path):
    df = create_bigint_df(spark, "key step value", skewed)
    annotated_df = ordered.OrderedGroups(df, ["key"], ["step"]).annotate(
        df,
        count=ordered.running_count(),
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
        rare=ordered.last_non_null(when(col("value") > 17, col("value"))),
        least=ordered.min_following("value"),
    )
    expected = []
    for group in group_values_by_key(skewed).values():
        values = [value for _, value in group]
        for index, (step, _) in enumerate(group):
            prefix, suffix = values[: index + 1], values[index + 1 :]
            last_match = next((value for value in reversed(prefix) if value > 17), None)
            lag_lead = [None, *values, None][index : index + 3 : 2]
            expected.append(
                (
                    step,
                    len(prefix),
                    sum(prefix),
                    sum(values),
                    *lag_lead,
                    last_match,
                    min(suffix, default=None),
                )
            )
    columns = [
        "step",
        "count",
        "so_far",
        "overall",
        "before.value",
        "after.value",
        "rare",
        "least",
    ]
    assert listed(annotated_df, *columns) == sorted(expected)


def test_ordered_measures_are_independent_of_skew_sample(spark, skewed, as_if_large):
    df = create_bigint_df(spark, "key step value", skewed)
    biased_df = create_bigint_df(
        spark, "key step", [(key, step) for key in (1, 5) for step in range(100, 140)]
    )
    baseline_result, biased_result = (
        listed(
            ordered.OrderedGroups(sample_df, ["key"], ["step"]).annotate(
                df, n=ordered.running_sum("value")
            )
        )
        for sample_df in (df, biased_df)
    )
    assert baseline_result == biased_result


def test_hot_key_is_split_into_small_slices_despite_tied_timestamps(spark):
    key = when(col("id") < 200_000, -1).otherwise(col("id"))
    df = spark.range(600_000).select(key.alias("key"), lit(0).alias("time"), "id")
    slice_counts_df = (
        skew.Slicing.find(df, ["key"], ["time", "id"])
        .numbered(df, "slice")
        .groupBy("slice")
        .count()
    )
    slice_sizes = {row["slice"]: row["count"] for row in slice_counts_df.collect()}
    assert slice_sizes.pop(None) == 400_000
    assert max(slice_sizes.values()) < skew.DEFAULT_HOT_KEY_ROWS


def test_quantiles_match_brute_force(spark, skewed, either_path):
    df = create_bigint_df(spark, "key step value", skewed)
    sorted_values = {
        key: sorted(value for _, value in group)
        for key, group in group_values_by_key(skewed).items()
    }
    medians = dict(
        listed(compute_lower_medians(df, ["key"], "value", "step"), "key", "median")
    )
    assert medians == {
        key: values[(len(values) - 1) // 2] for key, values in sorted_values.items()
    }
    p90_df = (
        value_distribution(df, ["key"], "value")
        .groupBy("key")
        .agg(percentile_of("value", 90))
    )
    assert dict(listed(p90_df)) == {
        key: values[(9 * len(values) - 1) // 10]
        for key, values in sorted_values.items()
    }


def test_as_of_join_matches_brute_force(spark, skewed, either_path):
    states = [row for row in skewed[::3] if row[0] is not None]
    events = [(key, step) for key, step, _ in skewed] + [(1, None)]
    joined_df = as_of_join(
        create_bigint_df(spark, "key at", events),
        create_bigint_df(spark, "key valid_from value", states),
        "key",
        "at",
    )
    for key, event_time, value in (
        actual := listed(joined_df, "key", "at", "state.value")
    ):
        candidates = [
            v
            for k, start, v in states
            if k == key and event_time is not None and start <= event_time
        ]
        assert value == (candidates[-1] if candidates else None)
    assert len(actual) == len(events)


def test_surrogate_keys_continue_without_gaps_in_code_point_order(spark, either_path):
    names = [
        "",
        " b",
        "Z",
        "a",
        "я",
        "\uffee",
        "😀",
        *(f"n{number}" for number in range(200)),
    ]
    members_df = create_local_df(
        spark, [(name,) for name in [None, *names]], build_schema(name=TEXT)
    ).repartition(5)
    keyed_df = with_surrogate_keys(members_df, "name", "key", last_key=7)
    assert listed(keyed_df, "key", "name") == [
        (None, None),
        *enumerate(sorted(names), start=8),
    ]


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain_nodes = random.Random(2).sample(range(300), 300)
    chain_links = [
        (link, node) for link in range(299) for node in chain_nodes[link : link + 2]
    ]
    star_links = [(-1, node) for node in range(1000, 1200)]
    edges_df = link_to_smallest(
        create_bigint_df(spark, "link member", chain_links + star_links),
        "link",
        "member",
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    assert listed(find_connected_components(edges_df)) == expected


@pytest.mark.parametrize(
    ("known", "plain", "null_aware"),
    [([1], [2], [2]), ([1, None], [2], []), ([], [1, 2], [None, 1, 2])],
)
def test_anti_join_with_nulls(spark, known, plain, null_aware):
    left_df, right_df = (
        create_bigint_df(spark, "key", [(key,) for key in keys])
        for keys in ([1, 2, None], known)
    )
    assert listed(joins.anti_join(left_df, right_df, "key")) == [
        (key,) for key in plain
    ]
    assert listed(joins.anti_join(left_df, right_df, "key", null_aware=True)) == [
        (key,) for key in null_aware
    ]


def test_lookup_join_splits_hot_key_between_deduplication_and_aggregation(
    spark, as_if_large
):
    df = spark.range(0, 60_000, numPartitions=8).select(
        greatest(col("id"), lit(50_000)).alias("key"), "id"
    )
    lookup_df = get_latest_rows(
        spark.range(60_000).select(col("id").alias("key"), col("id").alias("v")),
        ["key"],
        ["v"],
    )
    small_partition_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, small_partition_settings):
        plain_join_plan, lookup_join_plan = (
            get_executed_plan(joined_df.groupBy("key").agg(F.sum("id"), F.max("v")))
            for joined_df in (
                df.join(lookup_df, "key", "left"),
                joins.lookup_join(df, lookup_df, "key"),
            )
        )
    assert "skew=true" not in plain_join_plan
    assert "skew=true" in lookup_join_plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    df = create_bigint_df(spark, "key step value", skewed)
    lookup_df = create_bigint_df(
        spark,
        "key label",
        [(1, 10), (1, 11), (None, 12), *((key, key) for key in range(30, 70))],
    )
    salted_df = joins.lookup_join(
        df, lookup_df, "key", how=how, salting=joins.Salting(df, "step")
    )
    assert listed(salted_df) == listed(df.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_without_adaptive_execution(spark, as_if_large):
    df = spark.range(9000).withColumn("key", greatest(col("id"), lit(6000)))
    lookup_df = spark.range(9000).toDF("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(
            df, lookup_df, "key", how="inner", salting=joins.Salting(df, "id")
        )
        assert (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 2000
        )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_keys_are_broadcast_only_within_size_limit(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", limit)
    fetched_df = joins.fetch_rows_by_keys(
        spark.range(100),
        create_bigint_df(spark, "id", [(5,), (5,), (None,), (40,)]),
        "id",
    )
    assert listed(fetched_df) == [(5,), (40,)]
    assert ("BroadcastHashJoin [id" in get_executed_plan(fetched_df)) == bool(limit)


def test_fetch_filters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 0)
    with work_done(spark) as metrics:
        assert (
            len(
                joins.fetch_rows_by_keys(
                    spark.range(200_000), spark.range(0, 200_000, 100), "id"
                ).collect()
            )
            == 2000
        )
    assert metrics.shuffled < 10_000


@pytest.mark.parametrize("keys", [400_000, 1_000_000])
def test_large_batch_is_fetched_without_collecting_keys(spark, keys):
    with work_done(spark) as metrics:
        fetched_df = joins.fetch_rows_by_keys(
            spark.range(3 * keys), spark.range(0, 3 * keys, 3), "id"
        )
        assert tuple(fetched_df.agg(count("*"), F.max(col("id") % 3)).first()) == (
            keys,
            0,
        )
    assert metrics.sent < 3 * keys


def test_large_batch_filter_transfers_about_one_byte_per_key(spark):
    num_keys = 3_000_000
    with work_done(spark) as metrics:
        fetched_df = joins.fetch_rows_by_keys(
            spark.range(0, 2 * num_keys, 1, 4), spark.range(0, 2 * num_keys, 2, 4), "id"
        )
        assert tuple(fetched_df.agg(count("*"), F.max(col("id") % 2)).first()) == (
            num_keys,
            0,
        )
    assert metrics.sent < 1.4 * num_keys


def test_keys_beyond_stored_range_do_not_count_toward_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 1000)
    fetched_df = joins.fetch_rows_by_keys(
        spark.range(100), spark.range(98, 10_000), "id"
    )
    assert listed(fetched_df) == [(98,), (99,)]
    assert "BroadcastHashJoin" in get_executed_plan(fetched_df)
    assert joins.fetch_rows_by_keys(
        spark.range(100), spark.range(100, 10_000), "id"
    ).isEmpty()


def test_latest_rows_are_selected_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") > 5)
    assert "row_number(), 1, Partial" in get_executed_plan(
        get_latest_rows(df, ["key"], ["id"])
    )


def test_distinct_new_rows_treats_nulls_as_equal(spark):
    df = create_bigint_df(spark, "a b", [(1, None), (1, None), (None, 1), (2, 2)])
    assert listed(
        get_distinct_new_rows(df, create_bigint_df(spark, "a b", [(None, 1), (9, 9)]))
    ) == [(1, None), (2, 2)]


def test_align_to_schema_applies_defaults_to_missing_columns_only(spark):
    schema = build_schema(a=BIGINT, b=BIGINT, c=BIGINT, d=BIGINT)
    defaults = {"b": lit(8), "c": lit(9)}
    assert listed(
        align_to_schema(create_bigint_df(spark, "b a", [(None, 1)]), schema, defaults)
    ) == [(1, None, 9, None)]
    with pytest.raises(ValueError, match="no column named e"):
        align_to_schema(create_bigint_df(spark, "a e", []), schema, defaults)
