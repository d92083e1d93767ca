"""Fuzzy matching by name and address for organizations that share no identifier.

Records that agree on both, allowing for one typo, form a block, and each is matched to the block's oldest company.
All members of a block match, so a block of any size yields one row per member rather than all pairs. Organizations
with the same name but different addresses are not matched. Name-only matching applies only to records without an
address, and only if the name is not known to belong to more than one company.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import Salting, lookup_join, semi_join
from tallyhouse.operators.rows import union_by_name, get_top_n_per_key
from tallyhouse.plans.analysis.duplicates import master_ids
from tallyhouse.plans.analysis.name_keys import address_key, name_key, deletion_variants
from tallyhouse.plans.ledger import ORGANIZATION
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.workspace import materialize

MATCH_SCORES = {
    "same_name_and_address": 1.0,
    "same_name_similar_address": 0.9,
    "similar_name_same_address": 0.8,
    "same_name_no_address": 0.5,
}

_MIN_FUZZY_KEY_LENGTH = 5
_FORMS_PER_TASK = 250_000
_MATCH_KEYS = ("name", "address")


def suggest_matches(organizations: DataFrame) -> DataFrame:
    """Return one row per organization and candidate match, with the strongest ``evidence`` and its ``score``.

    Historical names and addresses are included. Ids already linked by a shared identifier are excluded.
    """
    name_addresses = organizations.select(
        ORGANIZATION, "organization_name", "address"
    ).distinct()
    masters = materialize(master_ids(organizations), "master_ids")
    records = lookup_join(
        name_addresses,
        masters,
        ORGANIZATION,
        how="inner",
        salting=Salting(organizations, "address"),
    ).select(
        struct("master_id", ORGANIZATION, "organization_name").alias("member"),
        name_key("organization_name").alias("name"),
        address_key("address").alias("address"),
    )
    records = materialize(records, "name_keys").dropna(subset="name")
    address_matches = materialize(
        _find_matches_with_address(records.dropna(subset="address")), "name_matches"
    )
    score = create_map(*(lit(item) for pair in MATCH_SCORES.items() for item in pair))[
        col("evidence")
    ]
    scored_matches = address_matches.unionByName(
        _find_matches_without_address(records, address_matches)
    ).select(
        f"member.{ORGANIZATION}",
        "member.organization_name",
        col(f"match.{ORGANIZATION}").alias("match_id"),
        col("match.organization_name").alias("match_name"),
        "evidence",
        score.alias("score"),
    )
    order_by = [desc("score"), asc("organization_name"), asc("match_name")]
    return get_top_n_per_key(
        scored_matches, [ORGANIZATION, "match_id"], order_by, 1
    ).drop("place")


def _find_matches_with_address(records: DataFrame) -> DataFrame:
    """Match records that have an address. Equal keys have equal matches, so each distinct key pair is matched once."""
    distinct_keys = materialize(
        records.groupBy(*_MATCH_KEYS).agg(F.min("member").alias("match")),
        "distinct_keys",
    )
    by_evidence = {
        "same_name_and_address": distinct_keys,
        "same_name_similar_address": _find_fuzzy_matches(
            distinct_keys, "address", exact="name"
        ),
        "similar_name_same_address": _find_fuzzy_matches(
            distinct_keys, "name", exact="address"
        ),
    }
    matches = materialize(
        union_by_name(
            df.withColumn("evidence", lit(name)) for name, df in by_evidence.items()
        ),
        "blocks",
    )
    return _filter_cross_company_pairs(
        lookup_join(
            records,
            matches,
            *_MATCH_KEYS,
            how="inner",
            salting=Salting(records, "member"),
        )
    )


def _find_fuzzy_matches(distinct_keys: DataFrame, fuzzy: str, exact: str) -> DataFrame:
    """Return each key pair with the oldest ``match`` per deletion variant of its ``fuzzy`` key, excluding self-matches.

    Only keys one character apart share a variant, so blocks stay small. The partition count scales with the variant count.
    """
    eligible = distinct_keys.where(length(fuzzy) >= _MIN_FUZZY_KEY_LENGTH)
    shared_keys = eligible.groupBy(exact).count().where(col("count") > 1)
    candidates = materialize(
        semi_join(eligible, shared_keys, exact, Salting(distinct_keys, fuzzy)),
        "neighbours",
    )
    variant_count = candidates.agg(F.sum(length(fuzzy) + 1)).first()[0] or 0
    num_partitions = max(
        shuffle_partitions(distinct_keys.sparkSession),
        variant_count // _FORMS_PER_TASK + 1,
    )
    variants = candidates.repartition(num_partitions, *_MATCH_KEYS).withColumn(
        "form", explode(deletion_variants(col(fuzzy)))
    )
    oldest = F.min("match").over(Window.partitionBy(exact, "form"))
    matched = variants.repartition(num_partitions, exact, "form").withColumn(
        "oldest", oldest
    )
    return (
        matched.where(col("oldest") < col("match"))
        .select(*_MATCH_KEYS, col("oldest").alias("match"))
        .distinct()
    )


def _find_matches_without_address(
    records: DataFrame, address_matches: DataFrame
) -> DataFrame:
    edges = address_matches.select(
        col("member.master_id").alias("node"), col("match.master_id").alias("parent")
    )
    records = records.withColumn("node", col("member.master_id"))
    with_components = lookup_join(
        records,
        find_connected_components(edges),
        "node",
        salting=Salting(records, "member"),
    )
    has_address = isnotnull("address")
    company_id = when(has_address, coalesce("parent", "node"))
    candidates = with_components.groupBy("name").agg(
        coalesce(F.min(when(has_address, col("member"))), F.min("member")).alias(
            "match"
        ),
        F.min(company_id).eqNullSafe(F.max(company_id)).alias("is_unambiguous"),
    )
    name_only = records.where(~has_address).withColumn(
        "evidence", lit("same_name_no_address")
    )
    salting = Salting(name_only, "member")
    return _filter_cross_company_pairs(
        lookup_join(
            name_only,
            candidates.where("is_unambiguous"),
            "name",
            how="inner",
            salting=salting,
        )
    )


def _filter_cross_company_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(col("member.master_id") != col("match.master_id")).select(
        "member", "match", "evidence"
    )
