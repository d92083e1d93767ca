"""Entity resolution for organizations, based on shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from tallyhouse.functions.text import normalize_code
from tallyhouse.operators.components import link_to_smallest, find_connected_components
from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.plans.ledger import ORGANIZATION
from tallyhouse.plans.quality.cleansing import registration_number
from tallyhouse.sources.workspace import materialize


def master_ids(organizations: DataFrame) -> DataFrame:
    """Map each id to the smallest id transitively linked to it by shared registration numbers or email addresses.

    Historical versions are included, because an identifier that was later corrected still identifies the company.
    """
    versions = organizations.dropna(subset=ORGANIZATION)
    email = when(col("contact_info").contains("@"), normalize_code("contact_info"))
    identifier = explode(
        array(registration_number("registration_number"), email)
    ).alias("identifier")
    org_identifiers = versions.select(ORGANIZATION, identifier).dropna().distinct()
    components = find_connected_components(
        link_to_smallest(org_identifiers, "identifier", ORGANIZATION)
    )
    org_ids = versions.select(ORGANIZATION).distinct()
    id_mapping = org_ids.join(
        components.withColumnRenamed("node", ORGANIZATION), ORGANIZATION, "left"
    )
    return id_mapping.select(
        ORGANIZATION, coalesce("parent", ORGANIZATION).alias("master_id")
    )


def find_duplicate_groups(organizations: DataFrame) -> DataFrame:
    """Return the :func:`master_ids` mapping with the number of ids in each group."""
    id_mapping = materialize(master_ids(organizations), "master_ids")
    group_sizes = id_mapping.groupBy("master_id").agg(count("*").alias("group_size"))
    return lookup_join(
        id_mapping,
        group_sizes,
        "master_id",
        how="inner",
        salting=Salting(id_mapping, ORGANIZATION),
    )
