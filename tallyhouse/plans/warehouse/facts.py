"""Load postings into the fact table, resolving account and type to surrogate keys.

The loads differ in which postings they select. All of them use a posting's latest visible version, never
update an existing fact row, and quarantine postings that cannot be loaded.
"""

from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.columns import holds
from tallyhouse.functions.times import EPOCH, truncate_to_date, timestamp_literal
from tallyhouse.operators.filters import changed_since, since, within_trailing_years
from tallyhouse.operators.joins import (
    Salting,
    fetch_rows_by_keys,
    lookup_join,
    anti_join_deduplicated,
)
from tallyhouse.plans.ledger import POSTING_ID
from tallyhouse.plans.warehouse import quarantine
from tallyhouse.plans.warehouse.dimensions import load_dimension, merge_members
from tallyhouse.plans.warehouse.model import (
    ACCOUNT_DIMENSION,
    CORE,
    TYPE_DIMENSION,
    Warehouse,
)
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources import versions
from tallyhouse.sources.inputs import POSTINGS
from tallyhouse.sources.versions import Versions

FACT_WATERMARK = "fact_transactions"
INITIAL_YEARS = 2

# Quarantine metadata keys: the run up to which every posting is loaded or quarantined, and the quarantined count.
_COMPLETE_UNTIL = "complete_until"
_QUARANTINED_KEY = "held"


def load_fact_dimensions(
    warehouse: Warehouse, postings: DataFrame, accounts: DataFrame, run_at: datetime
) -> None:
    """Insert new members into the account and type dimensions referenced by the fact table."""
    run_concurrently(
        warehouse.spark,
        lambda load_args: load_dimension(warehouse, *load_args, run_at),
        [(ACCOUNT_DIMENSION, accounts), (TYPE_DIMENSION, postings)],
    )


def fill_fact_dimensions(
    warehouse: Warehouse, postings: DataFrame, accounts: DataFrame, run_at: datetime
) -> None:
    """Load the same dimensions as :func:`load_fact_dimensions` from all rows, regardless of arrival time."""
    run_concurrently(
        warehouse.spark,
        lambda load_args: merge_members(warehouse, *load_args, run_at),
        [(ACCOUNT_DIMENSION, accounts), (TYPE_DIMENSION, postings)],
    )


def resolve_keys(
    warehouse: Warehouse, postings: DataFrame, like: DataFrame
) -> DataFrame:
    """Add the account and type surrogate keys, and a ``skip_reason`` that is null if the posting can be loaded.

    ``like`` contains the versions the postings were selected from and is sampled to detect skewed join keys.

    Loads that share dimensions should run sequentially. Planning a lookup makes Spark invalidate any cache over that
    dimension that another thread is still populating, so its rows are computed twice.
    """
    resolved = postings
    for dimension in (ACCOUNT_DIMENSION, TYPE_DIMENSION):
        lookup = (
            warehouse.dimension(dimension)
            .read_for_lookup()
            .select(dimension.natural_key, dimension.surrogate_key)
        )
        resolved = lookup_join(
            resolved, lookup, dimension.natural_key, salting=Salting(like, POSTING_ID)
        )
    return resolved.withColumn(
        "skip_reason",
        when(col("transaction_date").isNull(), "no_date")
        .when(col("transaction_type").isNull(), "no_type")
        .when(col("analytic_account_key").isNull(), "unknown_account")
        .when(col("transaction_type_key").isNull(), "unknown_type"),
    )


def filter_loadable_postings(resolved: DataFrame) -> DataFrame:
    """Return the resolved postings with no skip reason, truncating ``transaction_date`` to a date."""
    loadable = resolved.where(col("skip_reason").isNull()).drop("skip_reason")
    return loadable.withColumn("transaction_date", truncate_to_date("transaction_date"))


def get_changed_versions(
    postings: Versions, watermark: datetime, run_at: datetime
) -> AbstractContextManager[DataFrame]:
    """Provide a load's batch: the visible versions created or updated since the watermark, without descriptions."""
    return _materialize_if_incremental(
        versions.changes(postings, watermark, run_at).drop("description"),
        is_first=watermark <= EPOCH,
    )


def get_latest_changed_since(
    postings: Versions,
    watermark: datetime,
    run_at: datetime,
    batch: DataFrame | None = None,
) -> DataFrame:
    """Return the postings whose latest visible version was created or updated since the watermark.

    A version that passes the filter only on its creation time can be superseded by one that fails it, so the other
    versions of those postings are also fetched. These postings are new, so their ids fall in a narrow range. An
    initial load has no history to skip, so it ranks all versions in one pass instead.

    Pass the result of :func:`get_changed_versions` as ``batch`` to reuse it; the output then has the same columns.
    """
    is_changed = changed_since(watermark)
    candidates = (
        versions.changes(postings, watermark, run_at) if batch is None else batch
    )
    visible = versions.filter_visible_versions(postings, run_at).select(
        *candidates.columns
    )
    if watermark <= EPOCH:
        return POSTINGS.latest(visible).where(is_changed)
    created_only = candidates.where(~holds(since("updated_at", watermark)))
    other_versions = fetch_rows_by_keys(
        visible.where(~holds(is_changed)), created_only, POSTING_ID
    )
    return POSTINGS.latest(candidates.unionByName(other_versions)).where(is_changed)


def get_latest_in_window(
    postings: DataFrame, today: date, years: int = INITIAL_YEARS
) -> DataFrame:
    """Return each posting's latest version if its date is within the trailing ``years``, in the future, or null."""
    return POSTINGS.latest(postings).where(
        within_trailing_years(today, years) | col("transaction_date").isNull()
    )


def load_initial_facts(
    warehouse: Warehouse,
    postings: DataFrame,
    accounts: DataFrame,
    today: date,
    years: int = INITIAL_YEARS,
    *,
    validate: bool = False,
) -> RowCounts:
    """Populate both dimensions and overwrite the fact table with the postings of the trailing ``years``.

    The initial load reads all source rows regardless of arrival time. It sets the watermark so that the next
    :func:`load_changed_facts` does not backfill the excluded years. With ``validate``, it first checks that
    each attempted posting is stored in either the fact table or the quarantine, but not both.
    """
    run_at = datetime.combine(today, time.min)
    fill_fact_dimensions(warehouse, postings, accounts, run_at)
    candidates = get_latest_in_window(postings, today, years).drop("description")
    with cached(resolve_keys(warehouse, candidates, postings)) as resolved:
        inserted = warehouse.fact_transactions.replace(
            _build_fact_rows(resolved, run_at)
        )
        skipped = warehouse.skipped_postings.replace(
            _skipped_rows(resolved, run_at), {_COMPLETE_UNTIL: None}
        )
        if validate:
            quarantine.validate_loaded_or_quarantined(
                warehouse, resolved, quarantine.get_skipped_postings(warehouse, run_at)
            )
    warehouse.watermarks(CORE).advance([FACT_WATERMARK], run_at)
    return log_outcome(
        warehouse.fact_transactions.path, RowCounts(inserted=inserted, skipped=skipped)
    )


def load_changed_facts(
    warehouse: Warehouse,
    postings: Versions,
    run_at: datetime,
    *,
    only_new: bool = True,
    validate: bool = False,
) -> RowCounts:
    """Append the postings changed since the fact table's watermark, then advance the watermark.

    A skipped posting is retried only if it changes again. With ``only_new=False``, a corrected posting is
    appended alongside its loaded version. With ``validate``, the watermark advances only if each attempted posting
    is stored exactly once, in either the fact table or this run's quarantine entries.
    """
    fact_table = warehouse.fact_transactions
    quarantine_table = warehouse.skipped_postings
    watermarks = warehouse.watermarks(CORE)
    watermark = watermarks.get(FACT_WATERMARK)
    inserted = skipped = 0
    with (
        get_changed_versions(postings, watermark, run_at) as batch,
        cached(
            get_latest_changed_since(postings, watermark, run_at, batch)
        ) as attempted,
        cached(
            resolve_keys(
                warehouse,
                (
                    _exclude_loaded_postings(warehouse, attempted, attempted)
                    if only_new
                    else attempted
                ),
                attempted,
            )
        ) as resolved,
    ):
        if fact_table.awaits(run_at):
            inserted = fact_table.append(
                _build_fact_rows(resolved, run_at), fact_table.run_note(run_at)
            )
        if quarantine_table.awaits(run_at):
            rejected = _skipped_rows(resolved, run_at)
            retried = quarantine.filter_unreleased_entries(
                quarantine_table.fetch(attempted, POSTING_ID)
            )
            metadata = {**quarantine_table.run_note(run_at), _COMPLETE_UNTIL: None}
            quarantine_table.append(
                quarantine.with_release_entries(rejected, retried, run_at), metadata
            )
            skipped = rejected.count()
        if validate:
            quarantine.validate_loaded_or_quarantined(
                warehouse, attempted, quarantine.get_skipped_postings(warehouse, run_at)
            )
    watermarks.advance([FACT_WATERMARK], run_at)
    return log_outcome(fact_table.path, RowCounts(inserted=inserted, skipped=skipped))


def load_missing_facts(
    warehouse: Warehouse, staged: Versions, run_at: datetime
) -> RowCounts:
    """Append every staged posting missing from the fact table, including previously skipped ones.

    A posting that is neither loaded nor quarantined must have arrived since the last run, and a quarantined one can
    only become loadable through a new version, account or type. Only those postings are therefore read, resolved and
    checked against the fact table. The quarantine is committed last and records the run time, so an interrupted run
    is safe to retry. ``skipped`` counts all postings in quarantine after the run.
    """
    fact_table = warehouse.fact_transactions
    quarantine_table = warehouse.skipped_postings
    previous_metadata = quarantine_table.notes
    last_run = previous_metadata.get(_COMPLETE_UNTIL) and datetime.fromisoformat(
        previous_metadata[_COMPLETE_UNTIL]
    )
    if last_run and last_run >= run_at:
        return log_outcome(
            fact_table.path, RowCounts(skipped=previous_metadata[_QUARANTINED_KEY])
        )
    columns = [
        name for name in POSTINGS.columns if name in quarantine_table.schema.names
    ]
    max_dimension_keys = quarantine.build_members_note(warehouse)
    with (
        _materialize_if_incremental(
            versions.arrivals(staged, last_run, run_at).select(*columns),
            is_first=not last_run,
        ) as arrivals,
        cached(quarantine.get_postings_to_retry(warehouse, arrivals)) as retried,
    ):
        pending = arrivals.unionByName(retried.select(*columns))
        candidates = _exclude_loaded_postings(
            warehouse, POSTINGS.latest(pending), pending
        )
        with cached(resolve_keys(warehouse, candidates, pending)) as resolved:
            inserted = fact_table.append(_build_fact_rows(resolved, run_at))
            rejected = _skipped_rows(resolved, run_at)
            quarantined_count = rejected.count() + (
                previous_metadata[_QUARANTINED_KEY] - retried.count() if last_run else 0
            )
            metadata = {
                **max_dimension_keys,
                _COMPLETE_UNTIL: run_at.isoformat(),
                _QUARANTINED_KEY: quarantined_count,
            }
            quarantine_table.append(
                quarantine.with_release_entries(rejected, retried, run_at), metadata
            )
    return log_outcome(
        fact_table.path, RowCounts(inserted=inserted, skipped=quarantined_count)
    )


def _materialize_if_incremental(
    rows: DataFrame, *, is_first: bool
) -> AbstractContextManager[DataFrame]:
    """Cache an incremental batch, since its keys are profiled and sampled several times.

    An initial batch contains the full history, so it is not cached.
    """
    return nullcontext(rows) if is_first else cached(rows)


def _exclude_loaded_postings(
    warehouse: Warehouse, candidates: DataFrame, candidate_versions: DataFrame
) -> DataFrame:
    return anti_join_deduplicated(
        candidates,
        warehouse.fact_transactions.fetch(candidate_versions, POSTING_ID),
        POSTING_ID,
    )


def _build_fact_rows(resolved: DataFrame, run_at: datetime) -> DataFrame:
    return filter_loadable_postings(resolved).withColumns(
        {"transaction_count": lit(1), "loaded_at": timestamp_literal(run_at)}
    )


def _skipped_rows(resolved: DataFrame, run_at: datetime) -> DataFrame:
    return resolved.where(col("skip_reason").isNotNull()).withColumn(
        "tried_at", timestamp_literal(run_at)
    )
