"""Row-level change detection between a table's current and desired contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.functions.columns import any_of, differs, holds

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def pair_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    *,
    deletes: bool = False,
) -> DataFrame:
    """Return one row per source key with the key columns, ``action``, and the ``old`` and ``new`` rows as structs.

    Non-null keys must be unique in both inputs. With ``deletes``, target keys missing from the source are included.
    """
    old_df = target_df.select(*key_columns, struct(*target_df.columns).alias("old"))
    new_df = source_df.select(*key_columns, struct(*source_df.columns).alias("new"))
    action = (
        when(col("old").isNull(), INSERT)
        .when(col("new").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    joined_df = new_df.join(old_df, list(key_columns), "full" if deletes else "left")
    return joined_df.select(*key_columns, action.alias("action"), "old", "new")


def diff_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    *,
    compare: Sequence[str] | None = None,
    deletes: bool = False,
) -> DataFrame:
    """Return the result of :func:`pair_rows` without no-op updates, using null-safe comparison.

    Rows are compared on the ``compare`` columns, which default to all non-key columns of ``source_df``.
    """
    compare_columns = (
        [name for name in source_df.columns if name not in key_columns]
        if compare is None
        else compare
    )
    has_changed = any_of(
        differs(f"old.{name}", f"new.{name}") for name in compare_columns
    )
    return pair_rows(target_df, source_df, key_columns, deletes=deletes).where(
        (col("action") != UPDATE) | has_changed
    )


def new_is_not_older() -> Column:
    """Match paired rows where ``new`` was updated no earlier than ``old``, treating null as earliest."""
    old_updated_at = col("old.updated_at")
    return old_updated_at.isNull() | holds(col("new.updated_at") >= old_updated_at)


def build_updates(
    target_df: DataFrame, source_df: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Build updates that overwrite ``columns`` in matched target rows with the source values, including nulls."""
    matched_df = target_df.join(
        source_df.select(join_key, struct(*columns).alias("_source")), join_key
    )
    updated_columns = (
        col(f"_source.{name}" if name in columns else name).alias(name)
        for name in target_df.columns
    )
    return matched_df.select(
        join_key,
        lit(UPDATE).alias("action"),
        struct(*target_df.columns).alias("old"),
        struct(*updated_columns).alias("new"),
    )
