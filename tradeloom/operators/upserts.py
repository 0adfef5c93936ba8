"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeloom.functions.sql_text import quote
from tradeloom.operators.joins import join_on, lookup_join
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import is_auto_broadcastable


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. Each task shuffles only its own top row per key."""
    order_clause = ", ".join(f"{quote(name)} DESC" for name in order_by)
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY {order_clause})"
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def replaced_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``changes`` that already exist in ``target``. Only the key columns are read."""
    matched_keys = lookup_join(
        target.select(*keys), changes.select(*keys), keys, "left_semi", null_safe=True
    )
    return matched_keys.distinct()


def get_unchanged_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` whose key is not in ``changes``.

    Most changes are inserts. If their keys are too large to broadcast, they are first filtered to those that exist in
    ``target``, which usually avoids shuffling full rows.
    """
    changed_keys = changes.select(*keys)
    if not is_auto_broadcastable(changed_keys):
        changed_keys = materialize(
            replaced_keys(target, changes, keys), "replaced-keys"
        )
    return lookup_join(target, changed_keys, keys, "left_anti", null_safe=True)


def upsert_with_action(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes``, which must have unique keys, and set ``merge_action`` to kept, updated or inserted."""
    updated_keys = replaced_keys(target, changes, keys).selectExpr(
        "*", "'updated' AS merge_action"
    )
    upserted = join_on(changes, updated_keys, keys, "left", null_safe=True).fillna(
        "inserted", ["merge_action"]
    )
    return (
        get_unchanged_rows(target, changes, keys)
        .selectExpr("*", "'kept' AS merge_action")
        .unionByName(upserted)
    )
