"""Row numbering and running totals, for small reports and for groups too large for one task."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.flags import pack_flags
from tradeloom.functions.parsing import to_integer
from tradeloom.functions.sql_text import format_literals, quote, values_hash
from tradeloom.operators.joins import join_on, lookup_join
from tradeloom.sources.scratch import materialize, pin_partitions
from tradeloom.sources.sizing import coalesce_for_aggregation

_TOP_K_LIMIT = 10_000


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running total of ``value_expr`` within each group, for groups of any size.

    A plain window sorts a whole group in one task. Instead, rows are range-partitioned evenly and each range is
    summed independently. A group that spans ranges is offset by its total from the preceding ones. ``order_by``
    should be unique within a group, as tied rows can't be split across ranges.
    """
    # Range bounds come from a sample, so materialize the rows to keep the bounds stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    range_keys = [*keys, "_range"]
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(F.expr(value_expr))
    if len(partitioned.inputFiles()) == 1:
        return partitioned.withColumn(output_col, total.over(running_window)).drop(
            "_range"
        )

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a range can continue from an earlier range, so there are fewer offsets than ranges.
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(total.alias("_weight"))
        .select(*range_keys, F.sum("_weight").over(offset_window).alias("_offset"))
        .filter("_offset IS NOT NULL")
    )
    return (
        join_on(partitioned, F.broadcast(offsets), range_keys, "left", null_safe=True)
        .withColumn(
            output_col, total.over(running_window) + F.expr("coalesce(_offset, 0)")
        )
        .drop("_range", "_offset")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``sort_position``, a consecutive 1-based row number per group or over the whole table, at any scale."""
    return add_running_total(df, keys, order_by, "1", "sort_position")


def sort_with_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort a table for writing and add a 0-based index. Unlike :func:`add_row_numbers`, this writes no scratch table.

    Ties are broken by a hash of the whole row, so the index depends only on the data and not on its partitioning.
    Rows are shuffled with their flags packed and without that hash, which doesn't compress.
    """
    packed, column_exprs = pack_flags(df)
    sort_keys = [F.expr(column_exprs[column]) for column in order_by]
    tie_breaker = F.expr(values_hash(column_exprs.values()))
    # Identical rows are interchangeable, so the input partition ID can safely spread them over several ranges.
    with_partition_id = packed.selectExpr("*", "spark_partition_id() AS _source")
    partitioned = pin_partitions(
        with_partition_id.repartitionByRange(*sort_keys, tie_breaker, "_source")
    )
    row_counts = dict(partitioned.groupBy(F.spark_partition_id()).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
    ]
    # The lower 33 bits of monotonically_increasing_id() hold the row number within the partition.
    index_expr = f"array({format_literals(offsets)})[spark_partition_id()] + (monotonically_increasing_id() & {(1 << 33) - 1})"
    sorted_df = partitioned.withColumn("_hash", tie_breaker).sortWithinPartitions(
        *sort_keys, "_hash"
    )
    return sorted_df.selectExpr(
        f"{index_expr} AS {output_col}",
        *(f"{sql} AS {quote(column)}" for column, sql in column_exprs.items()),
    )


def rank_report(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report that has one row per category, and record the order as ``sort_position``."""
    return report.withColumn(
        "sort_position", F.row_number().over(Window.orderBy(*order_by))
    )


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their ``sort_position``. Each task emits only its local top ``k``."""
    return rank_report(df.orderBy(*order_by).limit(k), *order_by)


def sort_by_category(
    df: DataFrame, column: str, categories: Iterable[str]
) -> DataFrame:
    """Sort by position in ``categories``, recorded as ``sort_position``. Unlisted values get null and sort last."""
    position = F.expr(
        f"int(nullif(array_position(array({format_literals(categories)}), {quote(column)}), 0))"
    )
    return df.withColumn("sort_position", position).orderBy(
        F.asc_nulls_last("sort_position")
    )


def sort_numeric_ids(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Number each group's distinct string IDs in numeric order, or lexicographically if any is not an integer."""
    ids = materialize(
        df.withColumn("_number", F.expr(to_integer(quote(column)))), "ids"
    )
    non_numeric_ids = ids.filter("_number IS NULL")
    if keys:
        non_numeric_groups = (
            non_numeric_ids.select(*keys).distinct().withColumn("_as_text", F.lit(True))
        )
        ids = lookup_join(ids, non_numeric_groups, keys, null_safe=True)
    else:
        ids = ids.withColumn("_as_text", F.lit(not non_numeric_ids.isEmpty()))
    ids = ids.withColumn("_number", F.expr("if(_as_text, NULL, _number)")).drop(
        "_as_text"
    )
    return add_row_numbers(ids, ["_number", column], keys).drop("_number")


def select_rows_by_position(
    df: DataFrame, order_by: str, positions: Iterable[int]
) -> DataFrame:
    """Select rows by 0-based position, ordered by the unique column ``order_by``, and add their ``row_position``.

    Only that column is sorted. The few matching keys are then used to fetch the full rows with a pushed-down filter.
    """
    row_numbers = sorted({position + 1 for position in positions if position >= 0})
    limit = max(row_numbers, default=0)
    keys_df = df.select(order_by)
    numbered = (
        top_k(coalesce_for_aggregation(keys_df), limit, order_by)
        if limit <= _TOP_K_LIMIT
        else add_row_numbers(keys_df, [order_by])
    )
    matches = (
        numbered.filter(F.col("sort_position").isin(row_numbers))
        .select(order_by, "sort_position")
        .collect()
    )
    if not matches:
        return df.limit(0).selectExpr("bigint(NULL) AS row_position", "*")
    position_expr = f"map({format_literals(value for row in matches for value in row)})[{quote(order_by)}]"
    selected = df.filter(
        f"{quote(order_by)} IN ({format_literals(row[0] for row in matches)})"
    )
    return selected.selectExpr(f"bigint({position_expr}) - 1 AS row_position", "*")
