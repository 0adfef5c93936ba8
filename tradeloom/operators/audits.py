"""Table-level data quality checks for rows lost, duplicated or altered by joins, encoding or streaming."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.missing import nan_to_null
from tradeloom.functions.sql_text import literal, format_literals, quote, row_hash
from tradeloom.operators import integration
from tradeloom.operators.encoding import decode, encode
from tradeloom.operators.vocabulary import Vocabulary
from tradeloom.sources.tables import RawTables

# Number of checksum buckets used to compare tables, regardless of their size.
_CHECKSUM_BUCKETS = 1 << 12


def find_duplicate_keys(
    df: DataFrame, key: str = "transaction_id", sequence_column: str = "row_seq"
) -> DataFrame:
    """Report duplicate keys and the number of distinct row versions for each, without deduplicating.

    Only the key and a 64-bit digest of each row are shuffled. Digests are only compared within the same key.
    """
    versions = (
        nan_to_null(df.filter(f"{key} IS NOT NULL"))
        .withColumn(
            "_digest",
            F.expr(row_hash(name for name in df.columns if name != sequence_column)),
        )
        .groupBy(key, "_digest")
        .agg(
            F.expr("count(*) AS _rows"),
            F.expr(f"min({sequence_column}) AS _first"),
            F.expr(f"max({sequence_column}) AS _last"),
        )
    )
    key_stats = versions.groupBy(key).agg(
        F.expr("sum(_rows) AS row_count"),
        F.expr("count(*) AS version_count"),
        F.expr(f"min(_first) AS first_{sequence_column}"),
        F.expr(f"max(_last) AS last_{sequence_column}"),
    )
    return key_stats.filter("row_count > 1")


def count_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns, distinct transactions and null tickers at each pipeline stage."""
    counts = (
        df.selectExpr(
            f"{literal(stage)} AS stage",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            "count(DISTINCT transaction_id) AS transaction_count",
            "count(*) - count(stock_ticker) AS null_ticker_count",
        )
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)


def find_round_trip_mismatches(
    merged_df: DataFrame, vocabulary: Vocabulary, key: str = "transaction_id"
) -> DataFrame:
    """Find values that change after an encode/decode round trip with the given vocabulary.

    The original values are kept in a struct column on each row, so the comparison needs no join.
    """
    with_originals_df = merged_df.selectExpr("*", "struct(*) AS was")
    decoded_df = decode(encode(with_originals_df, vocabulary, unknown=None), vocabulary)
    mismatch_exprs = ", ".join(
        f"if({name} <=> was.{name}, NULL, struct({literal(name)} AS column_name, "
        f"string(was.{name}) AS value_before, string({name}) AS value_after))"
        for name in merged_df.columns
    )
    return (
        decoded_df.selectExpr(f"was.{key}", f"inline(array({mismatch_exprs}))")
        .filter("column_name IS NOT NULL")
        .groupBy(key, "column_name", "value_before", "value_after")
        .agg(F.expr("count(*) AS row_count"))
    )


def reconcile_rows(
    expected_df: DataFrame, actual_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return, per group, both tables' row counts and the number of missing and surplus rows in ``actual_df``.

    A modified row counts as both missing and surplus. Counting whole rows instead of joining on a key keeps the cost
    linear even with duplicate keys. Rows are bucketed by hash, and are only shuffled if their bucket's count or 128-bit
    checksum differs between the tables. Both inputs are scanned more than once, so they should be materialized.
    """
    columns = [quote(name) for name in expected_df.columns]
    combined_df = nan_to_null(expected_df).selectExpr(*columns, "true AS _expected")
    combined_df = combined_df.union(
        nan_to_null(actual_df).selectExpr(*columns, "false AS _expected")
    )
    hashed_df = combined_df.selectExpr(
        "*",
        *(f"{row_hash(expected_df.columns, seed)} AS _hash_{seed}" for seed in (0, 1)),
    )
    mismatch_expr = _bucket_mismatch_expr(hashed_df)
    count_exprs = F.expr("count_if(_expected) AS _wanted"), F.expr(
        "count_if(NOT _expected) AS _held"
    )
    matched_counts = (
        hashed_df.filter(f"NOT ({mismatch_expr})")
        .groupBy(*group_columns)
        .agg(*count_exprs)
    )
    row_counts = matched_counts.union(
        hashed_df.filter(mismatch_expr)
        .groupBy(*columns)
        .agg(*count_exprs)
        .select(*group_columns, "_wanted", "_held")
    )
    return row_counts.groupBy(*group_columns).agg(
        F.expr("sum(_wanted) AS expected_rows"),
        F.expr("sum(_held) AS found_rows"),
        F.expr("sum(greatest(_wanted - _held, 0)) AS missing_rows"),
        F.expr("sum(greatest(_held - _wanted, 0)) AS surplus_rows"),
    )


def _bucket_mismatch_expr(hashed_df: DataFrame) -> str:
    """Build a SQL predicate for rows in mismatched buckets. Hashes are summed in 32-bit halves to avoid overflow."""
    bucket_expr = f"(_hash_0 & {_CHECKSUM_BUCKETS - 1})"
    hash_halves = [
        f"(shiftright(_hash_{seed}, {shift}) & {(1 << 32) - 1})"
        for seed in (0, 1)
        for shift in (0, 32)
    ]
    mismatch_expr = " OR ".join(
        f"sum(if(_expected, {term}, -{term})) != 0" for term in ("1", *hash_halves)
    )
    bucket_checks = hashed_df.groupBy(F.expr(f"{bucket_expr} AS _bucket")).agg(
        F.expr(f"{mismatch_expr} AS _unequal")
    )
    mismatched_buckets = sorted(
        row[0] for row in bucket_checks.filter("_unequal").collect()
    )
    return (
        f"{bucket_expr} IN ({format_literals(mismatched_buckets)})"
        if mismatched_buckets
        else "false"
    )


def compute_join_coverage(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count fact rows with a null join key or zero, one or multiple matches. Both sides are pre-aggregated by key."""
    fact_counts = fact_df.groupBy(*keys).agg(F.expr("count(*) AS facts"))
    dimension_counts = dimension_df.groupBy(*keys).agg(F.expr("count(*) AS matches"))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    metrics = {
        "null_key_rows": f"if({has_null_key}, facts, 0)",
        "unmatched_rows": f"if(NOT ({has_null_key}) AND matches IS NULL, facts, 0)",
        "single_rows": "if(matches = 1, facts, 0)",
        "multiple_rows": "if(matches > 1, facts, 0)",
        "extra_rows": "facts * (matches - 1)",
    }
    sum_exprs = (
        f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items()
    )
    return fact_counts.join(dimension_counts, list(keys), "left").selectExpr(*sum_exprs)


def compute_integration_coverage(tables: RawTables) -> DataFrame:
    """Compute coverage for each of the four joins that build the merged table."""
    joins = {
        "customer": (tables.dim_customer, ["customer_id"]),
        "date": (integration.select_date_attributes(tables.dim_date), ["trade_date"]),
        "stock": (tables.dim_stock, ["stock_ticker"]),
        "price": (
            integration.build_price_lookup(tables.daily_trade_prices),
            integration.PRICE_KEYS,
        ),
    }
    coverage_dfs = (
        compute_join_coverage(tables.trades, dimension_df, keys).selectExpr(
            f"{literal(name)} AS join_name", "*"
        )
        for name, (dimension_df, keys) in joins.items()
    )
    return reduce(DataFrame.union, coverage_dfs)
