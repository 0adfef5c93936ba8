"""Save and load the categorical encoding vocabulary.

Two lookup tables are shared with other systems. The label lookup has a row per column with parallel lists such as
``['Monday', 'Tuesday']`` and ``[0, 1]``; the one-hot lookup has a row per group with comma-separated names. These two
are the source of truth for the vocabulary. They can't represent a comma inside a category, or the columns of two
categories that differ only in case, so a third table, ``indicator_columns``, stores that metadata for names that are
still in the lookup.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.sql_text import literal, format_literals
from tradeloom.operators.ordering import add_row_numbers
from tradeloom.operators.vocabulary import (
    MAX_INLINE_LABELS,
    Indicator,
    Label,
    Labels,
    Vocabulary,
    build_label_items,
    normalize_indicator_name,
)
from tradeloom.session import run_concurrently
from tradeloom.sources.csv_files import make_unique_name
from tradeloom.sources.scratch import materialize
from tradeloom.sources.small import create_local_df
from tradeloom.sources.stores import TableStore

_VALUE_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^\s,'"\[\]]++)"""
_CODE_PATTERN = r"[+-]?[0-9]++"


def _parse_list_expr(column: str, item_pattern: str) -> str:
    """Build SQL that parses a bracketed, comma-separated list, giving null unless the whole string is valid."""
    list_pattern = rf"(?s)^\s*\[\s*(?:{item_pattern}\s*(?:,\s*|(?=\])))*+\]\s*\z"
    return f"if({column} RLIKE {literal(list_pattern)}, regexp_extract_all({column}, {literal('(?s)' + item_pattern)}, 0), NULL)"


def expand_label_lookup(lookup: DataFrame) -> DataFrame:
    """Explode the label lookup to one row per (value, code) pair, dropping unpaired items and malformed lists."""
    parsed = lookup.selectExpr(
        "label_column AS source_column",
        f"{_parse_list_expr('original_values', _VALUE_PATTERN)} AS item",
        f"{_parse_list_expr('encoded_values', _CODE_PATTERN)} AS code",
    )
    pairs = parsed.selectExpr(
        "source_column", "posexplode(arrays_zip(item, code)) AS (item_position, pair)"
    )
    # Quoted items can be parsed as lenient JSON strings once two-digit hex escapes are expanded to four digits.
    hex_escape = literal(r"(?<!\\)((?:\\\\)*)\\x")
    unicode_escape = literal(r"$1\\u00")
    json_array = (
        f"concat('[', regexp_replace(pair.item, {hex_escape}, {unicode_escape}), ']')"
    )
    json_options = "map('allowBackslashEscapingAnyCharacter', 'true', 'allowUnquotedControlChars', 'true')"
    unquoted = f"get(from_json({json_array}, 'ARRAY<STRING>', {json_options}), 0)"
    quote_pattern = literal("^['\"]")
    return pairs.selectExpr(
        "source_column",
        "item_position",
        f"if(pair.item RLIKE {quote_pattern}, {unquoted}, pair.item) AS original_value",
        "try_cast(pair.code AS INT) AS code",
    ).filter("original_value IS NOT NULL AND code IS NOT NULL")


def expand_one_hot_lookup(lookup: DataFrame) -> DataFrame:
    """Explode the one-hot lookup to one row per indicator, with its ``listed_name`` and original value."""
    names = lookup.filter("new_columns != ''").selectExpr(
        "original_column AS source_column",
        "posexplode(split(new_columns, ',')) AS (item_position, listed_name)",
    )
    has_prefix = "startswith(listed_name, concat(source_column, '_'))"
    value_expr = f"if({has_prefix}, substring(listed_name, length(source_column) + 2), listed_name)"
    return names.withColumn("original_value", F.expr(value_expr))


def expand_lookups(label_lookup: DataFrame, one_hot_lookup: DataFrame) -> DataFrame:
    """Explode and union both lookups, tagging each row with its ``lookup_kind``."""
    labels = expand_label_lookup(label_lookup).selectExpr("'label' AS lookup_kind", "*")
    indicators = expand_one_hot_lookup(one_hot_lookup).selectExpr(
        "'one_hot' AS lookup_kind", "*"
    )
    return labels.unionByName(indicators, allowMissingColumns=True)


def group_labels_by_column(items: DataFrame) -> dict[str, Labels]:
    """Group ``LABEL_ITEMS`` rows by label column. Only short label lists are collected to the driver."""
    items = items.filter(f"source_column IN ({format_literals(schemas.LABEL_COLUMNS)})")
    inline_item_expr = f"if(item_position < {MAX_INLINE_LABELS}, struct(item_position, original_value, code), NULL)"
    inline_rows = (
        items.selectExpr("source_column", inline_item_expr).distinct().collect()
    )

    def get_labels(column: str) -> Labels:
        column_items = [item for source, item in inline_rows if source == column]
        if None in column_items:
            return materialize(
                items.filter(f"source_column = {literal(column)}").drop(
                    "source_column"
                ),
                "labels",
            )
        return [Label(value, code) for _, value, code in sorted(column_items)]

    return {column: get_labels(column) for column in schemas.LABEL_COLUMNS}


def parse_lookups(
    label_lookup: DataFrame,
    one_hot_lookup: DataFrame,
    metadata: DataFrame | None = None,
) -> Vocabulary:
    """Parse both lookups into the merged trades vocabulary. Columns missing from the lookups have no entries."""
    labels, names_by_group, metadata_rows = run_concurrently(
        label_lookup.sparkSession,
        [
            lambda: group_labels_by_column(
                expand_label_lookup(label_lookup.coalesce(1))
            ),
            lambda: dict(
                one_hot_lookup.select(*schemas.SAVED_ONE_HOT_LOOKUP.names).collect()
            ),
            lambda: (
                []
                if metadata is None
                else sorted(metadata.collect(), key=lambda row: row.item_position)
            ),
        ],
    )

    def get_indicators(group: str) -> list[Indicator]:
        joined_names = names_by_group.get(group) or ""
        columns = {
            row.listed_name: row.stored_name
            for row in metadata_rows
            if row.source_column == group
        }
        names = (
            columns
            if ",".join(columns) == joined_names
            else joined_names.split(",") if joined_names else []
        )
        return [
            Indicator(name, columns.get(name) or normalize_indicator_name(name))
            for name in names
        ]

    return Vocabulary(
        labels, {group: get_indicators(group) for group in schemas.ONE_HOT_COLUMNS}
    )


def extend_vocabulary(
    vocabulary: Vocabulary, unseen: DataFrame, stored_columns: Iterable[str] = ()
) -> Vocabulary:
    """Append distinct (``column_name``, ``unseen_value``) rows in code-point order, preserving existing entries.

    New label codes continue from each column's maximum. New indicator names avoid collisions with ``stored_columns``.
    """
    existing = build_label_items(unseen.sparkSession, vocabulary.labels)
    is_label = F.col("column_name").isin(*schemas.LABEL_COLUMNS)
    maxima = existing.groupBy(F.col("source_column").alias("column_name")).max(
        "item_position", "code"
    )
    added = add_row_numbers(unseen.filter(is_label), ["unseen_value"], ["column_name"])
    added = added.join(
        F.broadcast(maxima.toDF("column_name", "last_position", "last_code")),
        "column_name",
        "left",
    )
    position, code = (
        f"int(coalesce({max_col}, -1) + sort_position)"
        for max_col in ("last_position", "last_code")
    )
    labels = group_labels_by_column(
        existing.union(added.selectExpr("column_name", position, "unseen_value", code))
    )

    indicators = {group: list(items) for group, items in vocabulary.indicators.items()}
    used_names = {
        name.lower() for name in (*vocabulary.indicator_columns, *stored_columns)
    }
    for group, value in sorted(unseen.filter(~is_label).collect()):
        name = f"{group}_{value}"
        # Reports depend on the standard indicator names, so variant spellings must not use them.
        reserved = (
            ()
            if value in schemas.STANDARD_CATEGORIES.get(group, ())
            else schemas.STANDARD_INDICATORS
        )
        column = make_unique_name(
            normalize_indicator_name(name), used_names.union(reserved)
        )
        used_names.add(column)
        indicators[group].append(Indicator(name, column))
    return Vocabulary(labels, indicators)


def _aggregate_items_by_column(items: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per entry of ``columns``, in order, with its ``items`` in a sorted array for serialization."""
    order_schema = schemas.table(place=schemas.INT, source_column=schemas.STRING)
    rows = items.select("source_column", F.struct(*items.columns[1:]).alias("item"))
    rows = rows.unionByName(
        create_local_df(items.sparkSession, enumerate(columns), order_schema),
        allowMissingColumns=True,
    )
    grouped = rows.groupBy("source_column").agg(
        F.expr("max(place) AS place"), F.expr("collect_list(item) AS items")
    )
    return (
        grouped.coalesce(1)
        .sortWithinPartitions("place")
        .withColumn("items", F.sort_array("items"))
    )


def build_label_lookup(spark: SparkSession, labels: Mapping[str, Labels]) -> DataFrame:
    """Build the label lookup: one row per column, with parallel lists of values and codes."""
    escaped = f"regexp_replace(value, {literal(r"[\\']")}, {literal(r"\\$0")})"
    quoted = f"concat({literal("'")}, {escaped}, {literal("'")})"
    formatter = f"value -> if(source_column IN ({format_literals(schemas.FLAG_COLUMNS)}), value, {quoted})"
    return _aggregate_items_by_column(
        build_label_items(spark, labels), labels
    ).selectExpr(
        "source_column AS label_column",
        f"concat('[', array_join(transform(items.original_value, {formatter}), ', '), ']') AS original_values",
        "concat('[', array_join(CAST(items.code AS ARRAY<STRING>), ', '), ']') AS encoded_values",
    )


def aggregate_indicators(
    items: DataFrame, groups: Iterable[str] = schemas.ONE_HOT_COLUMNS
) -> DataFrame:
    """Aggregate (``source_column``, sort key, ``listed_name``) rows into the one-hot lookup, with counts per group."""
    return _aggregate_items_by_column(items, groups).selectExpr(
        "source_column AS original_column",
        "array_join(items.listed_name, ',') AS new_columns",
        "size(items) AS indicator_count",
    )


def _build_indicator_items(
    spark: SparkSession, indicators: Mapping[str, Sequence[Indicator]]
) -> DataFrame:
    rows = [
        (group, position, *item)
        for group, items in indicators.items()
        for position, item in enumerate(items)
    ]
    return create_local_df(spark, rows, schemas.INDICATOR_COLUMNS)


def build_one_hot_lookup(
    spark: SparkSession, indicators: Mapping[str, Sequence[Indicator]]
) -> DataFrame:
    """Build the one-hot lookup: one row per group, with its comma-separated indicator names and their count."""
    return aggregate_indicators(_build_indicator_items(spark, indicators), indicators)


def save_vocabulary(
    spark: SparkSession, store: TableStore, vocabulary: Vocabulary
) -> None:
    """Overwrite both lookup tables and the indicator column metadata."""
    builders = {
        "saved_label_lookup": lambda: build_label_lookup(spark, vocabulary.labels),
        "saved_one_hot_lookup": lambda: build_one_hot_lookup(
            spark, vocabulary.indicators
        ).drop("indicator_count"),
        "indicator_columns": lambda: _build_indicator_items(
            spark, vocabulary.indicators
        ).coalesce(1),
    }
    run_concurrently(
        spark,
        [lambda name=name: store.replace(name, builders[name]()) for name in builders],
    )


def has_vocabulary(store: TableStore) -> bool:
    """Return whether both lookup tables required by :func:`load_vocabulary` exist."""
    return store.exists("saved_label_lookup") and store.exists("saved_one_hot_lookup")


def load_vocabulary(store: TableStore) -> Vocabulary:
    """Load a vocabulary saved to the store by this library or by another system."""
    metadata = (
        store.read("indicator_columns") if store.exists("indicator_columns") else None
    )
    return parse_lookups(
        store.read("saved_label_lookup"), store.read("saved_one_hot_lookup"), metadata
    )
