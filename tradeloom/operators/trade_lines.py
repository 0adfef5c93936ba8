"""Line-level validation of incoming CSV files.

The input has one row per line: ``line_id``, ``file_name``, ``line_no`` and ``line_text``. Lines are validated
independently, so even a single large file is processed in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom import schemas
from tradeloom.functions.parsing import parse_as, to_date, to_double, to_integer
from tradeloom.functions.sql_text import (
    case_when,
    with_pushdown_barrier,
    literal,
    format_literals,
)

_LINE_KEYS = ("line_id", "file_name", "line_no")

# A field is either quoted, with inner quotes doubled, or unquoted, where quotes are literal but must be balanced.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^",]++|"[^",]*+")*+)'


def split_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Drop headers and empty lines, and add unquoted ``fields`` (null unless there are ``num_fields`` well-formed ones)."""
    strip_cr_expr = r"if(endswith(line_text, '\r'), substring(line_text, 1, length(line_text) - 1), line_text)"
    records = lines.filter(r"line_no != 1 AND line_text NOT IN ('', '\r')").selectExpr(
        "*", f"{strip_cr_expr} AS record"
    )
    record_pattern = literal(rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    unquote_expr = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    quoted_split = f"transform(regexp_extract_all(concat(record, ','), {literal(f'({_CSV_FIELD_PATTERN}),')}, 1), f -> {unquote_expr})"
    branches = [
        ("NOT contains(record, '\"')", "split(record, ',')"),
        (f"record RLIKE {record_pattern}", quoted_split),
    ]
    tokenized = with_pushdown_barrier(records, {"pieces": case_when(branches, "NULL")})
    return tokenized.selectExpr(
        *lines.columns, f"if(size(pieces) = {num_fields}, pieces, NULL) AS fields"
    )


def validate_lines(
    lines: DataFrame,
    schema: StructType = schemas.TRADES,
    required_column: str = "transaction_id",
) -> DataFrame:
    """Add a ``status`` (``ok``, ``bad_shape`` or ``bad_value``) to each line, and typed columns for valid lines.

    Fields map to columns by position, and empty fields become null. Rejected lines keep their ``line_text`` and get
    a ``reason`` that reports a malformed record or lists the invalid fields.
    """
    raw_exprs = {
        f"_{name}": f"nullif(get(fields, {position}), '')"
        for position, name in enumerate(schema.names)
    }
    parse_exprs = {
        column.name: parse_as(f"_{column.name}", column.dataType.simpleString())
        for column in schema
    }
    parsed = with_pushdown_barrier(
        with_pushdown_barrier(split_fields(lines, len(schema)), raw_exprs), parse_exprs
    )

    error_exprs = []
    for column in schema:
        has_raw_value = (
            f"_{column.name} != 'NaN'"
            if column.dataType == schemas.DOUBLE
            else f"_{column.name} IS NOT NULL"
        )
        expects_value = "true" if column.name == required_column else has_raw_value
        error_exprs.append(
            f"if({column.name} IS NULL AND {expects_value}, {literal(column.name)}, NULL)"
        )
    validated = with_pushdown_barrier(
        parsed,
        {
            "faults": f"if(fields IS NULL, NULL, concat_ws(', ', {', '.join(error_exprs)}))"
        },
    )
    malformed_reason = literal(f"not {len(schema)} well-formed fields")
    return validated.selectExpr(
        *_LINE_KEYS,
        "CASE WHEN faults IS NULL THEN 'bad_shape' WHEN faults = '' THEN 'ok' ELSE 'bad_value' END AS status",
        *(f"if(faults = '', {name}, NULL) AS {name}" for name in schema.names),
        "if(faults = '', NULL, line_text) AS line_text",
        f"CASE WHEN faults IS NULL THEN {malformed_reason} WHEN faults != '' THEN concat('invalid ', faults) END AS reason",
    )


def select_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the valid, typed rows from :func:`validate_lines` with their source line identifiers."""
    return validated.filter("status = 'ok'").drop("status", "line_text", "reason")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return validated.filter("status != 'ok'").selectExpr(
        *_LINE_KEYS, "status", "line_text", "reason"
    )


def infer_column_types(
    lines: DataFrame, schema: StructType = schemas.TRADES
) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, and check it against the declared type."""
    fields = split_fields(lines, len(schema)).selectExpr(
        "file_name", "posexplode(fields) AS (position, field)"
    )
    parsers = {"bigint": to_integer, "double": to_double, "date": to_date}
    parse_counts = fields.groupBy("file_name", "position").agg(
        F.expr("count_if(field NOT IN ('', 'NaN')) AS value_count"),
        *(
            F.expr(f"count({parse('field')}) AS fits_{dtype}")
            for dtype, parse in parsers.items()
        ),
    )
    branches = [
        (f"value_count > 0 AND fits_{dtype} = value_count", literal(dtype))
        for dtype in parsers
    ]
    inferred_type = case_when(branches, "'string'")
    return parse_counts.selectExpr(
        "file_name",
        f"array({format_literals(schema.names)})[position] AS column_name",
        "value_count",
        f"{inferred_type} AS inferred_type",
        f"{inferred_type} = array({format_literals(c.dataType.simpleString() for c in schema)})[position] AS as_declared",
    )


def count_field_values(
    lines: DataFrame, column: str, schema: StructType = schemas.TRADES
) -> DataFrame:
    """Count occurrences of each raw value of ``column`` per file, excluding malformed lines and empty fields."""
    field_expr = f"get(fields, {schema.names.index(column)}) AS {column}"
    values = (
        split_fields(lines, len(schema))
        .selectExpr("file_name", field_expr)
        .filter(f"{column} != ''")
    )
    return values.groupBy("file_name", column).count()
