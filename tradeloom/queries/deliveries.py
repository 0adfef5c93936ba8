"""Queries that validate, profile and upsert delivered trade CSV files into the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.operators import trade_lines
from tradeloom.operators.ordering import sort_numeric_ids
from tradeloom.plans.ledger import Ledger, ingest_lines
from tradeloom.queries.inputs import load_delivered_lines
from tradeloom.sources.tables import load_table, resolve_output_store

_LINE_FIELDS_SQL = r"""
SELECT line_id, file_name, line_no,
       if(regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),){8}'),
          list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                         lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')),
          NULL) AS f
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS record FROM trade_file_lines)
WHERE line_no != 1 AND record != ''
"""

# Each template casts a string to the target type, returning null for invalid input.
INTEGER_OF_TEXT_SQL = "try_cast(regexp_extract({0}, '^[+-]?[0-9]+$') AS BIGINT)"
VALUE_OF_TEXT_SQL = {
    "bigint": r"try_cast(regexp_extract({0}, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT)",
    "double": r"""if(regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL)""",
    "date": r"try_cast(regexp_extract({0}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)",
    "boolean": "if(lower({0}) IN ('true', 'false', '1', '0'), try_cast({0} AS BOOLEAN), NULL)",
    "string": "{0}",
}


def ingest_trade_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lines matching the trade schema to a typed table and quarantine the rest. Return one row per line."""
    accepted_df, rejected_df = ingest_lines(
        load_delivered_lines(spark, data_dir),
        resolve_output_store(spark, output_dir, "ingested"),
    )
    rejected_status_df = rejected_df.drop("line_text", "reason")
    return rejected_status_df.unionByName(
        accepted_df.selectExpr("*", "'ok' AS status"), allowMissingColumns=True
    )


INGEST_TRADE_FILES_SQL = """
SELECT line_id, file_name, line_no,
       CASE WHEN f IS NULL THEN 'bad_shape' WHEN transaction_id IS NULL OR {misfits} THEN 'bad_value'
            ELSE 'ok' END AS status,
       {accepted_values}
FROM (SELECT *, {typed_values} FROM ({fields}))
""".format(
    fields=_LINE_FIELDS_SQL,
    typed_values=", ".join(
        f"{VALUE_OF_TEXT_SQL[column.dataType.simpleString()].format(f'f[{position}]')} AS {column.name}"
        for position, column in enumerate(schemas.TRADES, 1)
    ),
    misfits=" OR ".join(
        f"({column.name} IS NULL AND f[{position}] != '{'NaN' if column.dataType == schemas.DOUBLE else ''}')"
        for position, column in enumerate(schemas.TRADES, 1)
    ),
    accepted_values=", ".join(
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in schemas.TRADES.names
    ),
)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its lines to detect schema drift."""
    return trade_lines.infer_column_types(load_delivered_lines(spark, data_dir))


INFER_FILE_SCHEMAS_SQL = f"""
SELECT file_name, column_name, count(field) AS value_count,
       CASE WHEN value_count = 0 THEN 'string'
            WHEN count({INTEGER_OF_TEXT_SQL.format("field")}) = value_count THEN 'bigint'
            WHEN count({VALUE_OF_TEXT_SQL["double"].format("field")}) = value_count THEN 'double'
            WHEN count({VALUE_OF_TEXT_SQL["date"].format("field")}) = value_count THEN 'date'
            ELSE 'string' END AS inferred_type,
       inferred_type = declared AS as_declared
FROM (SELECT file_name, nullif(unnest(f), 'NaN') AS field, unnest({schemas.TRADES.names}) AS column_name,
             unnest({[column.dataType.simpleString() for column in schemas.TRADES]}) AS declared
      FROM ({_LINE_FIELDS_SQL}) WHERE f IS NOT NULL)
GROUP BY file_name, column_name, declared
"""


def sort_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each delivered file's string customer IDs numerically, or lexicographically if any ID is non-numeric."""
    counts_df = trade_lines.count_field_values(
        load_delivered_lines(spark, data_dir), "customer_id"
    )
    return sort_numeric_ids(
        counts_df.withColumnRenamed("count", "transaction_count"),
        "customer_id",
        ["file_name"],
    )


SORT_TEXT_IDS_SQL = f"""
SELECT file_name, customer_id, transaction_count,
       row_number() OVER (PARTITION BY file_name ORDER BY if(all_numbers, number, 0), customer_id) AS sort_position
FROM (SELECT *, bool_and(number IS NOT NULL) OVER (PARTITION BY file_name) AS all_numbers
      FROM (SELECT file_name, f[3] AS customer_id, {INTEGER_OF_TEXT_SQL.format("f[3]")} AS number,
                   count(*) AS transaction_count
            FROM ({_LINE_FIELDS_SQL}) WHERE f[3] IS NOT NULL GROUP BY ALL))
"""


def upsert_trade_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files into the stored ledger, updating corrected trades and inserting new ones."""
    ledger = Ledger(spark, resolve_output_store(spark, output_dir, "ledger").root)
    ledger.start_with(load_table(spark, data_dir, "trades"))
    return ledger.read_after(ledger.merge(load_delivered_lines(spark, data_dir)))


UPSERT_TRADE_FILES_SQL = f"""
WITH winners AS (
    FROM ({INGEST_TRADE_FILES_SQL}) WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)
)
SELECT {", ".join(schemas.TRADES.names)},
       if(transaction_id IN (SELECT transaction_id FROM trades), 'updated', 'inserted') AS merge_action
FROM winners
UNION ALL
SELECT * REPLACE (if(isnan(average_trade_size), NULL, average_trade_size) AS average_trade_size,
                  if(isnan(cumulative_portfolio_value), NULL, cumulative_portfolio_value)
                      AS cumulative_portfolio_value), 'kept'
FROM trades ANTI JOIN winners USING (transaction_id)
"""
