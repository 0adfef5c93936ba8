"""Analyst requests: ad hoc SQL, natural-language questions and a few common queries."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans.adhoc import SqlDesk
from tradeloom.plans.questions import Translator, answer_questions, phrase_translator
from tradeloom.queries.encoding import ENCODED_WITHOUT_NAN_SQL
from tradeloom.sources.tables import load_table, resolve_output_store


def _iter_requests(
    spark: SparkSession, data_dir: str, column: str
) -> Iterator[tuple[int, str]]:
    requests = (
        load_table(spark, data_dir, "analyst_requests")
        .filter(f"{column} IS NOT NULL")
        .select("request_id", column)
    )
    return requests.toLocalIterator()


def _create_query_runner(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SqlDesk:
    return SqlDesk(
        load_table(spark, data_dir, "encoded_trades"),
        resolve_output_store(spark, output_dir, "answers").root,
    )


def run_adhoc_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every SQL request against ``full_stocks``, export the results, and return the status of each request."""
    log = _create_query_runner(spark, data_dir, output_dir).work_off(
        _iter_requests(spark, data_dir, "sql_text")
    )
    return log.drop("sql_text", "export_path")


def answer_analyst_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    translator: Translator = phrase_translator,
) -> DataFrame:
    """Translate every natural-language request to SQL, run it, export the result, and return all answer rows."""
    encoded = load_table(spark, data_dir, "encoded_trades")
    questions = _iter_requests(spark, data_dir, "question")
    return answer_questions(
        encoded,
        questions,
        resolve_output_store(spark, output_dir, "answers").root,
        translator,
    )


def sql_holiday_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """How many trades fell on a holiday?"""
    query = "SELECT count(*) AS holiday_count FROM full_stocks WHERE is_holiday = 1"
    return (
        _create_query_runner(spark, data_dir, output_dir)
        .run(query, "holiday_count")
        .rows
    )


SQL_HOLIDAY_COUNT_SQL = (
    "SELECT count(*) FILTER (is_holiday = 1) AS holiday_count FROM encoded_trades"
)


def sql_sector_year_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the total number of Technology shares traded in 2024."""
    query = """
        SELECT sum(quantity) AS total_trading_volume FROM full_stocks
        WHERE stock_sector_technology = 1 AND trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    """
    return (
        _create_query_runner(spark, data_dir, output_dir)
        .run(query, "sector_year_volume")
        .rows
    )


SQL_SECTOR_YEAR_VOLUME_SQL = f"""
SELECT sum(quantity) AS total_trading_volume FROM ({ENCODED_WITHOUT_NAN_SQL})
WHERE stock_sector_technology AND year(trade_date) = 2024
"""


def sql_top_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five customers by total trade amount."""
    query = """
        SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_id) AS sort_position
        FROM (
            SELECT customer_id, sum(total_trade_amount) AS total_amount FROM full_stocks
            WHERE customer_id IS NOT NULL AND total_trade_amount IS NOT NULL
            GROUP BY customer_id ORDER BY total_amount DESC, customer_id LIMIT 5
        )
    """
    return (
        _create_query_runner(spark, data_dir, output_dir)
        .run(query, "top_customers")
        .rows
    )


SQL_TOP_CUSTOMERS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_id)::INT AS sort_position
FROM (SELECT customer_id, sum(total_trade_amount) AS total_amount FROM ({ENCODED_WITHOUT_NAN_SQL}) GROUP BY ALL)
WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL
QUALIFY sort_position <= 5
"""


def sql_volume_by_sector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the trade count and share volume per sector. Sectors are one-hot encoded, so the query decodes them."""
    sectors = ("Technology", "Energy", "Consumer", "Finance", "Healthcare")
    query = f"""
        SELECT CASE {" ".join(f"WHEN stock_sector_{name} = 1 THEN '{name}'" for name in sectors)} END AS sector,
               count(*) AS trade_count, sum(quantity) AS total_trading_volume
        FROM full_stocks GROUP BY 1
    """
    return (
        _create_query_runner(spark, data_dir, output_dir)
        .run(query, "volume_by_sector")
        .rows
    )


SQL_VOLUME_BY_SECTOR_SQL = f"""
SELECT ['Technology', 'Energy', 'Consumer', 'Finance', 'Healthcare'][list_position(
           [stock_sector_technology, stock_sector_energy, stock_sector_consumer, stock_sector_finance,
            stock_sector_healthcare], true)] AS sector,
       count(*) AS trade_count, sum(quantity) AS total_trading_volume
FROM ({ENCODED_WITHOUT_NAN_SQL}) GROUP BY ALL
"""
