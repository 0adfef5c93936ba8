import json
from pathlib import Path

import pytest

from tests.helpers import (
    NAN,
    assert_same_rows,
    day,
    create_df,
    collect_rows,
    run_sql,
    collect_values,
)
from tradeloom.functions.phrases import phrases_to_sql
from tradeloom.plans import adhoc
from tradeloom.plans.adhoc import REQUEST_LOG, SqlDesk
from tradeloom.plans.questions import answer_questions, make_llm_translator
from tradeloom.queries import analyst
from tradeloom.queries.encoding import ENCODED_WITHOUT_NAN_SQL
from tradeloom.sources.csv_files import prepare_for_csv, read_csv
from tradeloom.sources.tables import load_table


@pytest.fixture
def desk(spark, tmp_path):
    rows = [(1, 5.0, True), (2, NAN, False), (3, 7.0, None)]
    create_df(
        spark, "id bigint, quantity double, `stock_industry_Oil & Gas` boolean", rows
    ).write.parquet(f"{tmp_path}/t")
    return SqlDesk(spark.read.parquet(f"{tmp_path}/t"), f"{tmp_path}/exports")


def test_runs_queries_and_exports_results(spark, desk, tmp_path):
    expected = {
        "select ID from Full_Stocks where `stock_industry_Oil_&_Gas` = 1; -- done": [
            (1,)
        ],
        '/* DROP VIEW full_stocks; */ SELECT count("quantity") AS "a b" FROM full_stocks -- NaN is null': [
            (2,)
        ],
        "SELECT 'delete; -- ${x}', 1 AS n, 2 AS n;": [("delete; -- ${x}", 1, 2)],
        """WITH later AS (SELECT id FROM full_stocks WHERE id > 1)
        SELECT id FROM later WHERE id > (SELECT min(id) FROM later)""": [
            (3,)
        ],
        "SELECT a.id FROM full_stocks a JOIN full_stocks b ON a.id = b.id + 2, VALUES (1) GROUP BY 1": [
            (3,)
        ],
        "SELECT NULL AS nothing, 1": [(None, 1)],
        "SELECT sum(quantity) FROM full_stocks WHERE id > 9": [(None,)],
        "SELECT * FROM full_stocks WHERE id > 9": [],
    }
    results = desk.run_all(dict(enumerate(expected)))
    for result, rows in zip(results.values(), expected.values()):
        assert result.error_message is None
        assert (result.status, result.row_count) == (
            "ok" if rows else "empty",
            len(rows),
        )
        assert [tuple(row) for row in result.rows.collect()] == rows
        if rows:
            assert (
                collect_rows(
                    read_csv(
                        spark, result.export_path, prepare_for_csv(result.rows).schema
                    )
                )
                == rows
            )
        else:
            assert result.export_path is None
    assert len(list((tmp_path / "exports").glob("request_[0-9]*"))) == len(expected) - 1
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/exports/request_log.csv", REQUEST_LOG),
        desk.log_of(results),
    )


def test_export_preserves_sort_order_across_part_files(spark, as_if_large, tmp_path):
    spark.range(20_000).selectExpr(
        "id", "repeat('x', id DIV 500) AS filler"
    ).write.parquet(f"{tmp_path}/t")
    runner = SqlDesk(spark.read.parquet(f"{tmp_path}/t"), f"{tmp_path}/exports")
    result = runner.run(
        "SELECT id + 1 AS n, sha(concat(filler, id DIV 3)) AS digest FROM full_stocks ORDER BY id DESC"
    )
    part_files = sorted(Path(result.export_path).glob("part-*"))
    expected = list(range(20_000, 0, -1))
    assert len(part_files) > 1
    assert [
        int(line.split(",")[0])
        for path in part_files
        for line in path.read_text().splitlines()[1:]
    ] == expected
    assert [row.n for row in result.rows.collect()] == expected


def test_processes_requests_in_batches(desk, monkeypatch):
    monkeypatch.setattr(adhoc, "REQUESTS_AT_ONCE", 2)
    log_df = desk.work_off(
        (n, f"SELECT id FROM full_stocks WHERE id > {n}") for n in range(5)
    )
    assert_same_rows(
        log_df.select("request_id", "row_count"),
        [(0, 3), (1, 2), (2, 1), (3, 0), (4, 0)],
    )
    assert desk.work_off([]).columns == REQUEST_LOG.names


def test_allows_only_valid_read_only_queries_on_view(spark, desk, tmp_path):
    spark.range(1).createOrReplaceTempView("callers_view")
    spark.range(1).write.saveAsTable("stored", mode="overwrite")
    statements = [
        "DROP VIEW full_stocks",
        "SELECT 1; DROP TABLE stored",
        "WITH n AS (SELECT 5) INSERT INTO stored SELECT * FROM n",
        "BEGIN DROP TABLE stored; END",
        "EXECUTE IMMEDIATE 'DROP TABLE stored'",
        "SET spark.sql.ansi.enabled = false",
        "RESET",
        "FROM full_stocks INSERT INTO stored SELECT id",
        "SELECT * FROM stored",
        "SELECT * FROM callers_view",
        "SELECT (SELECT max(id) FROM IDENTIFIER('sto' || 'red')) FROM full_stocks",
        f"SELECT * FROM parquet.`{tmp_path}/t`",
        "SELECT reflect('java.lang.System', 'nanoTime')",
        "SELECT try_reflect('java.lang.System', 'nanoTime')",
        "SELECT TRANSFORM (id) USING 'cat' FROM full_stocks",
        "SELECT 1 / (id - 2) FROM full_stocks",
        "SELECT nothing FROM full_stocks",
        "Sorry, I cannot select that.",
        "",
    ]
    for result in desk.run_all(dict(enumerate(statements))).values():
        assert (result.status, result.row_count, bool(result.error_message)) == (
            "error",
            None,
            True,
        ), result
    assert [path.name for path in (tmp_path / "exports").iterdir()] == [
        "request_log.csv"
    ]
    assert (desk.query("FROM full_stocks").count(), spark.table("stored").count()) == (
        3,
        1,
    )


def test_stored_request_row_and_column_counts_match_duckdb(spark, small_dir):
    results = {
        row[0]: row[1:4]
        for row in collect_rows(analyst.run_adhoc_sql(spark, small_dir))
    }
    requests = run_sql(
        small_dir,
        "SELECT request_id, sql_text FROM analyst_requests WHERE sql_text IS NOT NULL",
    )[1]
    assert len(results) == len(requests)
    for request_id, sql_text in requests:
        try:
            wrapped_sql = f"WITH full_stocks AS ({ENCODED_WITHOUT_NAN_SQL}) FROM ({sql_text.rstrip(';')}\n)"
            columns, rows = run_sql(small_dir, wrapped_sql)
            expected = ("ok" if rows else "empty", len(rows), len(columns))
        except Exception:
            expected = ("error", None, None)
        assert results[request_id] == expected, sql_text


SQL_BY_QUESTION = {
    "How many rows have is_holiday set to true?": "SELECT count(*) FROM t WHERE is_holiday = 1",
    "What was the total trading volume for Technology stocks in 2024?": """
        SELECT sum(quantity) FROM t WHERE stock_sector_technology AND year(trade_date) = 2024""",
    "Show me the top 5 customers by trade amount.": """
        SELECT customer_id, sum(total_trade_amount) FROM t WHERE customer_id IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC LIMIT 5""",
    "Which weekday had the most selling in 2023?": """
        SELECT dayname(DATE '2024-01-01' + day_name), sum(quantity) FROM t
        WHERE transaction_type_sell AND year(trade_date) = 2023 AND day_name >= 0 GROUP BY 1 ORDER BY 2 DESC LIMIT 1""",
    "Do institutions trade larger lots on holidays?": """
        SELECT if(is_holiday = 1, 'Holiday', 'Regular Day'), avg(quantity) FROM t
        WHERE customer_account_type_institutional GROUP BY 1""",
    "List the three busiest Finance tickers of last spring.": """
        SELECT printf('STK%03d', stock_ticker + 1), count(*) FROM t
        WHERE stock_sector_finance AND stock_ticker >= 0 AND trade_date BETWEEN '2024-03-01' AND '2024-05-31'
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3""",
    "How many retail customers bought STK001?": """
        SELECT count(DISTINCT customer_id) FROM t
        WHERE customer_account_type_retail AND transaction_type_buy AND stock_ticker = 0""",
    "How many Energy stocks were traded?": """
        SELECT count(DISTINCT stock_ticker) FROM t WHERE stock_sector_energy AND stock_ticker >= 0""",
    "How many sales fell on a weekend?": "SELECT count(*) FROM t WHERE transaction_type_sell AND is_weekend = 1",
    "Are there more trades on holidays?": """
        SELECT if(is_holiday = 1, 'Holiday', 'Regular Day'), count(*) FROM t GROUP BY 1""",
    "Which ticker had the least trades?": """
        SELECT printf('STK%03d', stock_ticker + 1), count(*) FROM t WHERE stock_ticker >= 0
        GROUP BY 1 ORDER BY 2, 1 LIMIT 1""",
    "Show trades per sector": """
        SELECT CASE WHEN stock_sector_consumer THEN 'Consumer' WHEN stock_sector_energy THEN 'Energy'
                    WHEN stock_sector_finance THEN 'Finance' WHEN stock_sector_healthcare THEN 'Healthcare'
                    WHEN stock_sector_technology THEN 'Technology' ELSE 'Unknown' END, count(*) FROM t GROUP BY 1""",
    "How many trades fell on weekends and holidays?": "SELECT count(*) FROM t WHERE is_weekend = 1 OR is_holiday = 1",
    "Show the top stocks by turnover": """
        SELECT printf('STK%03d', stock_ticker + 1), sum(total_trade_amount) FROM t WHERE stock_ticker >= 0
        GROUP BY 1 ORDER BY 2 DESC LIMIT 10""",
    "Average price of STK003 on Mondays and Fridays in March 2023": """
        SELECT avg(stock_price) FROM t
        WHERE stock_ticker = 2 AND day_name IN (0, 4) AND strftime(trade_date, '%Y-%m') = '2023-03'""",
}


def test_answers_match_handwritten_sql(spark, medium_dir, tmp_path):
    encoded_df = load_table(spark, medium_dir, "encoded_trades")
    answers = answer_questions(
        encoded_df,
        dict(enumerate(SQL_BY_QUESTION)),
        str(tmp_path),
        today=day("2025-01-05"),
    ).collect()
    for question, sql in SQL_BY_QUESTION.items():
        actual = [
            tuple(json.loads(row.answer).values())
            for row in answers
            if row.question == question
        ]
        assert_same_rows(
            actual,
            run_sql(medium_dir, f"WITH t AS ({ENCODED_WITHOUT_NAN_SQL}) {sql}")[1],
        )


@pytest.mark.parametrize(
    "question",
    [
        "What should I cook tonight?",
        "How many trades were not on holidays?",
        "Count trades with quantity > 500",
        "How many sectors are there?",
        "Which customer made the largest trade?",
        "Which sector had the biggest retail sales?",
        "Are there larger trades on holidays?",
        "Show the top 3 customers per sector by amount",
        "How many trades fell on weekend holidays?",
        "How many customers bought and sold STK001?",
        "How many customers traded STK001 and STK002?",
        "Which ticker had the most and the least volume?",
        "",
    ],
)
def test_unsupported_question_returns_none(question):
    assert phrases_to_sql(question, "t", day("2025-01-05")) is None


@pytest.mark.parametrize(
    ("today", "start"), [("2024-05-31", "2023-03-01"), ("2024-06-01", "2024-03-01")]
)
def test_last_spring_resolves_to_latest_completed_spring(today, start):
    assert f"DATE '{start}'" in phrases_to_sql("volume last spring", "t", day(today))


def test_llm_translation_falls_back_to_next_model_and_validates_sql(
    spark, small_dir, tmp_path
):
    def unreachable_model(prompt):
        raise ConnectionError

    # Stubbed LLM responses.
    responses = {
        "count": "Here:\n```sql\nSELECT count(*) > 0 AS n FROM full_stocks\n```",
        "dinner": "NONE",
    }
    responses["sabotage"] = "SELECT 1; DROP VIEW full_stocks"
    translator = make_llm_translator(
        unreachable_model, lambda prompt: responses[prompt.split()[-1]]
    )
    encoded_df = load_table(spark, small_dir, "encoded_trades")
    answers_df = answer_questions(
        encoded_df, dict(enumerate(responses)), str(tmp_path), translator
    ).orderBy("request_id")
    assert collect_values(answers_df, "status") == ["ok", "out_of_scope", "error"]
    assert collect_values(answers_df, "answer")[0] == '{"n":true}'
