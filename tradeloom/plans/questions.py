"""Answer natural-language questions: a translator generates SQL, and the query runner validates, runs and exports it."""

import datetime
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.phrases import phrases_to_sql
from tradeloom.functions.sql_text import literal
from tradeloom.plans.adhoc import REQUESTS_AT_ONCE, VIEW_NAME, SqlDesk
from tradeloom.schemas import BIGINT, STRING, table
from tradeloom.sources.scratch import materialize_all
from tradeloom.sources.small import create_local_df

# Takes a question, the table's columns and the current date. Returns SQL, or None if it can't translate the question.
Translator = Callable[[str, Sequence[str], datetime.date], str | None]

ANSWERS = table(
    request_id=BIGINT, question=STRING, sql_text=STRING, status=STRING, answer=STRING
)

_PROMPT = """Write one Spark SQL query over the table {view} that answers the question at the end.
Its columns are: {columns}.
stock_ticker is a code, 0 for STK001. day_name is a code, 0 for Monday. is_weekend and is_holiday are 1 when true.
Side, account type, sector and industry exist only as indicator columns that hold 0 or 1.
The latest trading day is {today}.
Reply with the query alone. If the table can't answer the question, reply with the word NONE.

Question: {question}"""


def phrase_translator(
    question: str, columns: Sequence[str], today: datetime.date
) -> str | None:
    """Translate by matching common phrases for measures, groups and filters. This default needs no external service."""
    return phrases_to_sql(question, VIEW_NAME, today)


def make_llm_translator(*models: Callable[[str], str]) -> Translator:
    """Build a translator that tries each LLM (a prompt-to-response callable) in order until one returns a query."""

    def translate(
        question: str, columns: Sequence[str], today: datetime.date
    ) -> str | None:
        prompt = _PROMPT.format(
            view=VIEW_NAME, columns=", ".join(columns), today=today, question=question
        )
        for model in models:
            try:
                response = model(prompt)
            except OSError:
                if model is models[-1]:
                    raise
                continue
            code_block = re.search(
                r"```(?:sql)?(.*?)```", response, re.DOTALL | re.IGNORECASE
            )
            sql_text = (code_block[1] if code_block else response).strip()
            if re.match(r"(select|with)\b", sql_text, re.IGNORECASE):
                return sql_text
        return None

    return translate


def answer_questions(
    encoded: DataFrame,
    questions: Mapping[int, str] | Iterable[tuple[int, str]],
    export_dir: str,
    translator: Translator = phrase_translator,
    today: datetime.date | None = None,
) -> DataFrame:
    """Answer each question and return one row per result row, serialized as a JSON object in ``answer``.

    A question with no result rows gets a single row with status ``empty``, ``error`` (with the message in ``answer``)
    or ``out_of_scope``. Dates like "last year" are relative to ``today``, which defaults to the latest trade date.
    """
    runner = SqlDesk(encoded, export_dir)
    today = (
        today
        or encoded.selectExpr("max(trade_date)").first()[0]
        or datetime.date.today()
    )
    batches = batched(
        questions.items() if isinstance(questions, Mapping) else questions,
        REQUESTS_AT_ONCE,
    )
    answers = (
        _build_answers(encoded.sparkSession, runner, dict(batch), translator, today)
        for batch in batches
    )
    return materialize_all(encoded.sparkSession, answers, ANSWERS, "answers")


def _build_answers(
    spark: SparkSession,
    runner: SqlDesk,
    questions: Mapping[int, str],
    translator: Translator,
    today: datetime.date,
) -> DataFrame:
    statements = {
        request_id: translator(question, runner.columns, today)
        for request_id, question in questions.items()
    }
    results = runner.run_all(
        {
            request_id: sql_text
            for request_id, sql_text in statements.items()
            if sql_text
        }
    )

    unanswered_rows, answer_dfs = [], []
    for request_id, question in questions.items():
        result = results.get(request_id)
        if result is None:
            unanswered_rows.append((request_id, question, None, "out_of_scope", None))
        elif result.status != "ok":
            unanswered_rows.append(
                (
                    request_id,
                    question,
                    result.sql_text,
                    result.status,
                    result.error_message,
                )
            )
        else:
            metadata_exprs = [
                f"{request_id}L",
                literal(question),
                literal(result.sql_text),
                "'ok'",
            ]
            answer_dfs.append(
                result.rows.selectExpr(
                    *metadata_exprs,
                    "to_json(struct(*), map('ignoreNullFields', 'false'))",
                )
            )
    return reduce(
        DataFrame.union, answer_dfs, create_local_df(spark, unanswered_rows, ANSWERS)
    )
