"""Ad hoc SQL queries over the encoded trades, exposed to analysts as the ``full_stocks`` view."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame

from tradeloom.functions.missing import nan_to_null
from tradeloom.functions.sql_text import quote, with_expressions
from tradeloom.schemas import BIGINT, BOOLEAN, INT, STRING, table
from tradeloom.session import with_isolated_session, run_concurrently
from tradeloom.sources.csv_files import export_result, write_csv
from tradeloom.sources.scratch import materialize, materialize_all
from tradeloom.sources.small import create_local_df

VIEW_NAME = "full_stocks"

# Queries are planned on the driver, so requests are processed in batches of this size.
REQUESTS_AT_ONCE = 32

REQUEST_LOG = table(
    request_id=BIGINT,
    sql_text=STRING,
    status=STRING,
    row_count=BIGINT,
    column_count=INT,
    error_message=STRING,
    export_path=STRING,
)

_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.caseSensitive": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

# Leaf nodes whose rows are defined by the query itself rather than read from a table.
_INLINE_SOURCES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
# Plan nodes and expressions that allow arbitrary code execution.
_RUNS_CODE = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect|ScriptTransformation)"'
)
_SORTS = '"class":"org.apache.spark.sql.catalyst.plans.logical.Sort"'


class RefusedQuery(ValueError):
    """Raised when the SQL text is not a single read-only query against ``full_stocks``."""


@dataclass(frozen=True)
class QueryResult:
    """The result of a query request. ``status`` is ``ok``, ``empty`` or ``error``."""

    sql_text: str
    status: str
    row_count: int | None = None
    column_count: int | None = None
    error_message: str | None = None
    export_path: str | None = None
    rows: DataFrame | None = None


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores so that the names need no quoting."""
    return df.toDF(*(name.replace(" ", "_") for name in df.columns))


def build_analyst_view(encoded: DataFrame) -> DataFrame:
    """Prepare the encoded trades for analysts: cast booleans to 0 or 1, replace NaN with null and normalize names."""
    casts = {
        field.name: f"int({quote(field.name)})"
        for field in encoded.schema
        if field.dataType == BOOLEAN
    }
    return normalize_columns(with_expressions(nan_to_null(encoded), casts))


def _format_error(error: Exception) -> str:
    return str(error).strip().partition("\n")[0] or type(error).__name__


def _get_leaf_nodes(plan) -> list:
    """Return the leaf nodes of an analyzed plan and all its subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(idx) for idx in range(scala_seq.size())]

    return [
        leaf
        for subplan in [plan, *to_list(plan.subqueriesAll())]
        for leaf in to_list(subplan.collectLeaves())
    ]


class SqlDesk:
    """Runs queries in an isolated session where ``full_stocks`` is the only view.

    Validation uses Spark's parser and analyzer, so keywords inside literals and comments are ignored. This guards
    against mistakes; it is no substitute for the cluster's access control.
    """

    def __init__(self, encoded: DataFrame, export_dir: str):
        self.export_dir = export_dir
        self._spark = encoded.sparkSession
        view = with_isolated_session(build_analyst_view(encoded), _SETTINGS)
        view.createTempView(VIEW_NAME)
        self._session = view.sparkSession
        self.columns = view.columns
        self._own_sources = _get_leaf_nodes(view._jdf.queryExecution().analyzed())

    def query(self, sql_text: str) -> DataFrame:
        """Validate a query and return its lazy DataFrame.

        Raises without executing anything unless ``sql_text`` is a single read-only query against ``full_stocks``.
        """
        try:
            # Spark executes commands eagerly. DESCRIBE QUERY accepts only queries and does not execute them.
            self._session.sql(f"DESCRIBE QUERY {sql_text}")
        except ParseException as error:
            raise RefusedQuery(f"not a single query: {_format_error(error)}") from None
        result = self._session.sql(sql_text)
        plan = result._jdf.queryExecution().analyzed()
        for source in _get_leaf_nodes(plan):
            if source.nodeName() not in _INLINE_SOURCES and not any(
                map(source.sameResult, self._own_sources)
            ):
                raise RefusedQuery(f"a query may read no table but {VIEW_NAME}")
        if _RUNS_CODE.search(plan.toJSON()):
            raise RefusedQuery("a query may not call scripts or Java methods")
        return result

    def run(self, sql_text: str, prefix: str = "result") -> QueryResult:
        """Execute a query once and export the result if non-empty, preserving its sort order. Raises on failure."""
        result = self.query(sql_text)
        # Materialize with positional column names, since the result may have duplicate names.
        renamed = result.toDF(*(f"c{idx}" for idx in range(len(result.columns))))
        staged = materialize(
            renamed.selectExpr("*", "monotonically_increasing_id() AS place"), "answer"
        )
        # Spark reads files back in size order, so restore the row order for sorted queries.
        ordered = (
            staged.orderBy("place")
            if _SORTS in renamed._jdf.queryExecution().analyzed().toJSON()
            else staged
        )
        df = ordered.drop("place").toDF(*result.columns)
        count = staged.count()
        path = export_result(df, self.export_dir, prefix)
        return QueryResult(
            sql_text,
            "ok" if count else "empty",
            count,
            len(df.columns),
            export_path=path,
            rows=df,
        )

    def run_all(self, requests: Mapping[int, str]) -> dict[int, QueryResult]:
        """Run requests side by side and append them to ``request_log.csv``. One that fails doesn't stop the others."""

        def try_run(request_id: int) -> QueryResult:
            try:
                return self.run(requests[request_id], f"request_{request_id}")
            except (RefusedQuery, PySparkException, Py4JJavaError) as error:
                return QueryResult(
                    requests[request_id], "error", error_message=_format_error(error)
                )

        results = dict(
            zip(
                requests,
                run_concurrently(
                    self._spark, [lambda key=key: try_run(key) for key in requests]
                ),
            )
        )
        write_csv(
            self.log_of(results).coalesce(1),
            f"{self.export_dir}/request_log.csv",
            mode="append",
        )
        return results

    def work_off(self, requests: Iterable[tuple[int, str]]) -> DataFrame:
        """Run any number of requests in batches via :meth:`run_all`. Only the log is kept, outside driver memory."""
        logs = (
            self.log_of(self.run_all(dict(batch)))
            for batch in batched(requests, REQUESTS_AT_ONCE)
        )
        return materialize_all(self._spark, logs, REQUEST_LOG, "request-log")

    def log_of(self, results: Mapping[int, QueryResult]) -> DataFrame:
        """Build a log of each request's SQL text, status, result size and export path."""
        rows = [
            (key, *(getattr(result, name) for name in REQUEST_LOG.names[1:]))
            for key, result in results.items()
        ]
        return create_local_df(self._spark, rows, REQUEST_LOG)
