"""Read and write CSV files with headers, preserving whitespace, quotes, line breaks, empty strings and nulls.

Records may end in any mix of LF and CRLF. ``multiline`` controls whether quoted values may contain line breaks. If
true, files are not splittable and each is read by one task; otherwise, large files are split across tasks. If omitted,
it falls back to the session config ``spark.tradeloom.csv.multiline``, whose default of true is safe for any file.
"""

import datetime
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tradeloom.functions.labels import is_truthy
from tradeloom.functions.sql_text import quote
from tradeloom.schemas import EXTERNAL_NAMES
from tradeloom.session import create_isolated_session
from tradeloom.sources import files
from tradeloom.sources.small import create_local_df

MULTILINE_SETTING = "spark.tradeloom.csv.multiline"

# Caps output files at about 100 MB, so reads stay parallel even when the files can't be split.
ROWS_PER_FILE = 500_000

# Marker file for directories with only LF line endings. Without it, a trailing CR in a record's last value is stripped.
_LF_ONLY = "_LF_ONLY"

_FORMAT = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    **_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# The default compression level is several times slower and produces only slightly smaller files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
# U+FFFF is a noncharacter absent from real text. As nullValue, it keeps unquoted empty fields null and "" empty.
_READ_OPTIONS = {
    **_FORMAT,
    "nullValue": "\uffff",
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_ok: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file with a header row, or a directory of such files.

    With a ``schema``, only its columns are read, matched by name; in Spark's default ANSI mode, an invalid cast
    fails the job. Without one, all columns are read and their types inferred. With ``missing_ok``, a missing
    path returns an empty DataFrame.
    """
    if missing_ok and not files.exists(spark, path):
        return create_local_df(spark, [], schema) if schema else spark.range(0).select()
    raw_df = read_csv_as_strings(spark, path, multiline)
    return select_and_cast_columns(raw_df, schema or _infer_schema(raw_df))


def read_csv_as_strings(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read all CSV columns as strings. Mismatched headers across files fail the job."""
    return _load_string_columns(
        spark, spark.read.options(**_READ_OPTIONS), path, multiline
    )


def stream_csv(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    schema: StructType,
    multiline: bool | None = None,
) -> DataFrame:
    """Stream incoming CSV files. Columns are matched by position, since a stream can't inspect headers in advance."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = reader.schema(string_schema).options(
        **_READ_OPTIONS | {"enforceSchema": True}
    )
    return select_and_cast_columns(
        _load_string_columns(spark, reader, path, multiline), schema
    )


def _load_string_columns(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    multiline: bool | None,
) -> DataFrame:
    if multiline is None:
        multiline = spark.conf.get(MULTILINE_SETTING, "true").lower() != "false"
    if not multiline:
        return reader.csv(path)
    if files.exists(spark, f"{path}/{_LF_ONLY}"):
        return reader.csv(path, multiLine=True, lineSep="\n")
    # The multiline parser supports only one line separator, so CRLF leaves a CR. Skip blank CRLF lines as comments.
    raw_df = reader.csv(
        path, multiLine=True, lineSep="\n", comment="\r", enforceSchema=True
    )
    if not raw_df.columns:
        return raw_df
    if not raw_df.isStreaming and len(raw_df._jdf.inputFiles()) > 1:
        _check_headers(spark, path)
    *leading_cols, last_col = map(quote, raw_df.columns)
    strip_cr_expr = f"if(endswith({last_col}, '\\r'), nullif(left({last_col}, length({last_col}) - 1), ''), {last_col})"
    return raw_df.selectExpr(
        *leading_cols,
        f"{strip_cr_expr} AS {quote(raw_df.columns[-1].removesuffix('\r'))}",
    )


def _check_headers(spark: SparkSession, path: str) -> None:
    """Check that headers match using the single-line parser. One task per file reads only up to the first row."""
    task_per_file_conf = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
    )
    lines_df = create_isolated_session(spark, task_per_file_conf).read.csv(
        path, **_READ_OPTIONS | {"mode": "PERMISSIVE"}
    )
    lines_df.limit(1).agg(F.max(F.struct("*"))).collect()


def _infer_schema(fields: DataFrame) -> StructType:
    """Run Spark's schema inference on the parsed fields, so line endings don't affect the inferred types."""
    spark = fields.sparkSession
    # The leading constant prevents an all-null row from being serialized as a blank line.
    records_jdf = fields.select(F.to_csv(F.struct(F.lit(0), "*"), _WRITE_OPTIONS))._jdf
    reader = (
        spark._jsparkSession.read()
        .option("inferSchema", True)
        .option("escape", _FORMAT["escape"])
    )
    inferred_df = DataFrame(
        reader.csv(
            getattr(records_jdf, "as")(
                spark._jvm.org.apache.spark.sql.Encoders.STRING()
            )
        ),
        spark,
    )
    types = [field.dataType for field in inferred_df.schema][1:] or [
        StringType()
    ] * len(fields.columns)
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip(fields.columns, types, strict=True)
        ]
    )


def find_header(headers: list[str], name: str) -> str | None:
    """Return the header matching column ``name`` or its external name, ignoring case."""
    headers_by_lowercase = {header.lower(): header for header in headers}
    return headers_by_lowercase.get(name.lower()) or headers_by_lowercase.get(
        EXTERNAL_NAMES.get(name, name).lower()
    )


def select_and_cast_columns(fields: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from a DataFrame of strings and cast them to their declared types."""
    headers = {field.name: find_header(fields.columns, field.name) for field in schema}
    missing_cols = [name for name, header in headers.items() if header is None]
    if missing_cols:
        raise ValueError(
            f"the CSV header lacks {missing_cols}; it has {fields.columns}"
        )
    return fields.selectExpr(
        *(
            f"{_build_cast_expr(quote(headers[f.name]), f.dataType)} AS {quote(f.name)}"
            for f in schema
        )
    )


def _build_cast_expr(text: str, kind: DataType) -> str:
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, BooleanType):
        cast_expr = is_truthy(text)
    elif isinstance(kind, IntegralType):
        cast_expr = f"CAST(if(endswith({text}, '.0'), substring_index({text}, '.', 1), {text}) AS {kind.simpleString()})"
    else:
        cast_expr = f"CAST({text} AS {kind.simpleString()})"
    return f"if({text} != '' AND {text} != 'NaN', {cast_expr}, NULL)"


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", gzip: bool = False
) -> None:
    """Write UTF-8 CSV files with headers to the directory ``path``, optionally gzipped. File names sort in row order."""
    if len(df.columns) == 1:
        # A null in the only column would produce a blank line, which is skipped. Write "" to preserve the row.
        df = (
            df.toDF("only").selectExpr("coalesce(string(`only`), '')").toDF(*df.columns)
        )
    writer = df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **(_GZIP_OPTIONS if gzip else {})
    )
    writer.csv(path, mode=mode, **_WRITE_OPTIONS)
    files.write_text(df.sparkSession, f"{path}/{_LF_ONLY}")


def export_result(df: DataFrame, folder: str, prefix: str = "result") -> str | None:
    """Export a result as CSV to a new ``<prefix>_<yyyyMMdd_HHmmss>_<tag>`` directory and return its path.

    An empty result is not exported. Persist ``df`` first if it is expensive, as the emptiness check also evaluates it.
    """
    if df.isEmpty():
        return None
    timestamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%d_%H%M%S")
    path = f"{folder}/{prefix}_{timestamp}_{uuid.uuid4().hex[:8]}"
    write_csv(prepare_for_csv(df), path, mode="errorifexists")
    return path


def prepare_for_csv(df: DataFrame) -> DataFrame:
    """Make a query result CSV-compatible by suffixing duplicate column names and serializing nested values as JSON."""
    unique_names: list[str] = []
    for name in df.columns:
        unique_names.append(
            make_unique_name(name, {used_name.lower() for used_name in unique_names})
        )
    passthrough_types = {
        "boolean",
        "byte",
        "short",
        "integer",
        "long",
        "float",
        "double",
        "decimal",
        "date",
        "string",
    }
    select_exprs = []
    for index, field in enumerate(df.schema):
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            select_exprs.append(f"to_json(c{index})")
        else:
            select_exprs.append(
                f"c{index}"
                if field.dataType.typeName() in passthrough_types
                else f"string(c{index})"
            )
    return (
        df.toDF(*(f"c{index}" for index in range(len(unique_names))))
        .selectExpr(*select_exprs)
        .toDF(*unique_names)
    )


def make_unique_name(name: str, used_names: set[str]) -> str:
    """Return the first of ``name``, ``name__2``, ``name__3``... whose lowercase form is not in ``used_names``."""
    candidate, suffix = name, 1
    while candidate.lower() in used_names:
        suffix += 1
        candidate = f"{name}__{suffix}"
    return candidate
