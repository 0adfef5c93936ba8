"""Read delivered files and number their rows by file path and line position, the only ordering available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.sql_text import quote
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import add_running_total
from tradeloom.sources.scratch import materialize


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Prepend ``line_id``, ``file_name`` and ``line_no`` columns to a file scan. Both row numbers are 1-based.

    ``line_id`` increases across files in path order. Large files are split into blocks and read in parallel;
    each block numbers its own rows, offset by the row count of the preceding blocks, which avoids sorting the rows.
    """
    block_keys = ["_file_path", "_block_start"]
    rows_df = scan_df.selectExpr(
        "_metadata.file_path AS _file_path",
        "_metadata.file_name AS _file_name",
        "_metadata.file_block_start AS _block_start",
        "monotonically_increasing_id() AS _serial",
        "*",
    )
    # The generated IDs depend on how the files are partitioned, so materialize them before using them twice.
    rows_df = materialize(rows_df, "file-rows")
    block_stats_df = rows_df.groupBy(*block_keys).agg(
        F.expr("count(*) AS lines"), F.expr("min(_serial) AS first_serial")
    )
    offsets_df = add_running_total(
        block_stats_df, [], block_keys, "lines", "up_to"
    ).selectExpr(
        *block_keys,
        "up_to - lines - first_serial + 1 AS _id_shift",
        "min(up_to - lines) OVER (PARTITION BY _file_path) AS _before_file",
    )
    return lookup_join(
        rows_df, materialize(offsets_df, "block-offsets"), block_keys, "inner"
    ).selectExpr(
        "_serial + _id_shift AS line_id",
        "url_decode(replace(_file_name, '+', '%2B')) AS file_name",
        "_serial + _id_shift - _before_file AS line_no",
        *map(quote, scan_df.columns),
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files under ``path`` into ``line_text``, numbered by :func:`with_line_numbers`."""
    return with_line_numbers(spark.read.text(path, lineSep="\n")).withColumnRenamed(
        "value", "line_text"
    )
