"""Helpers for running NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.llm.corpus import text_or_empty
from tradeloom.sources.files import locate
from tradeloom.sources.scratch import new_scratch_path
from tradeloom.sources.sizing import MIB

SLICE_BYTES = MIB // 4

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it.

    Runs once per SparkContext. If the package was imported from an archive, it is assumed to be shipped already.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, "package") + ".zip"
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(
        file_system.makeQualified(hadoop_path).toUri().toString()
    )
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays given in ``schema`` order."""
    return pa.record_batch(
        [pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)],
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns instead of record batches."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (record_batch(columns, schema) for columns in func(batches)),
        ddl,
    )


def utf8_text() -> Column:
    """Return the document text as UTF-8 bytes, which :func:`text_slices` expects in the last column."""
    return text_or_empty().cast("binary").alias("utf8")


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is at most ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return list(
        pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)])
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[list[pa.Array], list[bytes]]]:
    """Split batches by size on row boundaries, and yield each slice's passthrough columns and texts."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch.columns[-1]).to_numpy(), slice_bytes
        ):
            *passthrough, texts = batch.slice(start, end - start).columns
            yield passthrough, texts.to_pylist()


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    func: Callable[[list[bytes]], Sequence],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document: ``passthrough_cols``, then the columns ``func`` computes from a list of texts."""
    ship_package(docs.sparkSession)
    input_df = docs.select(*passthrough_cols, utf8_text())
    computed_schema = arrow_schema(ddl)
    schema = StructType([*input_df.schema.fields[:-1], *StructType.fromDDL(ddl)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in text_slices(batches, slice_bytes):
            yield pa.record_batch(
                [*passthrough, *record_batch(func(texts), computed_schema).columns],
                schema.names,
            )

    return input_df.mapInArrow(process_batches, schema)


def decode_utf8(texts: Iterable[bytes]) -> list[str]:
    """Decode texts as UTF-8, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]
