"""Deterministic exact-size sampling, with helpers to split and recombine a DataFrame."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.sql_text import quote, row_hash
from tradeloom.sources.scratch import cached, materialize

# Fraction of the merged trades routed to the stream, and the sampling seed.
STREAM_FRACTION = 0.05
SEED = 42

_COPIES_PER_BLOCK = 10_000
_BITS_PER_STEP = 12
_SORTED_TICKETS = 10_000

# The Bloom-style filter of row hashes is capped at this many 64-bit words, so it can always be broadcast.
_FILTER_CELLS = 1 << 21
_CELL = f"_first & {_FILTER_CELLS - 1} AS _cell"
_BIT = "shiftleft(1L, int(_second & 63))"


def mark_sample(
    df: DataFrame, fraction: float = STREAM_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``sampled`` flag that is true for exactly ``fraction * n`` rows, rounded half to even.

    Each row is hashed on its values, and the rows with the smallest hashes are sampled. The result depends only on
    the data and the seed, not on row order or partitioning. No unique key is required: duplicate rows are numbered
    so that each gets its own hash.

    The threshold is computed from the hashes alone, so nearly all rows are flagged without being shuffled. Only
    duplicates that straddle the threshold need a shuffle. ``df`` is scanned more than once and should be materialized.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    columns = [quote(name) for name in df.columns]
    hashed = df.selectExpr(
        "*",
        f"{row_hash(df.columns, seed)} AS _first",
        f"{row_hash(df.columns, ~seed)} AS _second",
    )

    with cached(_count_duplicates(hashed.select("_first", "_second"))) as counts:
        copies = _explode_duplicates(counts)
        hashes = copies.selectExpr(
            "xxhash64(_first, _copy) AS _ticket",
            "xxhash64(_second, _copy) AS _tie_break",
        )
        threshold = _find_hash_threshold(hashes, Fraction(str(fraction)))
        split_duplicates = copies.filter(
            f"_copy > 0 AND {_is_sampled_expr('_copy', threshold)} != {_is_sampled_expr('0L', threshold)}"
        )
        bitmap = (
            split_duplicates.selectExpr(_CELL, "_second")
            .groupBy("_cell")
            .agg(F.expr(f"bit_or({_BIT}) AS _bits"))
        )
        bitmap = df.sparkSession.createDataFrame(bitmap.toArrow(), bitmap.schema)

    # False positives from the filter are shuffled unnecessarily but still get the correct flag.
    joined = hashed.selectExpr("*", _CELL).join(F.broadcast(bitmap), "_cell", "left")
    matches_filter = f"coalesce(_bits, 0) & {_BIT} != 0"
    candidate_counts = materialize(
        _count_duplicates(joined.filter(matches_filter).drop("_cell", "_bits")),
        "parting-copies",
    )
    unshuffled = joined.filter(f"NOT ({matches_filter})").selectExpr(
        *columns, f"{_is_sampled_expr('0L', threshold)} AS sampled"
    )
    return unshuffled.union(
        _explode_duplicates(candidate_counts).selectExpr(
            *columns, f"{_is_sampled_expr('_copy', threshold)} AS sampled"
        )
    )


def _is_sampled_expr(copy: str, threshold: tuple[int, int] | None) -> str:
    if threshold is None:
        return "false"
    hash_expr = f"xxhash64(_first, {copy})"
    tie_breaker = f"xxhash64(_second, {copy})"
    return f"({hash_expr} < {threshold[0]}L OR ({hash_expr} = {threshold[0]}L AND {tie_breaker} <= {threshold[1]}L))"


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*map(quote, rows.columns)).agg(F.count("*").alias("_copies"))


def _explode_duplicates(counts: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, indexed by ``_copy``. Heavily duplicated rows are split across tasks."""
    block_size = _COPIES_PER_BLOCK
    blocks = counts.filter(f"_copies <= {block_size}").selectExpr("*", "0L AS _start")
    skewed = counts.filter(f"_copies > {block_size}")
    if not skewed.isEmpty():
        # Blocks are tiny until exploded. Without an explicit partition count, AQE would coalesce them again.
        num_partitions = int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        block_starts = skewed.selectExpr(
            "*", f"explode(sequence(0L, _copies - 1, {block_size})) AS _start"
        )
        blocks = blocks.union(
            block_starts.repartition(num_partitions, "_first", "_start")
        )
    return blocks.selectExpr(
        "*",
        f"explode(sequence(_start, least(_start + {block_size}, _copies) - 1)) AS _copy",
    )


def _find_hash_threshold(
    hashes: DataFrame, fraction: Fraction
) -> tuple[int, int] | None:
    """Return the largest sampled (hash, tie-breaker) pair, if any, using radix selection to avoid a global sort."""
    rank = None
    for shift in range(64 - _BITS_PER_STEP, 0, -_BITS_PER_STEP):
        prefix_expr = f"shiftright(_ticket, {shift})"
        bucket_counts = sorted(hashes.groupBy(F.expr(prefix_expr)).count().collect())
        if rank is None:
            rank = round(
                fraction * sum(bucket_size for _, bucket_size in bucket_counts)
            )
            if rank == 0:
                return None
        for prefix, bucket_size in bucket_counts:
            if rank <= bucket_size:
                break
            rank -= bucket_size
        hashes = hashes.filter(f"{prefix_expr} = {prefix}")
        if bucket_size <= _SORTED_TICKETS:
            break
    return tuple(hashes.orderBy("_ticket", "_tie_break").offset(rank - 1).first())


def split_exact(
    df: DataFrame, fraction: float = STREAM_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the :func:`mark_sample` sample and its complement. Each input row goes to exactly one."""
    flagged = mark_sample(df, fraction, seed)
    return flagged.filter("sampled").drop("sampled"), flagged.filter(
        "NOT sampled"
    ).drop("sampled")


def union_batch_stream(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Union batch and streamed rows by column name, keeping duplicates."""
    return batch.unionByName(streamed, allowMissingColumns=True)
