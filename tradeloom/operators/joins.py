"""Join helpers that handle skewed keys."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.sql_text import quote
from tradeloom.sources.scratch import cached, materialize
from tradeloom.sources.sizing import is_auto_broadcastable, estimate_size_bytes
from tradeloom.sources.small import create_local_df

_SAMPLED_ROWS_PER_PARTITION = 200
_MOST_BYTES_PER_KEY = 20

# Maximum number of 64-bit words in the join key Bloom filter, capped so that it can always be broadcast.
_FILTER_CELLS = 1 << 21


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left key columns. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    broadcast_bytes: int = 0,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension of any size (``left``, ``inner``, ``left_semi`` or ``left_anti``).

    A dimension within ``broadcast_bytes`` or the session's broadcast threshold is broadcast. A larger one uses a
    shuffle join. If ``facts`` is small, such as a micro-batch, the dimension is first pruned with a semi-join;
    otherwise, hot keys are salted to spread them across tasks. If ``facts`` is itself the result of joins, pass
    ``key_source``, a table with the same keys that is cheaper to scan.
    """
    if estimate_size_bytes(dimension) <= broadcast_bytes:
        return join_on(facts, F.broadcast(dimension), keys, how, null_safe)
    if facts.isStreaming or is_auto_broadcastable(dimension):
        return join_on(facts, dimension, keys, how, null_safe)
    fact_keys = (facts if key_source is None else key_source).select(*keys)
    if is_auto_broadcastable(fact_keys):
        return join_on(
            facts,
            join_on(dimension, fact_keys, keys, "left_semi", null_safe),
            keys,
            how,
            null_safe,
        )
    hot_keys_df = hot_keys(fact_keys, keys)
    if hot_keys_df is None:
        return join_on(facts, dimension, keys, how, null_safe)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = join_on(
            df, F.broadcast(hot_keys_df), keys, "left", null_safe=True
        )
        return with_bucket_counts.withColumn("_salt", F.expr(salt_expr)).drop("_ways")

    # Hashing the partition ID spreads even identical rows. Salts are deterministic, so task retries reproduce them.
    salt_inputs = [
        "spark_partition_id()",
        *[quote(name) for name in facts.columns if name not in keys][:1],
    ]
    facts = add_salt(facts, f"pmod(hash({', '.join(salt_inputs)}), coalesce(_ways, 1))")
    dimension = add_salt(dimension, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return join_on(facts, dimension, [*keys, "_salt"], how, null_safe).drop("_salt")


def sparse_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Run a left :func:`lookup_join` optimised for a low match rate, shuffling only the facts that may match.

    Candidates are selected with a Bloom filter on the dimension's keys. False positives increase the shuffle but
    don't change the result. Both inputs are scanned twice, so they should be materialized. Key types must match.
    """
    if facts.select(*keys).dtypes != dimension.select(*keys).dtypes:
        raise TypeError(
            f"the keys {list(keys)} must have the same types in both tables"
        )
    if is_auto_broadcastable(dimension):
        return lookup_join(facts, dimension, keys, null_safe=null_safe)
    key_hash = f"xxhash64({', '.join(map(quote, keys))})"
    word_index = f"{key_hash} & {_FILTER_CELLS - 1} AS _cell"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    bloom_filter = (
        dimension.selectExpr(word_index, f"{bitmask} AS _bits")
        .groupBy("_cell")
        .agg(F.expr("bit_or(_bits) AS _bits"))
    )
    probed = facts.selectExpr("*", word_index).join(
        F.broadcast(materialize(bloom_filter, "key-filter")), "_cell", "left"
    )
    may_match = f"({bitmask}) & ~coalesce(_bits, 0L) = 0"
    candidates, unmatched = (
        probed.filter(predicate).drop("_cell", "_bits")
        for predicate in (may_match, f"NOT ({may_match})")
    )
    joined = lookup_join(
        candidates, dimension, keys, null_safe=null_safe, key_source=facts
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find keys that each fill over half a shuffle partition, with their salt bucket counts in ``_ways``.

    With P partitions there are fewer than 2P hot keys and 6P buckets in total, so the result is safe to broadcast.
    Counts are estimated from a sample, which affects only partition balance and never the join result.
    Returns None if there are no hot keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = df.select(*keys)
    target_rows = _SAMPLED_ROWS_PER_PARTITION * num_partitions
    # Derive the sampling fraction from the size estimate to avoid a count, and raise it if the sample is too small.
    fraction = target_rows * _MOST_BYTES_PER_KEY / max(1, estimate_size_bytes(keys_df))
    while True:
        sample = keys_df.sample(min(1.0, fraction), seed=1)
        with cached(
            sample.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
        ) as key_counts:
            sample_size = key_counts.selectExpr("coalesce(sum(_rows), 0)").first()[0]
            if fraction >= 1 or 2 * sample_size >= target_rows:
                rows_per_partition = sample_size / num_partitions
                hot_key_counts = key_counts.filter(
                    F.col("_rows") > rows_per_partition / 2
                ).collect()
                break
        fraction *= target_rows / max(1, sample_size)
    if not hot_key_counts:
        return None
    rows = [
        (*row[:-1], math.ceil(4 * row[-1] / rows_per_partition))
        for row in hot_key_counts
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        schemas.table(**schemas.select_column_types(keys_df.schema), _ways=schemas.INT),
    )
