"""Bit packing for booleans. Shuffles and sorts use eight bytes per column, so indicators would dominate row size."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from tradeloom.functions.sql_text import quote, with_expressions

_FLAGS_PER_WORD = 63


def pack_flags(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Pack non-nullable booleans into bigints. Return the DataFrame and the SQL to restore each original column."""
    flag_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, BooleanType) and not field.nullable
    ]
    pack_exprs = {}
    unpack_exprs = {name: quote(name) for name in df.columns}
    for start in range(0, len(flag_columns), _FLAGS_PER_WORD):
        packed_column = f"_flags_{start}"
        masks = {
            name: f"{1 << bit}L"
            for bit, name in enumerate(flag_columns[start : start + _FLAGS_PER_WORD])
        }
        pack_exprs[packed_column] = " | ".join(
            f"if({quote(name)}, {mask}, 0L)" for name, mask in masks.items()
        )
        unpack_exprs |= {
            name: f"({packed_column} & {mask} != 0)" for name, mask in masks.items()
        }
    return with_expressions(df, pack_exprs, drop=flag_columns), unpack_exprs
