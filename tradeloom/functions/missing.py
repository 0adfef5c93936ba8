"""Normalize missing values to null. Upstream systems write both null and NaN, and Spark treats NaN as a value."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from tradeloom.functions.sql_text import quote, with_expressions


def null_if_nan(expr: str) -> str:
    """Cast the expression to double, replacing NaN with null."""
    return f"nanvl(double({expr}), NULL)"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return (
        with_expressions(df, {name: null_if_nan(quote(name)) for name in float_columns})
        if float_columns
        else df
    )
