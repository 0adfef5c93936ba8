"""Scalar expressions, built as Spark SQL strings for ``selectExpr`` and ``F.expr``."""
