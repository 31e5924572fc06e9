"""Helpers for building column expressions."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, array_remove, expr, get

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return a `Column` unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column


def null_if(value: Column, *sentinels: object) -> Column:
    """Replace any of `sentinels` with null. Intended for expressions that are expensive to evaluate.

    `when` would evaluate the expression twice, and Spark's `nullif` moves it into a separate
    projection, which makes an extra copy of every column in a wide row.
    """
    value_array = array(value)
    for sentinel in sentinels:
        value_array = array_remove(value_array, sentinel)
    return get(value_array, 0)


def null_on_error(spark: SparkSession, value: Column) -> Column:
    """Return the value, or null if evaluating it raises an error, like Spark's `try_` functions."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    try_expr = jvm_sql.catalyst.expressions.TryEval(
        spark._jsparkSession.expression(value._jc)
    )
    return Column(jvm_sql.classic.ExpressionUtils.column(try_expr))
