"""Helpers for building SQL expressions and query plans."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Alias each SQL expression by its keyword: ``agg(*aliased_exprs(n_orders="count(*)"))``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quoted(text: str) -> str:
    """Return the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Return the values as comma-separated SQL string literals."""
    return ", ".join(map(quoted, values))


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending each table's name as ``label_col``."""
    labelled = (
        df.selectExpr(f"{quoted(name)} AS {label_col}", "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def with_column_evaluated_once(
    df: DataFrame, col_name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream use.

    Spark inlines a regular column's expression into every filter on it, repeating expensive work
    such as tokenization. Generator output cannot be inlined.
    """
    return df.withColumn(col_name, F.explode(F.array(expression)))
