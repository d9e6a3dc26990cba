"""Multi-way routing: tag each row with the first matching rule, write each route apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: list[tuple[str, Column]], default: str, out: str = "route") -> DataFrame:
    """Add ``out``: the name of the first rule whose condition holds, else ``default``.

    Every row gets exactly one route, in one pass, with no copies of the data.
    """
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)))


def write_routes(df: DataFrame, base: str, route_col: str = "route", mode: str = "append") -> None:
    """Write each route to its own output folder ``base/route=<name>/`` in one job."""
    df.write.mode(mode).partitionBy(route_col).parquet(base)


def length_rules(length: Column) -> list[tuple[str, Column]]:
    """Token-length routes: 3-4 and 5-6 letters, and 8 or more; 1, 2 and 7 stay on the main output."""
    return [("rejected-3", length.between(3, 4)),
            ("rejected-5", length.between(5, 6)),
            ("rejected-7", length >= 8)]
