"""Jobs that pair rows of two streams or of one stream: window joins and a sequence pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import window_join
from eventflow.operators.patterns import followed_by
from eventflow.sources.tables import read_table


def paired_in_windows(grades: DataFrame, salaries: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Every grade with every salary of the same name, once for each window that holds both; tables or streams."""
    g = grades.withColumnRenamed("seq", "grade_seq").withColumnRenamed("ts", "g_ts")
    s = salaries.withColumnRenamed("seq", "salary_seq").withColumnRenamed("ts", "s_ts")
    return window_join(g, s, ["name"], "g_ts", "s_ts", size, slide).select(
        "grade_seq", "salary_seq", "name", "window_start", "grade", "salary")


def tumbling_window_join(spark: SparkSession, base: str, size: str = "2 seconds") -> DataFrame:
    return paired_in_windows(read_table(spark, base, "grades"), read_table(spark, base, "salaries"), size)


def sliding_window_join(spark: SparkSession, base: str, size: str = "10 seconds",
                        slide: str = "3 seconds") -> DataFrame:
    pairs = paired_in_windows(read_table(spark, base, "grades"), read_table(spark, base, "salaries"), size, slide)
    return pairs.select("grade_seq", "salary_seq", "window_start", "name", "grade", "salary")


def pattern_pairs(spark: SparkSession, base: str, first_id: int = 42, then_above: int = 15,
                  within_seconds: float = 3.0) -> DataFrame:
    """Per name, every event with id 42 followed (in arrival order) by an id above 15
    less than three seconds of event time later."""
    ev = read_table(spark, base, "pattern_events")
    pairs = followed_by(ev, ["name"], "ts", ["arrival_ts", "seq"], F.col("id") == first_id,
                        F.col("id") > then_above, within_seconds,
                        first_cols=["seq", "ts", "arrival_ts"], then_cols=["seq", "ts", "arrival_ts", "id"])
    return pairs.select(F.col("x_seq").alias("first_seq"), F.col("y_seq").alias("then_seq"), "name",
                        F.col("x_ts").alias("first_ts"), F.col("y_ts").alias("then_ts"),
                        F.col("y_id").alias("then_id"))
