"""Jobs over the ``text_lines`` stream: tokens, routing, word counts and trending words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import ascii_lower, tokens
from eventflow.operators.ranking import windowed_top_n
from eventflow.operators.routing import length_rules, route, write_routes
from eventflow.operators.windows import window_agg
from eventflow.session import scratch_path
from eventflow.sources.tables import read_table


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def tokenize(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence with its 0-based ``position``; other columns kept."""
    cols = keep if keep is not None else [c for c in df.columns if c != text]
    return df.select(*cols, F.posexplode(tokens(text)).alias("position", "token"))


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    t = tokenize(lines(spark, base), keep=["line_id", "source", "event_ms"])
    return t.select("line_id", F.col("position").cast("int"), "token", "source", "event_ms")


def lower_tokens(spark: SparkSession, base: str, keep: list[str]) -> DataFrame:
    t = tokenize(lines(spark, base), keep=keep)
    return t.withColumn("word", ascii_lower(F.col("token")))


def routed_tokens(spark: SparkSession, base: str) -> DataFrame:
    t = lower_tokens(spark, base, ["line_id"])
    r = route(t.withColumn("token", F.col("word")), length_rules(F.length("token")), "main")
    return r.select("line_id", F.col("position").cast("int"), "token", "route")


def token_length_routing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Route lower-cased tokens by length; each route is written to its own folder."""
    r = routed_tokens(spark, base)
    target = out or scratch_path(spark, "token-routes")
    write_routes(r, target)
    return (spark.read.schema("line_id bigint, position int, token string, route string")
            .parquet(target).select("line_id", "position", "token", "route"))


def word_totals(spark: SparkSession, base: str) -> DataFrame:
    t = lower_tokens(spark, base, ["line_id"])
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                 F.count_distinct("line_id").alias("lines"))


def approx_heavy_hitter_words(spark: SparkSession, base: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens.

    Counting is a hash aggregate with map-side combine, so memory per task is
    bounded by the distinct words it holds (and spills beyond); the counts are
    exact, which meets any error bound.  Only the total token count reaches
    the driver, as one number.
    """
    t = lower_tokens(spark, base, ["line_id"])
    counts = t.groupBy("word").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = t.agg(F.count(F.lit(1))).first()[0] or 0
    return counts.where(F.col("estimated_count") * F.lit(1.0) >= F.lit(support * total))


def windowed_word_count(spark: SparkSession, base: str) -> DataFrame:
    t = lower_tokens(spark, base, ["line_id", "event_ms"]).where(F.col("event_ms").isNotNull())
    t = t.withColumn("event_time", F.timestamp_millis("event_ms"))
    return window_agg(t, ["word"], "event_time", "10 seconds", "5 seconds",
                      [F.count(F.lit(1)).alias("count")])


def trending_words(spark: SparkSession, base: str) -> DataFrame:
    """Every 10 s, the 10 most frequent case-sensitive words of the last 30 s of arrival time."""
    t = tokenize(lines(spark, base), keep=["arrival_ts"]).withColumnRenamed("token", "word")
    return windowed_top_n(t, "word", "arrival_ts", "30 seconds", "10 seconds", 10)
