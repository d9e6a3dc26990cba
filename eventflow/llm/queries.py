"""Jobs over the corpus tables in folder ``base``: documents, labels, benchmark items, embeddings and web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import (decontaminate, fill_middle, licenses, main_text, near_dedup, perplexity, pieces, pii, sharding,
                           token_files, vector_search, whitening)
from eventflow.session import scratch_path

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity of every document and whether it passes its language's threshold, to drop junk before training."""
    trusted = _table(spark, base, "labels").where("quality = 1 and toxic = 0")
    return perplexity.judge_quality(_table(spark, base, "documents"), trusted, ["doc_id", "lang"])


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data per document: counts of the strict kinds, and all spans."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = pii.find_pii(docs, pii.learn_spans(docs)).select("doc_id", "spans")
    base_spans = F.filter("spans", lambda s: s["base"])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def strict(kind: str):
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    counts = [strict(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(told(base_spans), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, for 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, base, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def piece_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text they decode to."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    coded = pieces.encode_texts(docs, pieces.read_model(), decoded="text")
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """License texts found in the documents, to keep or drop sources by their terms."""
    return licenses.find_licenses(_table(spark, base, "documents"), licenses.template_table(spark))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, searched among all."""
    vectors = _table(spark, base, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids as ORC files and index the run of ids they hold."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, base, "documents"), path, token_files.read_tokenizer(), END_OF_DOCUMENT)
    return token_files.token_index(spark, path)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited."""
    return decontaminate.benchmark_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, by distinct pairs of neighbouring words."""
    return near_dedup.near_duplicate_groups(_table(spark, base, "documents"), shingle_words=2, min_percent=80)


def article_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other parts around it."""
    pages = _table(spark, base, "pages")
    return main_text.extract_articles(pages, main_text.learn_weights(pages))


def filled_middles(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged for learning to fill in a middle, as digests of the output and of the text rebuilt from it."""
    moved = fill_middle.move_middles(_table(spark, base, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the four directions of most variance, scaled to unit variance."""
    return whitening.whiten(_table(spark, base, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
