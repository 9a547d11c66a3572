"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (clustering, decontamination, exact_dedup, html_text, language_id, line_dedup,
                            packing, quality_classifier, quality_rules, simhash, substring_dedup, suffix_dedup)
from shopledger.llm.samples import remainder
from shopledger.llm.storage import stored
from shopledger.sources.tables import read_table

# Texts with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenized_pieces(read_table(spark, "documents", data_dir), tokenizer)
    digests = pieces.select("doc_id", "piece", "start", "length",
                            F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack_pieces(digests)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the first document of its near-duplicate group."""
    groups = simhash.simhash_groups(read_table(spark, "documents", data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is never learned from."""
    docs = read_table(spark, "documents", data_dir)
    held_out = remainder("doc_id", 3) == 1
    trees = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, trees).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics, whether it fails the base rules, and whether it is kept."""
    docs, labels = (read_table(spark, name, data_dir) for name in ("documents", "labels"))
    verdicts = quality_rules.judge_quality(docs, quality_rules.learn_quality(docs, labels))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "base_failed", "kept", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is never learned from."""
    docs, labels = (read_table(spark, name, data_dir) for name in ("documents", "labels"))
    held_out = remainder("doc_id", 5) == 0
    network = quality_classifier.learn_scores(docs, labels.where(~held_out))
    return quality_classifier.score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, "pages", data_dir)
    return html_text.extract_text(pages, html_text.learn_blocks(pages)).withColumn("n_chars", F.length("text"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier line of the corpus."""
    docs = read_table(spark, "documents", data_dir).select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select(
        "doc_id", "text", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    docs, benchmark = (read_table(spark, name, data_dir) for name in ("documents", "benchmark"))
    return decontamination.benchmark_matches(docs, benchmark)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, and those left without passages of 50 words from earlier documents."""
    rest = substring_dedup.remove_passages(read_table(spark, "documents", data_dir))
    return rest.select("doc_id", F.col("n_units").alias("n_words"), "n_removed",
                       F.sha2("kept", 256).alias("kept_sha256"))


def byte_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes, and those left without strings of 200 bytes that occur twice or more."""
    rest = suffix_dedup.remove_repeats(read_table(spark, "documents", data_dir))
    return rest.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's cluster of 16, its squared distance, and the sums and digest of its cluster."""
    found, centroids = clustering.cluster_vectors(read_table(spark, "embeddings", data_dir))
    found = stored(found, "assigned-vectors")
    digests = spark.createDataFrame(
        [(at, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for at, centroid in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.coalesce(F.sum("cluster_inertia"), F.lit(0)).alias("inertia"))
    # One row for each of the 16 clusters.
    about = F.broadcast(sums.join(digests, "cluster").join(F.broadcast(total)))
    return found.join(about, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that are equal but for A-Z in capitals, and the one that stays."""
    return exact_dedup.exact_groups(read_table(spark, "documents", data_dir))
