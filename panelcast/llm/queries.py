"""Jobs that apply each operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (byte_pairs, centroids, embeddings, html_text, language, mixing, packing, quality, simhash,
                           tokenizer, urls, warc)
from panelcast.llm.shared import written
from panelcast.session import run_dir
from panelcast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_TEXT = 1
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A file in the folder that TOKENIZER_DIR names, on the driver and on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back from them, equal payloads stored once."""
    path = f"{run_dir(spark, 'warc')}/archives"
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(warc.read_warc(spark, path, with_payload=False))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every web page by url rules and by its host's place in the link graph."""
    return urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labelled ones is kept out of the profiles to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~language.held_out()), "doc_id", "text", "lang")
    return language.identify_languages(docs, profiles).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_TEXT)
    return packing.piece_digests(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether its text and its source pass."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokenizer.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_vectors(read_table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn from all sources at evened-out weights, in reading order by ``position``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", F.col("mix_source").alias("source"), "epoch", "position", F.col("mix_tokens").alias("tokens"))


def byte_pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by merge ranks and decoded again: token count and digests of ids and bytes."""
    path = tokenizer_path(RANKS_FILE)
    coded = byte_pairs.decode_documents(byte_pairs.encode_documents(read_table(spark, data_dir, "documents"), path), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, the summed distances of its cluster and of all, and its centroid's digest."""
    assigned, places = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = written(assigned)
    by_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = by_cluster.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # One row for each centroid.
    clusters = by_cluster.join(total).join(places.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repeat_digests(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text."""
    # The greatest length; then the smallest start and period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
                                                   F.lit("\n")))
    return collapsed.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
        (-F.col("_longest.less")).alias("length"), F.col("_longest.period").alias("period"),
        F.floor(-1000 * F.col("_longest.less") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
