"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is written to the shared folder and read
back as the next stage's documents. All stages but the last return the columns of the documents they were given.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import language, mixing, packing, quality, simhash
from panelcast.llm.queries import END_OF_TEXT, tokenizer_path
from panelcast.llm.shared import without, written
from panelcast.session import build_session
from panelcast.sources.tables import read_table

# A text is in none of the languages where its score is below this part of what 99 % of its language's labelled
# documents reach; single sentences score lower than whole documents. Without such documents the score itself decides.
LANGUAGE_SCORE_SHARE, LEAST_LANGUAGE_SCORE = 0.7, 0.2
SHINGLE_WORDS, MAX_BITS = 3, 3
# The mixture reads no document twice and leaves out up to a tenth of all tokens, from the largest sources.
MIX_SHARE, MIX_REPEATS = 0.9, 1.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, or without a label and in a language that no labelled document has."""
    profiles = language.learn_profiles(docs, "doc_id", "text", "lang")
    # Without a single labelled document there is nothing to judge by.
    if not profiles:
        return docs
    rows = docs.select(F.struct("doc_id", "lang").alias("row"), "text")
    least = F.coalesce(*[F.when(F.col("lang_pred") == lang, score) for lang, score in least_scores(docs, rows).items()],
                       F.lit(LEAST_LANGUAGE_SCORE))
    found = language.identify_languages(rows, profiles, "row")
    unknown = (F.col("lang_pred") == language.UNKNOWN) | (F.col("row.lang").isNull() & (F.col("score") < least))
    return without(docs, found.where(unknown).select("row.doc_id"))


def least_scores(docs: DataFrame, rows: DataFrame) -> dict[str, float]:
    """The least score of each language, from labelled documents that its profile has not seen."""
    profiles = language.learn_profiles(docs.where(~language.held_out()), "doc_id", "text", "lang")
    unseen = rows.where(language.held_out("row.doc_id") & F.col("row.lang").isNotNull())
    scores = language.identify_languages(unseen, profiles, "row").where("row.lang = lang_pred").groupBy("lang_pred").agg(
        F.percentile_approx("score", 0.01).alias("low"))
    return {r["lang_pred"]: LANGUAGE_SCORE_SHARE * r["low"] for r in scores.collect()}


def with_row(docs: DataFrame) -> DataFrame:
    """Documents with ``_row``, their id and a hash of their text: ids may repeat with other texts."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("hash")))


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose ``_row`` is not among ``rejected``.

    Where an id names one document, as it should, the id alone decides; only ids are written and compared then.
    """
    several = written(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_id")))
    if several.isEmpty():
        return without(docs, rejected.select("_row.doc_id"))
    shared = rejected["_row.doc_id"].eqNullSafe(several["_id"])
    rows = written(rejected.join(several, shared, "left_semi").select("_row.*").distinct().toDF("_id", "_hash"))
    kept = with_row(without(docs, rejected.join(several, shared, "left_anti").select("_row.doc_id")))
    return kept.join(rows, kept["_row.doc_id"].eqNullSafe(rows["_id"]) & (kept["_row.hash"] == rows["_hash"]), "left_anti").select(
        *docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules, and those of sources that mostly fail them."""
    judged = quality.judge_documents(with_row(docs), id_col="_row")
    return without_rows(docs, judged.where("NOT kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and that once if its row is repeated."""
    groups = written(simhash.near_duplicates(with_row(docs).select("_row", "text"), "_row", shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS))
    kept = without_rows(docs, groups.where("_row != component_id"))
    repeated = written(groups.groupBy("_row").count().where("count > 1").select("_row"))
    if repeated.isEmpty():
        return kept
    return without_rows(kept, repeated).unionByName(
        with_row(kept).join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns))


def even_out_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out part of the largest sources, so that the rest weigh more."""
    total = docs.agg(F.sum(mixing.estimated_tokens())).first()[0] or 1
    drawn = mixing.mix_sources(docs, budget_tokens=math.ceil(MIX_SHARE * total), max_repeats=MIX_REPEATS)
    return without(docs, docs.select("doc_id").join(drawn.select("doc_id"), "doc_id", "left_anti"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    pieces = packing.pack_documents(docs, tokenizer_path(), END_OF_TEXT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixture", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
