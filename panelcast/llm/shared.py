"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import run_dir


def written(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written as Parquet and read back: computed once, safe from lost executors, and of a size Spark knows."""
    path = f"{run_dir(df.sparkSession, 'llm')}/table"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents whose id is not among ``rejected``. Only ids are written; Spark chooses the join by their size."""
    ids = written(rejected.select(F.col(id_col).alias("_rejected")).distinct())
    return docs.join(ids, docs[id_col] == ids["_rejected"], "left_anti")
