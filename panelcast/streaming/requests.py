"""Answer multi-day forecast requests as they arrive on a stream, each exactly once.

Requests are read as a file stream and scored against the static table of
stored forecasts with the same rules as the batch scorer. Every micro-batch
writes its answers to its own folder, named by the batch id, with overwrite:
a batch replayed after a failure rewrites the same folder, so each request
is answered exactly once across restarts. No watermark drops late arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.scoring import score_horizons
from panelcast.session import cut_lineage
from panelcast.sources.tables import SCHEMAS

ANSWER_SCHEMA = ("request_id BIGINT, step INT, ds DATE, prediction DOUBLE, lower DOUBLE, upper DOUBLE, "
                 "day_name STRING, error STRING")


def start(spark: SparkSession, landing_dir: str, served: DataFrame, answers_dir: str, checkpoint_dir: str,
          files_per_batch: int = 4, available_now: bool = True):
    # Reduced once, not in every micro-batch.
    served = cut_lineage(served)
    stream = (spark.readStream.schema(SCHEMAS["forecast_requests"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))

    def answer_batch(batch: DataFrame, epoch_id: int) -> None:
        score_horizons(batch, served).write.mode("overwrite").parquet(f"{answers_dir}/batch={epoch_id}")

    writer = stream.writeStream.foreachBatch(answer_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, landing_dir: str, served: DataFrame, answers_dir: str, checkpoint_dir: str,
               files_per_batch: int = 4) -> DataFrame:
    query = start(spark, landing_dir, served, answers_dir, checkpoint_dir, files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_answers(spark, answers_dir)


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{answers_dir}/batch=*")
