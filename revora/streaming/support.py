"""Streaming support answers: answer chat turns as they arrive.

Every micro-batch appends its raw turns to a turn log partitioned by batch
and by conversation bucket, then re-answers only the conversations it
touched, reading their turns from the touched buckets only (partition
pruning, then a semi-join on conv_id). A late turn therefore
takes its own place and updates the answers of the turns after it, and a
restart resumes from the checkpoint without losing or doubling turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.plans.support import answers, assistant
from revora.sources.tables import SCHEMAS
from revora.streaming import logs

ANSWER_SCHEMA = (
    "conv_id BIGINT, turn INT, customer_id BIGINT, answer_type STRING, answer STRING, source_ids ARRAY<BIGINT>, "
    "batch_id BIGINT"
)


CONVERSATION_BUCKETS = 256


def run_support_answers(spark: SparkSession, folder: str, shoppers: DataFrame, faq: DataFrame,
                        catalog: DataFrame, job: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> str:
    out = logs.output_path(spark, job, out_dir)
    turn_log, answer_log = f"{out}/turns", f"{out}/answers"
    turns = logs.stream_source(spark, folder, "chat_turns", SCHEMAS["chat_turns"], max_files_per_trigger)
    bucket = F.pmod(F.xxhash64("conv_id"), F.lit(CONVERSATION_BUCKETS)).cast("int")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The turn log is partitioned by conversation bucket, so re-reading the
        # touched conversations scans only their buckets (at most the bucket
        # count of small values comes back to the driver).
        keyed = batch.withColumn("conv_bucket", bucket)
        keyed.write.mode("overwrite").partitionBy("conv_bucket").parquet(f"{turn_log}/batch_id={batch_id}")
        buckets = [r[0] for r in keyed.select("conv_bucket").distinct().collect()]
        touched = batch.select("conv_id").distinct()
        history = (
            logs.read_log(spark, turn_log, SCHEMAS["chat_turns"] + ", batch_id BIGINT, conv_bucket INT")
            .where((F.col("batch_id") <= batch_id) & F.col("conv_bucket").isin(buckets))
            .drop("batch_id", "conv_bucket")
            .join(touched, "conv_id", "left_semi")
        )
        state, calls = assistant(history, shoppers, faq, catalog)
        logs.write_batch(answers(state, calls, shoppers, faq, catalog), answer_log, batch_id)

    q = (
        turns.writeStream.foreachBatch(apply).option("checkpointLocation", logs.progress_path(out))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return out


def current_answers(spark: SparkSession, out: str) -> DataFrame:
    rows = logs.read_log(spark, f"{out}/answers", ANSWER_SCHEMA)
    return logs.latest(rows, ["conv_id", "turn"], ["batch_id"],
                       ["customer_id", "answer_type", "answer", "source_ids"])
