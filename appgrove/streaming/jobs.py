"""Streaming versions of cleaning, popularity, breadth and request serving.

Each job reads new Parquet files of a folder as they arrive (``pathGlobFilter`` picks
one table's files), keeps its progress and state in a checkpoint folder, and writes to
a table folder:

* cleaned rows go through Spark's file sink, which commits each micro-batch exactly
  once through its own log;
* running aggregates are written per micro-batch as the rows whose value changed
  (update mode), tagged with the batch id. A batch replayed after a restart writes the
  same rows again, so readers take, per key, the row of the highest batch id; the
  result is the same as an uninterrupted run.

``run_*`` functions process everything available and stop (``availableNow``), which
is how a scheduled job drains a landing folder; pass another trigger to keep them running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from appgrove.config import RecommenderConfig
from appgrove.operators import cleaning as C
from appgrove.operators.recommender import RecommenderModel
from appgrove.operators.serving import answer_requests
from appgrove.sources.tables import INTERACTIONS, REC_REQUESTS, TableSpec, read_table, refuse_incomplete_files

DEFAULT = RecommenderConfig()


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str

    @staticmethod
    def under(root: str, name: str) -> "StreamPaths":
        return StreamPaths(checkpoint=f"{root}/{name}/_checkpoint", output=f"{root}/{name}/table")


def read_stream(spark: SparkSession, folder: str, spec: TableSpec, glob: str, max_files: int | None = None) -> DataFrame:
    """New files of ``folder`` matching ``glob`` as a stream with the declared schema.

    A file without a required column stops the stream with an error that names it, be it
    there at the start or arrive later; its rows would otherwise read as nulls.
    """
    present = read_table(spark, f"{folder}/{glob}", spec)
    schema, complete = refuse_incomplete_files(present.schema, spec)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).where(complete)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _append_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    return write


def latest_per_key(spark: SparkSession, output: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the values written by the highest batch id (replayed batches write equal rows)."""
    updates = spark.read.parquet(output)
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in value_cols])).alias("_b")
    return updates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in value_cols])


# --- cleaned landing ----------------------------------------------------------------------


def start_clean_interactions(
    spark: SparkSession, folder: str, paths: StreamPaths, glob: str = "*.parquet", max_files: int | None = None,
    available_now: bool = True, cfg: RecommenderConfig = DEFAULT,
) -> StreamingQuery:
    """Append every arriving interaction row except null-marker rows to a cleaned table."""
    stream = read_stream(spark, folder, INTERACTIONS, glob, max_files)
    clean = C.clean_interactions(stream, cfg.sentinel)
    writer = clean.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(paths.output)


def read_clean_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The cleaned table as committed by the file sink's log."""
    return spark.read.parquet(paths.output).select(*C.INTERACTION_COLUMNS)


# --- running aggregates ---------------------------------------------------------------------


def start_item_popularity(
    spark: SparkSession, folder: str, paths: StreamPaths, glob: str = "*.parquet", max_files: int | None = None,
    available_now: bool = True, cfg: RecommenderConfig = DEFAULT,
) -> StreamingQuery:
    """Keep clean interactions per app in checkpointed state; write changed counts per batch."""
    stream = read_stream(spark, folder, INTERACTIONS, glob, max_files)
    counts = (
        C.clean_interactions(stream, cfg.sentinel)
        .where(F.col("ITEM_ID").isNotNull())
        .groupBy("ITEM_ID")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
    return _trigger(writer.foreachBatch(_append_batch(paths.output)), available_now).start()


def read_item_popularity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_per_key(spark, paths.output, ["ITEM_ID"], ["count"])


def start_user_breadth(
    spark: SparkSession, folder: str, paths: StreamPaths, glob: str = "*.parquet", max_files: int | None = None,
    available_now: bool = True, cfg: RecommenderConfig = DEFAULT,
) -> StreamingQuery:
    """Keep each user's set of apps (as de-duplicated pairs) and its size in checkpointed state.

    A repeated or late row only changes a user's count when it brings a new app.
    """
    stream = read_stream(spark, folder, INTERACTIONS, glob, max_files)
    pairs = (
        C.clean_interactions(stream, cfg.sentinel)
        .where(F.col("USER_ID").isNotNull() & F.col("ITEM_ID").isNotNull())
        .select("USER_ID", "ITEM_ID")
        .dropDuplicates(["USER_ID", "ITEM_ID"])
    )
    breadth = pairs.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("breadth"))
    writer = breadth.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
    return _trigger(writer.foreachBatch(_append_batch(paths.output)), available_now).start()


def read_user_breadth(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_per_key(spark, paths.output, ["USER_ID"], ["breadth"])


# --- serving ------------------------------------------------------------------------------------


def start_serve_requests(
    spark: SparkSession, folder: str, paths: StreamPaths, model: RecommenderModel, glob: str = "*.parquet",
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Answer requests as they arrive from a model loaded once before the stream starts.

    Request ids stay in the state for good: a first delivery is answered however late it
    is, and a retried copy adds nothing however late that is. On a cluster, set the
    RocksDB state store, which keeps the ids on disk. Answers and quarantined requests are appended per batch.
    """
    index = model.index.cache()
    seeds = model.seeds.cache()
    loaded = RecommenderModel(index=index, seeds=seeds, codes=model.codes, cfg=model.cfg, keys=model.keys)
    stream = read_stream(spark, folder, REC_REQUESTS, glob, max_files)
    once = stream.dropDuplicates(["request_id"])
    answers_path, quarantine_path = f"{paths.output}/answers", f"{paths.output}/quarantine"

    def serve(batch: DataFrame, batch_id: int) -> None:
        answers, quarantined = answer_requests(batch, loaded)
        tag = F.lit(batch_id).cast("bigint")
        quarantined.withColumn("batch_id", tag).write.mode("append").parquet(quarantine_path)
        answers.withColumn("batch_id", tag).write.mode("append").parquet(answers_path)

    writer = once.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(serve)
    return _trigger(writer, available_now).start()


def read_served_answers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One answer set per request: that of the first batch that answered it."""
    answers = spark.read.parquet(f"{paths.output}/answers")
    first = answers.groupBy("request_id").agg(F.min("batch_id").alias("batch_id"))
    return answers.join(first, on=["request_id", "batch_id"], how="left_semi").select(
        "request_id", "rank", "ITEM_ID"
    ).distinct()


