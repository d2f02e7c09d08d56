"""Streaming sources and topic sinks.

Live deployments read topics from Kafka (``topic_source(..., fmt="kafka", ...)``); offline runs
and tests read the captured tables as file streams. A table stored as one Parquet file is read
through an exact one-file glob, since the file stream source lists folders or globs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream with its stored schema (``<base>/<name>.parquet`` or a folder)."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    glob = path[:-1] + "[t]" if path.endswith(".parquet") else path
    return reader.parquet(glob)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream (files are picked up in modification order)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_source(spark: SparkSession, topics: list[str], fmt: str = "kafka", **options) -> DataFrame:
    """Messages of some topics as (topic, partition_id, msg_id, arrival_time, value).

    With ``fmt="kafka"`` the Kafka connector must be on the classpath (options such as
    ``kafka.bootstrap.servers``); the offset is the stable msg_id and the broker timestamp the
    arrival time. Other formats read files of the same columns from ``options["path"]``.
    """
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", ",".join(topics))
               .option("startingOffsets", options.pop("startingOffsets", "latest")).options(**options).load())
        return raw.select("topic", F.col("partition").alias("partition_id"), F.col("offset").alias("msg_id"),
                          F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"))
    path = options.pop("path")
    return spark.readStream.format(fmt).options(**options).load(path).where(F.col("topic").isin(topics))


def write_topics(batch: DataFrame, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Publish (topic, value) rows of one micro-batch.

    Kafka: one record per row on the row's topic (at-least-once; consumers key on content).
    Files: the batch is written under ``<path>/topic=<t>/batch_id=<n>`` with dynamic partition
    overwrite, so replaying a batch rewrites the same files instead of adding copies.
    """
    if fmt == "kafka":
        batch.select("topic", "value").write.format("kafka").options(**options).save()
        return
    path = options.pop("path")
    (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch_id").format(fmt).options(**options)
     .save(path))
