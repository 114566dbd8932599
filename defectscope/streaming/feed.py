"""Ingest the tracker's export lines as they land.

Each micro-batch is parsed, accepted lines go to ``events`` and rejected
lines to ``quarantine``.  Both tables are partitioned by micro-batch id and
written with dynamic partition overwrite, so a batch replayed after a
failure replaces its own earlier output: every line lands exactly once.
Both tables exist, empty, before the first batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope import schemas
from defectscope.operators import feed as feed_ops

TABLES = {"events": feed_ops.accepted, "quarantine": feed_ops.rejected}


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    parsed = feed_ops.parse_dates(batch)
    for table, lines in TABLES.items():
        _append_batch(lines(parsed), f"{out_dir}/{table}", batch_id)


def run_feed_stream(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the ingest stream; with ``available_now`` it stops once caught up."""
    ingest_batch(feed_stream.sparkSession.createDataFrame([], schemas.DEFECT_FEED), -1, out_dir)
    writer = (
        feed_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, out_dir: str, table: str, columns) -> DataFrame:
    """An ingested table without its batch partition column."""
    no_lines = feed_ops.parse_dates(spark.createDataFrame([], schemas.DEFECT_FEED))
    return spark.read.schema(TABLES[table](no_lines).schema).parquet(f"{out_dir}/{table}").select(*columns)
