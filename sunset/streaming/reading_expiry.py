"""Keep the set of expired, unbilled readings current as readings arrive.

Readings arrive as Parquet files in a folder.  A Structured Streaming query
reads them incrementally, keeps those imported before the limit, and in
each micro-batch drops the ones that a usage row bills by guid.  The usage
set is static for the run; it is reduced to distinct guids and joined
inside ``foreachBatch``, where each micro-batch is an ordinary DataFrame.

Exactly-once output without a transactional sink: micro-batch ``n`` writes
its rows to ``<output>/batch_id=n`` with overwrite.  A batch replayed after
a crash rewrites the same folder, so the table never holds a repeat, and
the checkpoint makes a restarted query continue after the last committed
batch, so nothing is lost.  Old rows that arrive late are kept: the filter
looks at each row's own date, not at arrival order, so no watermark ever
drops them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunset.functions.dates import ts
from sunset.operators.eligibility import unmatched
from sunset.sources.workdir import exists, work_root

OUTPUT_COLUMNS = ["reading_id", "guid", "date_imported", "logical_unit_id"]

#: Every micro-batch meets the whole set of billed guids, so it takes up to so many times the set's size in reading files.
BATCH_TO_BILLED = 4


def start_expiry_stream(spark: SparkSession, source_dir: str, schema: StructType, usage: DataFrame,
                        limit: datetime, output: str, checkpoint: str, files_per_batch: int | None = None,
                        file_glob: str = "*.parquet", available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the files present are consumed.

    Without ``files_per_batch``, micro-batches grow with the set of billed guids.  Batches of a
    fixed size would shuffle that set once for each of them: with ten times the data, a
    hundred times as many bytes.
    """
    # The usage set is static for the run: reduce it to distinct guids once and
    # checkpoint it, so micro-batches read that small set instead of rescanning usage.
    work_root(spark)
    billed = usage.select("guid").where(F.col("guid").isNotNull()).distinct().checkpoint()
    if files_per_batch is None:
        size = billed.agg(F.sum(F.octet_length("guid"))).first()[0] or 0
        pace = {"maxBytesPerTrigger": max(1, BATCH_TO_BILLED * size)}
    else:
        pace = {"maxFilesPerTrigger": files_per_batch}
    readings = (
        spark.readStream.schema(schema)
        .options(**pace)
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )
    old = readings.where(F.col("date_imported") < ts(limit)).select(*OUTPUT_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        unmatched(batch, billed, "guid").write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = old.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_expired(spark: SparkSession, output: str) -> DataFrame:
    """The accumulated expired readings, one row per reading; none before the first batch."""
    if exists(spark, output):
        return spark.read.parquet(output).select(*OUTPUT_COLUMNS)
    return spark.createDataFrame([], "reading_id long, guid string, date_imported timestamp_ntz, logical_unit_id long")
