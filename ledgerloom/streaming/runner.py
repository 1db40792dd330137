"""Helpers to read file streams, start streaming jobs, and replay a table through a job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.session import settings, shuffle_width
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.landing import LANDING_OPTIONS
from ledgerloom.sources.scratch import scratch_location, scratch_scope
from ledgerloom.sources.store import Store

StreamingJob = Callable[[Store, DataFrame], StreamingQuery]


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: str | StructType,
    file_format: str = "json",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files arriving under ``location`` as a stream, oldest first."""
    reader = (
        spark.readStream.format(file_format).schema(schema).options(**LANDING_OPTIONS)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(location)


def start_job(
    store: Store,
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    With a trigger ``interval`` such as '1 minute', the query runs indefinitely. Without one, it
    processes the available files and stops.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/stream_progress/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


@scratch_scope()
def replay(
    store: Store, job: StreamingJob, rows: DataFrame, arrival: str, batches: int = 3
) -> None:
    """Replay a table through a job in roughly equal batches, ordered by its ``arrival`` column.

    The job stops after each batch and restarts from its checkpoint for the next one.
    """
    spark = store.spark
    staging_dir, input_dir = (
        scratch_location(spark, name) for name in ("waiting", "inbox")
    )
    bounds = rows.approxQuantile(
        arrival, [i / batches for i in range(1, batches)], 0.01
    )
    batch_col = sum(
        ((F.col(arrival) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    # One concurrent writer per batch avoids sorting and spilling rows for the partitioned write.
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(batches + 1)}
    ):
        rows.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
            staging_dir
        )
    Folder(spark, input_dir).make()
    # AQE doesn't coalesce streaming state partitions, and each one writes files in every batch.
    # Cap the partition count at the number of input files or cores, whichever is larger.
    num_files = len(Folder(spark, staging_dir).find("*/*.parquet"))
    num_partitions = min(
        shuffle_width(spark), max(num_files, spark.sparkContext.defaultParallelism)
    )
    for batch_id in range(batches):
        batch_dir = Folder(spark, f"{staging_dir}/batch={batch_id}")
        if batch_dir.exists():
            batch_dir.move_to(f"{input_dir}/{batch_id}")
            with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
                query = job(
                    store, read_file_stream(spark, input_dir, rows.schema, "parquet")
                )
            query.awaitTermination()
