"""Materialise intermediate tables in shared scratch storage and clean them up after use."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerloom.session import settings
from ledgerloom.sources.scratch import scratch_location, scratch_scope

# A job's shuffle files are no longer needed once its output is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and return a scan that survives executor loss."""
    return _write(df, scratch_location(df.sparkSession, "rows"))


def saved_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``build`` and delete the intermediate tables it created."""
    location = scratch_location(spark, "rows")
    with scratch_scope():
        return _write(build(), location)


def write_with_shuffle_cleanup(
    spark: SparkSession, writer: DataFrameWriter, location: str
) -> None:
    """Run a write and delete its shuffle files without waiting for garbage collection."""
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        writer.save(location)


def _write(df: DataFrame, location: str) -> DataFrame:
    write_with_shuffle_cleanup(df.sparkSession, df.write.format("parquet"), location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
