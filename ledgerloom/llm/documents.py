"""Shared helpers for document DataFrames, which have an integer ``doc_id`` and a ``text``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.steps import saved


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Keep all null-id rows.

    Only texts with duplicate ids are shuffled, and each task first reduces them to one per id.
    """
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = saved(counts.where(F.col("count") > 1).select("doc_id"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    window = Window.partitionBy("doc_id").orderBy(F.col("row.text").desc())
    deduped = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .withColumn("choice", F.row_number().over(window))
        .where(F.col("choice") == 1)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )
