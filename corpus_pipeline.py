"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return rows of the documents
table. Every result is materialised to shared storage before the next stage reads it. As a script,
``corpus_pipeline.py TABLES OUTPUT`` writes the padded sequences used for training.
"""

import argparse
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import line_dedup, mixing, queries, simhash, toxicity
from ledgerloom.llm.steps import saved_result
from ledgerloom.session import build_session
from ledgerloom.sources.scratch import scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Limit mixing to one epoch so that it doesn't reintroduce duplicates and doc_id stays unique.
RECIPE = replace(queries.RECIPE, share=0.8, max_epochs=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null or empty texts."""
    detector = queries.train_toxicity_detector(spark, sf_dir)
    return toxicity.drop_toxic(
        docs.select(DOCUMENT_COLUMNS), detector, queries.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, recompute ``n_chars``, and drop documents that lose all their words.

    Texts that had no words to begin with are unchanged. Rows are deduplicated by ``doc_id``.
    """
    deduped = line_dedup.remove_repeated_lines(
        docs.select(DOCUMENT_COLUMNS), queries.LINE_SIMILARITY
    )
    is_unchanged = F.col("lines_removed") == 0
    return (
        deduped.where(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. All texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count using ``RECIPE``. A null source counts as web text."""
    with_domain = docs.select(DOCUMENT_COLUMNS).withColumn("domain", queries.domain())
    return mixing.mix(with_domain, queries.word_count(), RECIPE).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences. A null or empty text has only an EOS token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Empty input gives an empty result."""
    return _run_stages(STAGES, spark, sf_dir)


@scratch_scope()
def write_sequences(spark: SparkSession, sf_dir: str, location: str) -> None:
    """Write the token ids of the sequences in ``run``'s manifest. ``location`` must not exist."""
    queries.training_sequences(_run_stages(STAGES[:-1], spark, sf_dir)).write.parquet(
        location
    )


def _run_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = saved_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        write_sequences(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
