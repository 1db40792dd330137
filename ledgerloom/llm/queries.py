"""Queries that run the operators with production settings on the full tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    capture_index,
    language,
    line_dedup,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    warc,
)
from ledgerloom.llm.documents import in_fold, text_or_empty, words
from ledgerloom.llm.pii_spans import BASE_KINDS
from ledgerloom.llm.steps import saved
from ledgerloom.llm.tokens import tokenizer_path
from ledgerloom.sources.scratch import scratch_location, scratch_scope
from ledgerloom.sources.tables import table_location

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
LINE_SIMILARITY = 0.8

TOXICITY_THRESHOLD = 0.7
# (number of folds, holdout fold). The holdout is excluded from training and used for evaluation.
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (4, 2)

QUERY_SPACING = 50
NEIGHBOURS = 5
RELAXATION = 2.0

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048

# The sources of each curated domain. All others are web text.
DOMAINS = {
    "reference": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7", "src8"],
    "forums": ["src9", "src10", "src11", "src12"],
}
RECIPE = mixing.MixRecipe(
    levels=[
        mixing.MixLevel(
            "domain", {"web": 0.4, "reference": 0.25, "news": 0.2, "forums": 0.15}
        ),
        mixing.MixLevel(
            "lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default=0.02
        ),
        mixing.MixLevel("source", size_exponent=0.5),
    ],
    max_epochs=3,
    seed=42,
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(tables_dir, name))


def domain() -> Column:
    curated = [
        F.when(F.col("source").isin(sources), name) for name, sources in DOMAINS.items()
    ]
    return F.coalesce(*curated, F.lit("web"))


def word_count() -> Column:
    """Count words, the tokenizer-independent unit used for data mix budgets."""
    return F.size(words(text_or_empty())).cast("long")


def train_toxicity_detector(spark: SparkSession, tables_dir: str) -> toxicity.Detector:
    """Train a toxicity detector on the labelled documents, excluding the holdout fold."""
    labels = read(spark, tables_dir, "labels").where(~in_fold(*TOXICITY_HOLDOUT))
    with scratch_scope():
        return toxicity.train_detector(read(spark, tables_dir, "documents"), labels)


def token_chunks(docs: DataFrame) -> DataFrame:
    return packing.tokenize_and_chunk(
        docs, tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Return the padded token ids of the sequences that ``packing_manifest`` describes."""
    return packing.assemble_sequences(
        packing.pack(token_chunks(docs), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum in place of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    chunks_df = token_chunks(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    padded_length = packing.padded_length(F.col("sequence_tokens"), SEQUENCE_TOKENS)
    return packing.pack(chunks_df, SEQUENCE_TOKENS).withColumn(
        "padded_tokens", padded_length
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    docs = read(spark, tables_dir, "documents")
    groups_df = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, and the number of lines removed."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, LINE_SIMILARITY)


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one with an id divisible by 50."""
    vectors = read(spark, tables_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_SPACING == 0)
    return neighbours.search(
        neighbours.build_index(vectors), queries, NEIGHBOURS, RELAXATION
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a data mix the size of the corpus, with one row each time a document is sampled."""
    sizes_df = read(spark, tables_dir, "documents").select(
        "doc_id",
        domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("tokens"),
    )
    return mixing.mix(saved(sizes_df), F.col("tokens"), RECIPE)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = read(spark, tables_dir, "documents")
    return toxicity.score_documents(
        docs, train_toxicity_detector(spark, tables_dir)
    ).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return pii.detect_pii(read(spark, tables_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to temporary WARC archives, read them back and index their capture history."""
    location = scratch_location(spark, "archives")
    with scratch_scope():
        warc.write_archives(read(spark, tables_dir, "pages"), location)
    index_df = capture_index.build_capture_index(warc.read_archives(spark, location))
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_df.select(*record_cols, "url_key", "date", "position", "capture_no")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the holdout fold."""
    docs = read(spark, tables_dir, "documents")
    is_holdout = in_fold(*LANGUAGE_HOLDOUT)
    predictions = language.identify_languages(
        docs, language.train_identifier(docs.where(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), *predictions.columns[1:]
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and filter result, using thresholds certified per language."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels")
    return quality.quality_verdicts(docs, labels)
