"""Tests for each stage of the corpus pipeline. The toxic word used here is synthetic."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.steps import saved
from ledgerloom.llm.tokens import tokenizer_path
from tests.llm.texts import TextGenerator, split_words
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture
def folder(frame, tmp_path):
    def write_inputs(docs, labels):
        frame(docs, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        frame(labels, "doc_id BIGINT, toxic INT").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_transforms_previous_stage_output(spark, folder):
    generator = TextGenerator()
    texts = {doc_id: generator.prose(40) for doc_id in range(100)}
    texts |= {
        doc_id: f"{generator.prose(9)} snarg {generator.prose(9)}"
        for doc_id in range(100, 120)
    }
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in texts]
    long_text = " ".join(f"w{i}" for i in range(3000))
    texts |= {
        120: texts[0],
        121: f"own words\n{texts[1]}",
        122: long_text,
        123: long_text.upper(),
    }
    texts |= {124: None, 125: "", None: "a row without an id"}
    lang_source_pairs = [("en", "src0"), ("de", "src1"), (None, None)]
    rows = [
        (doc_id, text, *generator.choice(lang_source_pairs), None)
        for doc_id, text in texts.items()
    ]
    tables_dir = folder(rows + rows[:2], labels)

    stage_df = queries.read(spark, tables_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        stage_df = saved(stage(spark, stage_df, tables_dir))
        results.append(stage_df)
    assert all(
        df.schema.toDDL() == DOCUMENT_SCHEMA.replace(", ", ",") for df in results[:-1]
    )
    non_toxic, trimmed, deduplicated, sampled = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in results[:-1]
    )
    assert texts.keys() - non_toxic.keys() == set(range(100, 120))
    assert non_toxic.keys() - trimmed.keys() == {120}
    assert collect_sorted_rows(results[1].where("doc_id = 121"), "text", "n_chars") == [
        ("own words", 9)
    ]
    assert trimmed.keys() - deduplicated.keys() == {123, 125}
    assert results[3].count() == len(sampled) and sampled.items() < deduplicated.items()
    word_counts = [
        sum(len(split_words(text)) for text in docs.values())
        for docs in (sampled, deduplicated)
    ]
    assert word_counts[0] >= int(0.8 * word_counts[1])

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = set()
    for doc_id, text in sampled.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            expected.add((doc_id, start, zlib.crc32(ids[start : start + 2048])))
    assert (
        set(collect_sorted_rows(stage_df, "doc_id", "start", "ids_crc32")) == expected
    )


def test_written_sequences_match_manifest(spark, folder, tmp_path):
    texts = [
        " ".join(f"w{doc_id}x{i}" for i in range(doc_id**3)) for doc_id in range(10)
    ]
    tables_dir = folder(
        [(doc_id, text, "en", "src0", None) for doc_id, text in enumerate(texts)], []
    )
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.write_sequences(spark, tables_dir, output_path)
    sequences = dict(
        collect_sorted_rows(spark.read.parquet(output_path), "sequence_id", "ids")
    )
    chunks = corpus_pipeline.run(spark, tables_dir).collect()
    assert (
        len(sequences) > 1
        and {chunk.sequence_id for chunk in chunks} == sequences.keys()
    )
    for chunk in chunks:
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        assert len(ids) == chunk.padded_tokens
        assert (
            zlib.crc32(ids[chunk.offset : chunk.offset + chunk.length])
            == chunk.ids_crc32
        )


def test_empty_input_returns_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).collect() == []
