"""Test the pipeline from raw documents to training mix on synthetic documents with injected defects."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, words

# Besides the standard columns, include some whose names collide with operator output columns.
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "rejected boolean, spans int, row int, `odd.name` int"
)


def generate_language_text(seed: int, num_words: int = 150) -> str:
    return " ".join(random.Random(seed).choices(words(seed % 2, 300), k=num_words))


QUESTION = generate_language_text(1000, 20)
PASSAGE = generate_language_text(1002, 60)
CLEAN_TEXTS = {n: generate_language_text(n) for n in range(30)}
INJECTED_TEXTS = {
    100: CLEAN_TEXTS[0],
    102: apply_random_edits(CLEAN_TEXTS[2], 1, 1),
    104: f"{generate_language_text(104)}<{PASSAGE}",
    106: f"{PASSAGE}>{generate_language_text(106)}",
    108: PASSAGE,
    110: f"{generate_language_text(110)} {QUESTION.replace(' ', ', ')}",
    112: None,
    114: "",
    116: "1234 5678",
}


def write_data_folder(spark, folder, texts) -> str:
    rows = [
        (n, text, "ab"[n % 2], f"s{n % 3}", len(text or ""), True, 1, 2, 3)
        for n, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    folder = write_data_folder(
        spark,
        tmp_path,
        [*CLEAN_TEXTS.items(), *INJECTED_TEXTS.items(), (1, CLEAN_TEXTS[1])],
    )
    docs, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{folder}/{name}")
        removed_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
        assert docs.schema == input_docs.schema
    assert list(removed_ids.values()) == [{112, 114, 116}, {100, 102}, {108}, {110}]
    expected = CLEAN_TEXTS | {
        104: f"{generate_language_text(104)}<",
        106: f">{generate_language_text(106)}",
    }
    assert sorted((row.doc_id, row.text, *row[4:]) for row in docs.collect()) == [
        (n, text, len(text), True, 1, 2, 3) for n, text in expected.items()
    ]

    sampled_word_count = sum(
        len(row.text.split()) for row in corpus_pipeline.run(spark, folder).collect()
    )
    assert sampled_word_count == pytest.approx(1.5 * 150 * len(expected), abs=2)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
