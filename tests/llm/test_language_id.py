import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.llm import language_model
from tallyhouse.llm.language_id import identify_languages, train_language_identifier
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import counted, documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def sample(data_root):
    return pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def model(sample):
    return language_model.train(
        [(row["lang"], row["text"]) for row in sample[:700]], max_error=0.01
    )


def test_predicts_language_of_held_out_documents(spark, data_root, sample):
    languages = {row["doc_id"]: row["lang"] for row in sample}
    rows = document_languages(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(sample)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.03


def test_short_text_scores_are_calibrated_and_rejection_improves_accuracy(
    model, sample
):
    rng = random.Random(0)
    words = [
        (row["lang"], word)
        for row in sample[700:]
        for word in rng.choices(row["text"].split(), k=8)
    ]
    predictions, scores, rejected = map(
        np.array, zip(*(model.predict(word) for _, word in words))
    )
    correct = predictions == [language for language, _ in words]
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.05)
    assert correct[rejected].mean() < correct.mean() < correct[~rejected].mean()


def test_unseen_script_is_rejected(model):
    assert model.predict(
        "Совершенно другой язык, которого модель никогда не видела. " * 20
    ).rejected


def test_slicing_long_text_preserves_ngrams(monkeypatch):
    text = generate_text(0, 500)
    expected = language_model.build_subword_bag(text)
    monkeypatch.setattr(language_model, "_SLICE_CHARACTERS", 7)
    assert all(map(np.array_equal, language_model.build_subword_bag(text), expected))


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumn("lang", when(col("doc_id") > 806, "xx"))
    predicted = identify_languages(docs, train_language_identifier(docs))
    expected = [
        (doc_id, "xx" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    assert sorted(
        counted(predicted, "doc_id", "lang_pred").elements(), key=str
    ) == sorted(expected, key=str)


def test_empty_training_set(spark, no_documents):
    model = train_language_identifier(no_documents.withColumn("lang", lit("xx")))
    assert identify_languages(no_documents, model).isEmpty()
    assert counted(identify_languages(documents(spark, [(1, "word")]), model)) == {
        (1, "und", 0, True): 1
    }
