import random
import re
from collections import Counter

import numpy as np

from tallyhouse.llm.decision_lists import learn_rules
from tallyhouse.llm.inputs import read_table
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.corpus import counted, documents, make_edge_case_rows, generate_text
from tests.support import get_executed_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * repeated > len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b\n", "c\t", "#", "é😀 ", "\n", "\r"]
    random_texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    phrase = generate_text("half", 15)
    boundary_texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        *(f"{phrase} {generate_text(1, gap)} {phrase}" for gap in (29, 30)),
    ]
    rows = [
        *enumerate(
            [*random_texts, *boundary_texts, f"{generate_text(2, 20_000)} " * 2]
        ),
        *make_edge_case_rows(),
    ]
    quality_df = evaluate_quality(documents(spark, rows), [])
    assert counted(quality_df.drop("rejected_by")) == Counter(
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(quality_df))


def test_sequential_covering_recovers_two_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = np.rec.fromarrays(rng.random((4, 4000)), names="a,b,c,noise")
    true_labels = (examples["a"] > 0.85) | (
        (examples["b"] <= 0.3) & (examples["c"] > 0.6)
    )
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_rules(examples[:3000], noisy_labels[:3000])
    assert (
        np.any([rule.covers(examples[3000:]) for rule in rules], axis=0)
        == true_labels[3000:]
    ).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 8


def test_learned_rules_predict_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 3 > 0"))
    base_passed_df = evaluate_quality(docs_df, rules).where("not base_failed")
    held_out = base_passed_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert any(not row.kept for row in held_out)
    assert np.mean([row.kept == row.quality for row in held_out]) > 0.95


def test_filter_preserves_schema_and_handles_edge_case_labels(spark, no_documents):
    docs_df = documents(spark, make_edge_case_rows())
    edge_case_labels = [(None, 0), (901, None), (901, 1), (901, 1), (800, 0), (5, 0)]
    labels_df = spark.createDataFrame(edge_case_labels, "doc_id long, quality int")
    filtered_df = drop_low_quality(docs_df, learn_quality_rules(docs_df, labels_df))
    assert filtered_df.dtypes == docs_df.dtypes
    assert counted(filtered_df, "doc_id") == {(900,): 1, (901,): 3, (None,): 1}
    assert drop_low_quality(
        no_documents, learn_quality_rules(no_documents, labels_df.limit(0))
    ).isEmpty()
