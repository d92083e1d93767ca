import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_join, lit

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.scratch import BROADCAST_VALUES_SETTING
from tallyhouse.session import session_settings
from tests.llm.corpus import counted, documents, make_edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text("item", 30)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").withColumn(
        "words", lit(0)
    )


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize("broadcast_values", [10**6, 400])
def test_contamination_matches_brute_force(spark, broadcast_values):
    rng = random.Random(0)
    words = BENCHMARK_ITEM.split()
    small_vocab_texts = [
        " ".join(rng.choices("xy", k=size)) for size in (14, 12, 7, *[60] * 30)
    ]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, "One"),
        (3, "Été_chaud"),
        (4, None),
        (5, "?!"),
        (None, "a b c d"),
    ]
    items += enumerate(small_vocab_texts[:3], start=20)
    reformatted = f"so, {'--'.join(words[3:20]).upper()}! {BENCHMARK_ITEM}"
    texts = [
        " ".join(words[:9]),
        " ".join(words[-10:]),
        reformatted,
        " ".join(words[::-1]),
    ]
    rows = [
        *enumerate(
            [*texts, "été chaud", "Été Chaud a b c d a b c", *small_vocab_texts[3:]]
        ),
        (1, "clean"),
        *make_edge_case_rows(),
    ]
    with session_settings(spark, {BROADCAST_VALUES_SETTING: broadcast_values}):
        result = find_contamination(documents(spark, rows), benchmark(spark, items))
    result = result.withColumn("item_ids", array_join("item_ids", ","))
    assert counted(result) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_lower_containment_threshold_matches_passage_with_changed_word(spark):
    words = BENCHMARK_ITEM.split()[:10]
    docs = documents(
        spark,
        [
            (1, " ".join([*words[:4], "changed", *words[5:]])),
            (2, " ".join(words[:4] + ["no"] * 6)),
        ],
    )
    result = find_contamination(
        docs, benchmark(spark, [(1, " ".join(words))]), containment=0.6
    )
    assert counted(result, "doc_id", "n_hit") == Counter([(1, 10), (2, 0)])


def test_drop_contaminated_keeps_clean_rows_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "clean"),
            (None, BENCHMARK_ITEM),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_docs.dtypes == docs.dtypes
    assert counted(clean_docs, "doc_id", "text") == Counter(
        [(1, "clean"), (None, None), (2, ""), (2, "")]
    )


def test_empty_tables(spark, no_documents):
    assert find_contamination(
        no_documents, benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )
