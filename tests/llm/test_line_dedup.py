from collections import Counter

import pytest
from pyspark.sql.functions import length

from tallyhouse.llm.line_dedup import LineMatchConfig, dedup_lines, drop_repeated_lines
from tallyhouse.llm.queries import texts_without_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    counted,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import work_done

WHITESPACE_CHARS = " \t\r\x0b\x0c"


@pytest.fixture(params=[False, True], ids=["in_the_jvm", "vectorized"])
def matching(request):
    return LineMatchConfig(vectorized=request.param)


def get_shingles(line):
    padded = "\n" * 7 + line.strip(WHITESPACE_CHARS) + "\n" * 7
    return Counter({padded[start : start + 8] for start in range(len(padded) - 7)})


def brute_force_line_dedup(texts):
    doc_lines = [(text or "").split("\n") for text in texts]
    positions = [
        (doc_id, line_no)
        for doc_id, lines in enumerate(doc_lines)
        for line_no, line in enumerate(lines)
        if line.strip(WHITESPACE_CHARS)
    ]
    roots = brute_force_components(
        [get_shingles(doc_lines[doc_id][line_no]) for doc_id, line_no in positions]
    )
    removed = {
        position for index, position in enumerate(positions) if roots[index] != index
    }
    for doc_id, lines in enumerate(doc_lines):
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed
        ]
        yield doc_id, texts[doc_id] and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_dedup_lines_matches_brute_force(spark, without_broadcasts, matching):
    notice = generate_text("notice", 50)
    prefix = generate_text("opening", 40)
    long_line = generate_text("long", 20_000)
    texts = [
        *(
            f"{generate_text(seed, 12)}\n\n{replace_random_words(notice, seed, seed % 5)}\nShare this"
            for seed in range(40)
        ),
        *(f"{prefix} {generate_text(-seed, 2 + seed % 12)}" for seed in range(1, 50)),
        "  Share this\r\nagain\nagain\n",
        "😀" * 5 + notice,
        long_line,
        replace_random_words(long_line, 0, 9),
        *EDGE_CASE_TEXTS,
    ]
    result = dedup_lines(documents(spark, enumerate(texts)), matching)
    assert counted(result, "doc_id", "text", "n_removed") == Counter(
        brute_force_line_dedup(texts)
    )


def test_deduplicates_short_lines_differing_by_one_character(spark, matching):
    # The copyright notices are fictitious.
    notice = "Copyright {} Example Inc. All rights reserved."
    dissimilar_lines = [
        "Copyright 2023 Other Ltd. Some rights reserved.",
        generate_text("long", 20_000),
        generate_text("unrelated", 20_000),
    ]
    rows = [
        (None, notice.format(2023)),
        (1, notice.format(2024)),
        *enumerate(dissimilar_lines, start=2),
    ]
    result = dedup_lines(documents(spark, rows), matching)
    assert counted(result, "doc_id", "n_removed") == Counter(
        [(None, 0), (1, 1), (2, 0), (3, 0), (4, 0)]
    )


def test_edges_from_both_shingle_widths_form_one_component(spark, matching):
    base_line = generate_text("middle", 30)[: matching.short_line_characters - 1] + "."
    short_variant = f"{base_line[:20]}1{base_line[21:50]}2{base_line[51:]}"
    long_variant = base_line + "!"
    result = dedup_lines(
        documents(spark, enumerate([short_variant, long_variant, base_line])), matching
    )
    assert counted(result, "doc_id", "n_removed") == Counter([(0, 0), (1, 1), (2, 1)])


def test_drop_repeated_lines_preserves_schema_and_drops_only_emptied_documents(
    spark, matching
):
    rows = [
        (None, "a\nb"),
        (1, "b\nc"),
        (2, "a\n\nc"),
        (3, "d"),
        (3, "d"),
        (3, "e"),
        (4, None),
        (5, " "),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    result = drop_repeated_lines(docs, matching)
    assert result.dtypes == docs.dtypes
    expected = [
        (None, "a\nb", 3),
        (1, "c", 1),
        (3, "d", 1),
        (3, "d", 1),
        (3, "e", 1),
        (4, None, None),
        (5, " ", 1),
    ]
    assert counted(result, "doc_id", "text", "n_chars") == Counter(expected)


def test_computes_signatures_for_both_shingle_widths_in_one_scan(spark, tmp_path):
    rows = [
        (0, "a short line"),
        (1, generate_text("long", 40)),
        *((doc_id, "") for doc_id in range(2, 5000)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents"))
    with work_done(spark) as metrics:
        result = dedup_lines(
            spark.read.parquet(str(tmp_path / "documents")),
            LineMatchConfig(vectorized=True),
        )
    assert len(rows) <= metrics.read < 2 * len(rows)
    assert counted(result, "doc_id", "text") == Counter(rows)


def test_named_query_computes_signatures_in_one_scan_without_python_workers(
    spark, tmp_path, monkeypatch
):
    rows = [
        (0, "a short line"),
        (1, generate_text("long", 40)),
        *((doc_id, "") for doc_id in range(2, 5000)),
    ]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda *_: pytest.fail("needs Python on the executors"),
    )
    with work_done(spark) as metrics:
        result = texts_without_repeated_lines(spark, str(tmp_path))
    assert len(rows) <= metrics.read < 2 * len(rows)
    assert counted(result, "doc_id", "text") == Counter(rows)


def test_empty_table(no_documents, matching):
    assert dedup_lines(no_documents, matching).isEmpty()
