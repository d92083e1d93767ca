"""Tests for main text extraction. The pages defined here are synthetic and not in the decision tree's training set."""

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.decision_tree import classify, fit_tree
from tallyhouse.llm.main_text import (
    build_block_table,
    default_tree,
    extract_main_text,
    load_labelled_pages,
    train_block_classifier,
    extract_main_text_batch,
)
from tests.llm.corpus import counted, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 25)
NOISE = generate_text(3, 30)
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"


def extract_page_text(html):
    return extract_main_text_batch([html], default_tree())[0]


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{MENU_HTML}</nav>",
        f"<aside><article><p>{NOISE}</p></article></aside>",
        f"<div class='box AdSlot'>{NOISE}</div>",
        f"<section id=comments><h2>Replies</h2><div class=content><p>{NOISE}</div></section>",
        f"<form><label>{NOISE}</label><select><option>One</select><button>Send</button></form>",
        f"<footer>{NOISE}</footer>",
        f"<script>let tag = '</p>{NOISE}'</script><style>p > b {{}}</style><!-- <p>{NOISE} -->",
        f"<div hidden>{NOISE}</div><p style='display: none'>{NOISE}</p><svg><text>{NOISE}</text></svg>",
    ],
)
@pytest.mark.parametrize(
    "wrapper",
    ["<article>{}</article>", "<main>{}</main>", "<div id=content>{}</div>", "{}"],
)
def test_removes_boilerplate_at_any_position(wrapper, furniture):
    article = wrapper.format(
        f"<h1>A title</h1><p>{FIRST}</p>{furniture}<p>{SECOND}</p>"
    )
    assert (
        extract_page_text(
            f"<body>{MENU_HTML}{furniture}{article}{furniture}{MENU_HTML}"
        )
        == f"A title\n{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x263A;&#65; &copy\n\t c </p>", "a &lt; b ☺A © c"),
        (
            "<P title='1 > 0'>un<B>bro</B>ken, 1 < 2<p><b>a<br>line<br> <br>block",
            "unbroken, 1 < 2\na line\nblock",
        ),
        (
            "<p>Yes.</p><p>Yes.</p><p><a href=/x>A link alone</a></p></div></span>",
            "Yes.\nYes.\nA link alone",
        ),
        ("<p>An <svg><path d='M0'/><g></g></svg> icon", "An icon"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
)
def test_extracts_article_text(inside, text):
    assert (
        extract_page_text(
            f"<title>No</title><div>{NOISE}</div><article>{inside}</article>"
        )
        == text
    )


@pytest.mark.parametrize(
    "hostile", ["<div>", "<a x='", "<!--", "<", "</b>", "<p =", "&"]
)
def test_parses_adversarial_markup_in_linear_time(hostile):
    assert (
        extract_page_text(f"<article><p>{FIRST}</p></article>{hostile * 100_000}")
        == FIRST
    )


def test_leave_one_out_cross_validation_accuracy():
    pages, correct = load_labelled_pages(), []
    for held_out, (features, labels) in enumerate(pages):
        tree = fit_tree(
            *map(np.concatenate, zip(*pages[:held_out], *pages[held_out + 1 :]))
        )
        correct.extend(classify(tree, features) == labels)
    assert np.mean(correct) > 0.9


def test_extracts_exact_article_text_from_sample_pages(data_root):
    for html in pq.read_table(f"{data_root}/sf0.01/pages.parquet")["html"].to_pylist():
        parts = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        assert extract_page_text(html) == "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )


def test_edge_case_rows_and_empty_table(spark):
    long_text = "\n".join(generate_text(seed, 50) for seed in range(1000))
    rows = [(1, None, None), (None, "u", ""), *[(2, "v", "<main>😀</main>")] * 2]
    rows.append((3, "w", long_text.replace("\n", "<p>")))
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {"text": lit(1), "n_chars": lit("x")}
    )
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        *[(2, "v", "😀", 1)] * 2,
        (3, "w", long_text, len(long_text)),
    ]
    assert counted(extract_main_text(pages)) == Counter(expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extraction_with_classifier_trained_on_custom_labels(spark):
    pages = spark.createDataFrame(
        [(n, "u", f"<h1>Title {n}</h1><p>{generate_text(n, 9 + n)}") for n in range(5)],
        PAGE_SCHEMA,
    )
    tree = train_block_classifier(
        build_block_table(pages).withColumn("is_main", col("text").startswith("Title"))
    )
    assert counted(extract_main_text(pages, tree), "text") == Counter(
        (f"Title {n}",) for n in range(5)
    )
