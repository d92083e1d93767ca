"""Main text extraction for web pages, using a decision tree to classify flattened text blocks in a single scan."""

from collections.abc import Sequence
from functools import cache
from importlib import resources
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.decision_tree import Tree, classify, fit_tree
from tallyhouse.llm.html_blocks import FEATURES, extract_block_features, text_blocks
from tallyhouse.llm.workers import map_texts

MAX_EXAMPLES = 50_000

_PAGE_DELIMITER = "<!doctype html>"
_MAIN_TEXT_MARKER = "¶"


def extract_main_text(
    pages: DataFrame, tree: Tree | None = None, keys: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the main text from each page's full ``html``.

    Returns one row per input row with its ``keys``, the main ``text``, and that text's length ``n_chars``.

    Retained blocks are joined with line feeds in page order. Null pages, empty pages and pages without main text
    produce an empty string. Keys may be null or duplicated, and other columns are ignored. ``tree`` defaults to
    :func:`default_tree`; use :func:`train_block_classifier` to train one on your own pages.
    """
    tree = default_tree() if tree is None else tree

    def extract_batch(htmls: list[str]) -> list[tuple[str, int]]:
        return [(text, len(text)) for text in extract_main_text_batch(htmls, tree)]

    return map_texts(
        pages, extract_batch, "text string, n_chars long", keys, text="html"
    )


def extract_main_text_batch(htmls: list[str], tree: Tree) -> list[str]:
    pages = [text_blocks(html) for html in htmls]
    predictions = classify(
        tree, np.concatenate([extract_block_features(blocks) for blocks in pages])
    )
    main_blocks = map(
        compress,
        pages,
        np.split(predictions, lengths_to_offsets(list(map(len, pages)))[1:-1]),
    )
    return ["\n".join(block.text for block in blocks) for blocks in main_blocks]


def build_block_table(
    pages: DataFrame, keys: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per text block for labelling, with the page ``keys``, ``position``, ``text`` and ``FEATURES``."""

    def featurize_page(html: str) -> tuple[list[tuple]]:
        blocks = text_blocks(html)
        return (
            [
                (block.text, *row)
                for block, row in zip(
                    blocks, extract_block_features(blocks).tolist(), strict=True
                )
            ],
        )

    result_schema = f"blocks array<struct<text string, {', '.join(f'{name} double' for name in FEATURES)}>>"
    features_df = map_texts(
        pages,
        lambda htmls: list(map(featurize_page, htmls)),
        result_schema,
        keys,
        text="html",
    )
    blocks_df = features_df.select(
        *keys, posexplode("blocks").alias("position", "block")
    )
    return blocks_df.select(*keys, "position", "block.*")


def train_block_classifier(
    labelled_blocks: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Tree:
    """Train a decision tree on rows from :func:`build_block_table` with an added ``is_main`` label column.

    Uses at most ``max_examples`` rows, sampled by hash. Rows with a null feature or label are ignored. If there are no
    training examples, the tree keeps every block.
    """
    training_df = labelled_blocks.dropna(subset=[*FEATURES, "is_main"]).orderBy(
        xxhash64("text", *FEATURES)
    )
    examples = np.array(
        training_df.limit(max_examples).select(*FEATURES, "is_main").collect(), float
    )
    examples = examples.reshape(-1, len(FEATURES) + 1)
    return fit_tree(examples[:, :-1], examples[:, -1] > 0)


@cache
def default_tree() -> Tree:
    """Return the decision tree trained on the hand-labelled pages bundled with the package."""
    return fit_tree(*map(np.concatenate, zip(*load_labelled_pages(), strict=True)))


def load_labelled_pages() -> list[tuple[np.ndarray, np.ndarray]]:
    """Load the block features and labels for each page in ``labelled_pages.html``."""
    content = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
    )
    pages = map(text_blocks, content.split(_PAGE_DELIMITER)[1:])
    return [
        (
            extract_block_features(page),
            np.array([_MAIN_TEXT_MARKER in block.text for block in page]),
        )
        for page in pages
    ]
