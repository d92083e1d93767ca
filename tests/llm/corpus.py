"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00\x01 control \x1c\x7f\x85",
    "It's  O'Neil's 42nd café, isn't it?!\r\nWe'll see… é İstanbul ΣΟΦΟΣ ﬁ",
    "日本語のテキスト 😀👩‍👩‍👧 𝕏 ▁marked▁ <s> <|endoftext|> <|ENDOFTEXT|>",
    "x" * 3000,
]

# Names that the operators use for their internal helper columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "node",
    "line",
    "lines",
    "words",
    "counts",
    "staying",
    "first",
    "seed",
    "n_hit",
    "key",
)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def documents(spark, rows):
    """Build a ``(doc_id, text)`` DataFrame coalesced to two partitions, with extra columns to expose name collisions."""
    rows = list(rows)
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    duplicate_text = generate_text("shared", 70)
    extra_rows = [
        (900, generate_text("long", 30_000)),
        (901, duplicate_text),
        (901, duplicate_text),
        (901, generate_text("other", 60)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, start=800),
        *extra_rows,
        (None, generate_text("unnamed", 55)),
    ]


def counted(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def brute_force_components(multisets, threshold=0.8):
    """Return the lowest index in each multiset's connected component, linking pairs by weighted Jaccard similarity."""
    roots = list(range(len(multisets)))
    for left, right in combinations(range(len(multisets)), 2):
        small, large = sorted((multisets[left], multisets[right]), key=len)
        intersection = (small & large).total()
        if (
            intersection
            and intersection / (small.total() + large.total() - intersection)
            >= threshold
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return roots
