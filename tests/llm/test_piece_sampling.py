from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import stream
from tallyhouse.llm.gumbel_search import log_inclusion, sample_top_k_paths
from tallyhouse.llm.piece_lattice import Lattice, Vocabulary
from tallyhouse.llm.piece_sampling import decode_pieces, sample_segmentations
from tallyhouse.llm.workers import slice_batches
from tests.llm.corpus import counted, documents, make_edge_case_rows, generate_text

ALPHA = 0.2
NUM_SAMPLES = 20_000


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return Vocabulary(Path(piece_model).read_bytes())


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


def enumerate_segmentations(processor, normalized_text):
    if not normalized_text:
        return [()]
    splits = (
        (processor.piece_to_id(normalized_text[:end]), normalized_text[end:])
        for end in range(1, len(normalized_text) + 1)
    )
    valid_splits = (
        (piece_id, suffix)
        for piece_id, suffix in splits
        if piece_id != processor.unk_id()
    )
    return [
        (piece_id, *tail)
        for piece_id, suffix in valid_splits
        for tail in enumerate_segmentations(processor, suffix)
    ]


def compute_exact_distribution(processor, vocabulary, text):
    paths = enumerate_segmentations(processor, processor.normalize(text))
    weights = np.exp(
        [ALPHA * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    return dict(zip(paths, weights / weights.sum()))


def draw_samples(vocabulary, texts, k, seeds=None):
    """Return each text's samples as (piece IDs, log probability, log inclusion probability) tuples."""
    lattice = Lattice(vocabulary, texts, ALPHA)
    paths_by_rank, thresholds = sample_top_k_paths(
        lattice, stream(np.uint64(1), np.array(seeds or range(len(texts)))), k
    )
    samples = [[] for _ in texts]
    for paths in paths_by_rank:
        segmentations = np.split(lattice.pieces[paths.edges], paths.offsets[1:-1])
        inclusion_scores = log_inclusion(
            paths.log_probabilities, thresholds[paths.texts]
        )
        for text_index, ids, *scores in zip(
            paths.texts, segmentations, paths.log_probabilities, inclusion_scores
        ):
            samples[text_index].append((tuple(ids.tolist()), *scores))
    return samples


def test_large_k_returns_every_segmentation_once_with_exact_probability(
    library, vocabulary
):
    exact = compute_exact_distribution(library, vocabulary, "the  cat")
    (samples,) = draw_samples(vocabulary, ["the  cat"], len(exact) + 5)
    assert len(samples) == len(exact) > 50
    assert {
        ids: np.exp(log_probability) for ids, log_probability, _ in samples
    } == pytest.approx(exact)
    assert {inclusion for *_, inclusion in samples} == {0}


def test_distribution_matches_sampling_without_replacement(library, vocabulary):
    exact = compute_exact_distribution(library, vocabulary, "to be")
    samples = draw_samples(vocabulary, ["to be"] * NUM_SAMPLES, 3)
    first_counts, second_counts = (
        Counter(draws[rank][0] for draws in samples) for rank in (0, 1)
    )
    for path, probability in exact.items():
        second_prob = sum(
            first_prob * probability / (1 - first_prob)
            for first_path, first_prob in exact.items()
            if first_path != path
        )
        assert first_counts[path] / NUM_SAMPLES == pytest.approx(probability, abs=0.012)
        assert second_counts[path] / NUM_SAMPLES == pytest.approx(
            second_prob, abs=0.012
        )


def test_inclusion_scores_give_unbiased_estimates(library, vocabulary):
    exact = compute_exact_distribution(library, vocabulary, "hello you")
    samples = draw_samples(vocabulary, ["hello you"] * NUM_SAMPLES, 4)
    estimate = (
        sum(
            len(ids) * np.exp(log_probability - inclusion)
            for draws in samples
            for ids, log_probability, inclusion in draws
        )
        / NUM_SAMPLES
    )
    assert estimate == pytest.approx(
        sum(len(path) * probability for path, probability in exact.items()), rel=0.015
    )


def test_samples_depend_on_seed_but_not_batch(vocabulary):
    text = generate_text(0, 300)
    _, same_seed_samples, other_seed_samples = draw_samples(
        vocabulary, ["something 😀 else", text, text], 3, seeds=[4, 5, 6]
    )
    assert (
        draw_samples(vocabulary, [text], 3, seeds=[5])
        == [same_seed_samples]
        != [other_seed_samples]
    )
    assert draw_samples(vocabulary, ["", ""], 3) == [[((), 0, 0)]] * 2


@pytest.mark.parametrize("slice_bytes", [1, 30, 10**6])
def test_slice_batches_preserves_all_rows(slice_bytes):
    batches = [
        pa.record_batch({"row": pa.array(rows, pa.int64())})
        for rows in (range(10), [], range(10, 17))
    ]
    assert [
        row
        for batch in slice_batches(batches, slice_bytes)
        for row in batch["row"].to_pylist()
    ] == list(range(17))


def test_batch_spanning_multiple_lattices(spark, piece_model):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 20_000)) for doc_id in range(12)]
    ).coalesce(1)
    expected = {
        (doc_id, sample, True): 1 for doc_id in range(12) for sample in range(3)
    }
    assert (
        counted(
            sample_segmentations(docs, piece_model),
            "doc_id",
            "sample",
            "decodes_exactly",
        )
        == expected
    )


def test_samples_are_distinct_and_decode_to_original_text(spark, piece_model, library):
    rows = make_edge_case_rows()
    encoded = sample_segmentations(documents(spark, rows), piece_model)
    samples = defaultdict(list)
    for row in encoded.collect():
        assert (
            row.decodes_exactly and row.log_probability <= 0 and row.log_inclusion <= 0
        )
        samples[row.doc_id, library.decode(row.ids) if row.ids else ""].append(
            tuple(row.ids)
        )
    for (doc_id, text), row_count in Counter(
        (doc_id, text or "") for doc_id, text in rows
    ).items():
        num_distinct = {"": 1, " ": 2, "\n\n": 1, " \t\r\n\x0b\x0c": 2}.get(text, 3)
        assert (
            sorted(Counter(samples[doc_id, text]).values())
            == [row_count] * num_distinct
        )
    decoded = decode_pieces(encoded.where("sample = 0"), piece_model)
    assert counted(decoded, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decodes_ids_encoded_by_sentencepiece(spark, piece_model, library):
    rows = [
        (1, library.encode("Grüße,\n  世界 🙃", add_bos=True, add_eos=True)),
        (2, None),
        (3, []),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        piece_model,
        ["doc_id"],
    )
    assert dict(decoded.collect()) == {1: "Grüße,\n  世界 🙃", 2: "", 3: ""}


def test_empty_table(no_documents, piece_model):
    assert decode_pieces(
        sample_segmentations(no_documents, piece_model), piece_model
    ).isEmpty()
