"""A linear softmax classifier over averaged embeddings of hashed character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Confidence is calibrated on a
holdout set using length-dependent temperature scaling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import to_code_points

BUCKET_BITS = 17
DIMENSIONS = 16
MAX_GRAM = 4
EPOCHS = 4
MIN_STEPS = 5000
LEARNING_RATE = 0.1

_SLICE_CHARACTERS = 2**16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_EMBEDDING_RATE = 200
"""Learning rate multiplier for the embeddings, since each contributes only a small fraction of the average."""
_HOLDOUT_INTERVAL = 5
_KNOWN_SHARE_FACTOR = 0.9
"""Minimum known n-gram coverage of a text, as a fraction of the coverage that nearly all holdout examples reach."""
_SNIPPET_WORDS = (1, 2, 4, 8, 16, 32, 64)


class SubwordBag(NamedTuple):
    """The distinct hash buckets of a text's n-grams, their relative frequencies, and the total n-gram count."""

    buckets: np.ndarray
    shares: np.ndarray
    size: int


class Prediction(NamedTuple):
    language: str
    score: float
    rejected: bool


def build_subword_bag(text: str) -> SubwordBag:
    """Build the bag of n-grams of the lowercased, space-padded text, processing it in slices to bound memory use."""
    slices = [
        np.unique(buckets, return_counts=True)
        for buckets in _hash_ngrams(f" {text.lower()} ")
    ]
    buckets, counts = map(np.concatenate, zip(*slices, strict=True))
    if len(slices) > 1:
        buckets, inverse_indices = np.unique(buckets, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    size = int(counts.sum())
    return SubwordBag(buckets, (counts / size).astype(np.float32), size)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    for start in range(0, len(text), _SLICE_CHARACTERS):
        # Treat line breaks and tabs as spaces, since they also separate words.
        code_points = np.maximum(
            to_code_points(text[start : start + _SLICE_CHARACTERS + MAX_GRAM - 1]),
            ord(" "),
        )
        hashes = np.ones(len(code_points), np.uint32)
        ngram_hashes = []
        for offset in range(min(MAX_GRAM, len(code_points))):
            hashes = (
                hashes[: len(code_points) - offset] ^ code_points[offset:]
            ) * _HASH_FACTOR
            ngram_hashes.append(hashes[:_SLICE_CHARACTERS])
        yield np.concatenate(ngram_hashes) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    is_known: np.ndarray
    """Whether each bucket was seen during training."""
    temperature: tuple[float, float] = (1.0, 0.0)
    """Parameters ``(a, b)``: the logits of a text with n n-grams are multiplied by ``a * n ** b``."""
    min_score: float = 0.0
    min_known_share: float = 0.0

    def logits(self, bag: SubwordBag) -> np.ndarray:
        return bag.shares @ self.embeddings.take(bag.buckets, axis=0) @ self.weights

    def known_share(self, bag: SubwordBag) -> float:
        return float(bag.shares @ self.is_known[bag.buckets])

    def predict(self, text: str) -> Prediction:
        bag = build_subword_bag(text)
        probabilities = _softmax(
            _apply_temperature(self.logits(bag), bag.size, self.temperature)
        )
        score = float(probabilities.max())
        rejected = (
            score < self.min_score or self.known_share(bag) < self.min_known_share
        )
        return Prediction(self.languages[probabilities.argmax()], score, rejected)


def train(
    examples: Sequence[tuple[str, str]], max_error: float, seed: int = 0
) -> LanguageModel:
    """Train on ``(language, text)`` pairs, augmenting each with a random snippet so the model also learns short texts.

    Every fifth example of each language is held out. The holdout set is used to calibrate the scores and to set the
    rejection threshold so that the error rate on accepted examples is at most ``max_error``.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in examples})
    train_set, holdout_set = [], []
    for label, language in enumerate(languages):
        for index, text in enumerate(
            (text for lang, text in examples if lang == language), start=1
        ):
            split = train_set if index % _HOLDOUT_INTERVAL else holdout_set
            split += [
                (build_subword_bag(text), label),
                (build_subword_bag(_sample_snippet(text, rng)), label),
            ]
    model = _fit_sgd(train_set, languages, rng)
    return _calibrate(model, holdout_set, max_error) if holdout_set else model


def _sample_snippet(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    length = rng.choice(_SNIPPET_WORDS)
    start = rng.integers(max(len(words) - length, 0) + 1)
    return " ".join(words[start : start + length])


def _fit_sgd(
    examples: list[tuple[SubwordBag, int]],
    languages: list[str],
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with SGD, one example at a time, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    is_known = np.zeros(len(embeddings), bool)
    epochs = max(EPOCHS, MIN_STEPS // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order.tolist()):
        (buckets, frequencies, _), label = examples[index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        gradient = _softmax(mean_embedding @ weights)
        gradient[label] -= 1
        gradient *= LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, _EMBEDDING_RATE * (weights @ gradient)
        )
        weights -= np.outer(mean_embedding, gradient)
        is_known[buckets] = True
    return LanguageModel(languages, embeddings, weights, is_known)


def _calibrate(
    model: LanguageModel, examples: list[tuple[SubwordBag, int]], max_error: float
) -> LanguageModel:
    bags, labels = zip(*examples, strict=True)
    logits = np.array([model.logits(bag) for bag in bags])
    sizes = np.array([[bag.size] for bag in bags])

    def log_loss(temperature: tuple[float, float]) -> float:
        probabilities = _softmax(_apply_temperature(logits, sizes, temperature))
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    temperature = min(
        product(np.geomspace(0.02, 4, 24), np.linspace(0, 0.6, 7)), key=log_loss
    )
    probabilities = _softmax(_apply_temperature(logits, sizes, temperature))
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    cumulative_errors = np.cumsum(
        probabilities.argmax(axis=1)[confidence_order]
        != np.array(labels)[confidence_order]
    )
    accepted = confidence_order[
        cumulative_errors <= max_error * np.arange(1, len(cumulative_errors) + 1)
    ]
    min_score = float(probabilities[accepted[-1]].max()) if len(accepted) else 1.0
    # Text in an unseen language or script can still score high, so detect it by its low coverage of known n-grams.
    min_known_share = _KNOWN_SHARE_FACTOR * float(
        np.quantile([model.known_share(bag) for bag in bags], max_error)
    )
    return replace(
        model,
        temperature=temperature,
        min_score=min_score,
        min_known_share=min_known_share,
    )


def _apply_temperature(
    logits: np.ndarray, sizes: np.ndarray | int, temperature: tuple[float, float]
) -> np.ndarray:
    return logits.astype(float) * temperature[0] * sizes ** temperature[1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
