"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic transducer that counts tokens.

A state consists of the pre-tokenizer's current mode and the pending bytes of the current word, whose tokens are not
yet final. A transition consumes one character and emits the number of tokens it finalizes.

BPE never merges across a final token boundary, so the two sides tokenize independently. For any continuation, the
token covering the last byte read starts at a position where the remaining bytes are a prefix of a vocabulary entry.
A boundary shared by the tokenizations up to all such positions is therefore final, and the bytes before it are
dropped from the state. See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024), for why
the state space is finite. It is too large to enumerate, so transitions are compiled lazily on first use.
"""

import json
import re
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import IntegerMap

START = 0
MAX_TRANSITIONS = 1_000_000
"""A worker clears its transition cache between batches if it exceeds this size."""

# The supported pre-tokenizer splits on contractions, letter sequences, single digits and other symbol sequences.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    (*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+")
)
_CONTRACTION_PREFIXES = {
    word[:length] for word in _CONTRACTIONS for length in range(1, len(word))
}
# A state is encoded as one of these mode characters followed by its pending bytes.
_SPACE, _LETTER, _DIGIT, _SIGN, _CONTRACTION = "_LDSC"

# For code points below the combining marks, NFC is a no-op and lowercasing is the same in all Unicode versions.
_NEEDS_FULL_NORMALIZATION = re.compile(r"[^\x00-ſ‐-‧]")
_CHARACTER_BITS = 21
_NO_MERGE = 2**31


class CountingTransducer:
    """Token counter matching ``Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        check_compilable(config)
        model = config["model"]
        self._word_end = model["end_of_word_suffix"]
        merges = (
            merge if isinstance(merge, str) else " ".join(merge)
            for merge in model["merges"]
        )
        self._ranks = {merge: rank for rank, merge in enumerate(merges)}
        self._open_prefixes = {
            token[:length]
            for token in model["vocab"]
            for length in range(
                1,
                len(token) - (len(self._word_end) - 1) * token.endswith(self._word_end),
            )
        }
        empty_vocab_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(empty_vocab_config))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._characters: dict[int, tuple[str, str]] = {}
        self._forget()

    def _forget(self) -> None:
        self._states = [_SPACE]
        self._numbers = {_SPACE: START}
        self._boundary_masks: dict[str, int] = {"": 1}
        self._table = IntegerMap()

    def trim(self) -> None:
        """Trim the caches to bound memory usage. Invalidates previously returned state ids."""
        if self._table.size > MAX_TRANSITIONS:
            self._forget()
        self._boundary_masks = {"": 1}

    def normalize(self, text: str) -> tuple[str, int]:
        """Return the normalized text and the special token count. Each counts as one token and splits words."""
        text, special_count = self._special.subn(" ", text)
        normalized = (
            self._normalizer.normalize_str(text)
            if _NEEDS_FULL_NORMALIZATION.search(text)
            else text.lower()
        )
        return normalized, special_count

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one character and return the next states and emitted token counts."""
        keys = (states << _CHARACTER_BITS) | code_points
        transitions = self._table.get(keys)
        cache_misses = np.flatnonzero(transitions < 0)
        if len(cache_misses):
            new_keys, inverse_indices = np.unique(
                keys[cache_misses], return_inverse=True
            )
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._table.put(new_keys, compiled)
            transitions[cache_misses] = compiled[inverse_indices]
        return transitions >> 32, transitions & 0xFFFFFFFF

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CHARACTER_BITS)
        next_state, emitted = self._read(
            self._states[state_id], *self._classify(code_point)
        )
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._numbers[next_state] << 32 | emitted

    def _classify(self, code_point: int) -> tuple[str, str]:
        """Return a character's class and bytes, probing the pre-tokenizer to avoid Unicode version mismatches."""
        if code_point not in self._characters:
            probes = (chr(code_point), chr(code_point) * 2, f"a{chr(code_point)}")
            single, doubled, after_letter = map(self._splitter.pre_tokenize_str, probes)
            kind = (
                _DIGIT
                if len(doubled) == 2
                else _LETTER if len(after_letter) == 1 else _SIGN
            )
            self._characters[code_point] = (
                (kind, single[0][0]) if single else (_SPACE, "")
            )
        return self._characters[code_point]

    def _read(self, state: str, kind: str, symbols: str) -> tuple[str, int]:
        mode, pending = state[0], state[1:]
        if mode == _CONTRACTION:
            return self._continue_contraction(pending, kind, symbols)
        emitted = 0
        if kind != mode:
            emitted, pending = self._count_word(pending), ""
            if symbols in _CONTRACTION_PREFIXES:
                return _CONTRACTION + symbols, emitted
        if kind in (_SPACE, _DIGIT):
            return _SPACE, emitted + self._count_word(symbols)
        pending += symbols
        final_boundaries = self._boundaries(pending)
        for start in range(len(pending)):
            if final_boundaries > 1 and pending[start:] in self._open_prefixes:
                final_boundaries &= self._boundaries(pending[:start])
        return (
            kind + pending[final_boundaries.bit_length() - 1 :],
            emitted + final_boundaries.bit_count() - 1,
        )

    def _continue_contraction(
        self, pending: str, kind: str, symbols: str
    ) -> tuple[str, int]:
        if pending + symbols in _CONTRACTIONS:
            return _SPACE, self._count_word(pending + symbols)
        if symbols and pending + symbols in _CONTRACTION_PREFIXES:
            return _CONTRACTION + pending + symbols, 0
        apostrophe, letters = pending[0], pending[1:]
        if not letters:
            return self._read(_SIGN + apostrophe, kind, symbols)
        state, emitted = self._read(_LETTER + letters, kind, symbols)
        return state, emitted + self._count_word(apostrophe)

    def _count_word(self, symbols: str) -> int:
        return (
            len(self._merge([*symbols[:-1], symbols[-1] + self._word_end]))
            if symbols
            else 0
        )

    def _boundaries(self, symbols: str) -> int:
        """Return a bitmask of the token boundaries in a partial word, including its start and end."""
        if symbols not in self._boundary_masks:
            offsets = accumulate(map(len, self._merge(list(symbols))), initial=0)
            self._boundary_masks[symbols] = sum(1 << offset for offset in offsets)
        return self._boundary_masks[symbols]

    def _merge(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = [
            get_rank(f"{left} {right}", _NO_MERGE) for left, right in pairwise(tokens)
        ]
        while ranks and (min_rank := min(ranks)) < _NO_MERGE:
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    f"{tokens[index - 1]} {tokens[index]}", _NO_MERGE
                )
            if index < len(ranks):
                ranks[index] = get_rank(
                    f"{tokens[index]} {tokens[index + 1]}", _NO_MERGE
                )
        return tokens


def is_word_tokenizer(config: dict) -> bool:
    """Return whether the config describes a lowercasing, byte-level BPE tokenizer with an end-of-word suffix."""
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    steps = [step.get("type") for step in (*normalizers, *pre_tokenizers)]
    return (
        bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        and (normalizers[1]["pattern"], normalizers[1]["content"])
        == ({"Regex": r"\s+"}, " ")
        and pre_tokenizers[0]["pattern"] == {"Regex": _SPLIT_PATTERN}
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def check_compilable(config: dict) -> None:
    """Raise ``ValueError`` if the transducer cannot count this tokenizer's tokens correctly."""
    if not is_word_tokenizer(config):
        raise ValueError(
            "only lower-casing, byte-level BPE tokenizers with word ends can be compiled"
        )
