"""Vocabulary-independent line features for the quality model: character classes and repetition."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    to_byte_buffer,
    combine_chunks,
)

FEATURES = (
    "length",
    "capitals",
    "digits",
    "spaces",
    "punctuation",
    "symbols",
    "doubled_symbols",
    "starts_in_lower_case",
    "ends_in_punctuation",
    "stuttered_words",
    "repeated_words",
    "repeated_line",
    "blank",
)

# All features are scaled to [0, 1] so that a single outlier cannot dominate a line's score.
_LONG_LINE_LENGTH = 200

_LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _CONTINUATION = range(7)


def _build_byte_classes() -> np.ndarray:
    """Build the byte class lookup table. Non-ASCII characters count as letters by leading byte."""
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    byte_classes[0x80:0xC0], byte_classes[0xC0:] = _CONTINUATION, _LETTER
    chars_by_class = {
        _LETTER: string.ascii_lowercase,
        _CAPITAL: string.ascii_uppercase,
        _DIGIT: string.digits,
        _SPACE: string.whitespace,
        _PUNCTUATION: ".,;:?'\"()-",
    }
    for byte_class, characters in chars_by_class.items():
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


class LineFeatures(NamedTuple):
    """Per-line features and trimmed character counts, with the line offsets of each text."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array | pa.ChunkedArray) -> LineFeatures:
    """Split texts on newlines and compute per-line features. An empty text is one blank line."""
    lines_by_text = pc.split_pattern(combine_chunks(texts), "\n")
    text_offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    data, offsets = to_byte_buffer(lines)
    classes = _BYTE_CLASSES[data]
    line_ids = offsets_to_parent_indices(offsets)
    counts = np.bincount(8 * line_ids + classes, minlength=8 * len(lines)).reshape(
        -1, 8
    )
    line_lengths = counts[:, :_CONTINUATION].sum(axis=1)
    is_doubled = (
        (classes[1:] == _SYMBOL)
        & (data[1:] == data[:-1])
        & (line_ids[1:] == line_ids[:-1])
    )
    has_text = line_lengths > 0
    padded_classes = np.append(classes, _SPACE)

    def char_ratio(count: np.ndarray) -> np.ndarray:
        return count / np.maximum(line_lengths, 1)

    columns = {
        "length": np.minimum(np.log1p(line_lengths) / np.log(_LONG_LINE_LENGTH), 1),
        "capitals": char_ratio(counts[:, _CAPITAL]),
        "digits": char_ratio(counts[:, _DIGIT]),
        "spaces": char_ratio(counts[:, _SPACE]),
        "punctuation": char_ratio(counts[:, _PUNCTUATION]),
        "symbols": np.sqrt(char_ratio(counts[:, _SYMBOL])),
        "doubled_symbols": char_ratio(
            np.bincount(line_ids[1:][is_doubled], minlength=len(lines))
        ),
        "starts_in_lower_case": has_text & (padded_classes[offsets[:-1]] == _LETTER),
        "ends_in_punctuation": has_text
        & (padded_classes[offsets[1:] - 1] == _PUNCTUATION),
        **_word_repetition_features(lines),
        "repeated_line": has_text
        & _is_repeated_in_group(offsets_to_parent_indices(text_offsets), lines),
        "blank": ~has_text,
    }
    features = np.column_stack([columns[name] for name in FEATURES]).astype(np.float32)
    return LineFeatures(features, line_lengths, text_offsets)


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term to each line's features, then append those of the previous and next lines."""
    current = np.column_stack([features, np.ones(len(features))])
    preceding = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    preceding[offsets[:-1]], following[offsets[1:] - 1] = 0, 0
    return np.hstack([current, preceding, following])


def _word_repetition_features(lines: pa.Array) -> dict[str, np.ndarray]:
    words = pc.ascii_split_whitespace(lines)
    counts = words.value_lengths().to_numpy()
    keys = _composite_keys(
        offsets_to_parent_indices(lengths_to_offsets(counts)), words.flatten()
    )
    adjacent_repeats = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(lines)
    )
    keys.sort()
    distinct = np.bincount(
        keys[find_run_offsets(keys)[:-1]] >> 32, minlength=len(lines)
    )
    return {
        "stuttered_words": adjacent_repeats / counts,
        "repeated_words": 1 - distinct / counts,
    }


def _is_repeated_in_group(group_ids: np.ndarray, values: pa.Array) -> np.ndarray:
    _, inverse, counts = np.unique(
        _composite_keys(group_ids, values), return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1


def _composite_keys(group_ids: np.ndarray, values: pa.Array) -> np.ndarray:
    """Encode each (group id, value) pair as an integer key, with the group id in the high bits."""
    return group_ids << 32 | values.dictionary_encode().indices.to_numpy()
