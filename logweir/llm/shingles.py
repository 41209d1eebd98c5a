"""Word n-gram shingling, MinHash LSH band hashes and exact Jaccard similarity."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from logweir.llm.arrays import (
    factorise_rows,
    make_hash_multipliers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    combine_chunks,
)


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters that split a MinHash signature into ``bands`` bands of ``rows`` values.

    See Leskovec et al., "Mining of Massive Datasets", chapter 3.
    """

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 192
    ) -> LshBanding:
        """Return the most selective banding that reaches ``recall`` at the similarity threshold."""
        if not 0 < threshold <= 1 or not 0 < recall < 1:
            raise ValueError("expected 0 < threshold <= 1 and 0 < recall < 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


class Shingles:
    """Lower-cased ``size``-word n-grams of a batch of texts. A shorter text yields one shingle."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, size: int):
        self._size = size
        self._words = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pc.utf8_lower(combine_chunks(texts)))
        )
        encoded = self._words.flatten().dictionary_encode()
        self._spellings = encoded.dictionary
        word_counts = self._words.value_lengths().to_numpy()
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, size))
        self._codes = np.full(padded_offsets[-1], len(self._spellings), np.int32)
        self._codes[concat_ranges(padded_offsets[:-1], word_counts)] = (
            encoded.indices.to_numpy()
        )
        shingle_counts = np.diff(padded_offsets) - size + 1
        self._starts = concat_ranges(padded_offsets[:-1], shingle_counts)
        self._offsets = lengths_to_offsets(shingle_counts)

    def digests(self) -> pa.Array:
        """Return a digest per text for exact deduplication, normalising case and whitespace."""
        normalised = pc.binary_join(self._words, pa.scalar(" ", self._spellings.type))
        digests = [
            hashlib.sha256(text.as_buffer()).digest()[:20] for text in normalised
        ]
        return pa.array(digests, pa.binary())

    def band_hashes(self, banding: LshBanding) -> np.ndarray:
        """Return one row per text, with a 64-bit hash of each band of its MinHash signature."""
        vocabulary = self._spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*vocabulary, b" "]), np.uint64
        )
        windows = sliding_window_view(word_hashes[self._codes], self._size)
        hashes = (
            _combine_hashes(windows, np.zeros(len(windows), np.uint64))[
                self._starts
            ].astype(np.uint32)
            | 1
        )
        multipliers = make_hash_multipliers(
            "minhash", banding.bands * banding.rows
        ).astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(hashes * multiplier, self._offsets[:-1])
            for multiplier in multipliers
        ]
        signatures = np.stack(minhashes, axis=1).reshape(
            -1, banding.bands, banding.rows
        )
        return _combine_hashes(
            signatures, make_hash_multipliers("bands", banding.bands)
        ).view(np.int64)

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text id, n-gram id) pairs as two arrays. Ids are exact, not hashed."""
        unique_indices, ngram_ids = factorise_rows(
            sliding_window_view(self._codes, self._size)[self._starts]
        )
        pair_keys = np.sort(
            offsets_to_parent_indices(self._offsets) * len(unique_indices) + ngram_ids
        )
        return np.divmod(
            pair_keys[find_run_offsets(pair_keys)[:-1]], len(unique_indices)
        )


class JaccardScorer:
    """Computes exact Jaccard similarities within a batch of texts.

    Each shingle set is stored as its symmetric difference from the majority set (the n-grams found
    in more than half of the texts). This preserves pairwise differences and makes near-duplicates
    cheap to compare regardless of their length.
    """

    def __init__(self, shingles: Shingles):
        text_ids, ngram_ids = shingles.sets()
        self._sizes = np.bincount(text_ids)
        num_texts = len(self._sizes)
        is_majority = 2 * np.bincount(ngram_ids) > num_texts
        majority_mask = is_majority[ngram_ids]
        is_missing = np.ones((num_texts, is_majority.sum()), bool)
        is_missing[
            text_ids[majority_mask],
            np.cumsum(is_majority)[ngram_ids[majority_mask]] - 1,
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        text_ids = np.concatenate([text_ids[~majority_mask], missing_rows])
        ngram_ids = np.concatenate(
            [ngram_ids[~majority_mask], np.flatnonzero(is_majority)[missing_cols]]
        )
        self._departures = np.bincount(text_ids, minlength=num_texts)
        shared_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        shared_indices = shared_indices[np.argsort(text_ids[shared_indices])]
        self._texts = text_ids[shared_indices]
        self._grams = ngram_ids[shared_indices]
        self._offsets = np.searchsorted(self._texts, np.arange(num_texts + 1))
        self._marks = np.zeros(len(is_majority), bool)

    def similarities(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between ``text_id`` and each of ``other_ids``."""
        query_ngrams = self._grams[self._offsets[text_id] : self._offsets[text_id + 1]]
        self._marks[query_ngrams] = True
        overlap_counts = np.bincount(
            self._texts[self._marks[self._grams]], minlength=len(self._sizes)
        )
        self._marks[query_ngrams] = False
        diff_sizes = (
            self._departures[text_id]
            + self._departures[other_ids]
            - 2 * overlap_counts[other_ids]
        )
        total_sizes = self._sizes[text_id] + self._sizes[other_ids]
        return (total_sizes - diff_sizes) / (total_sizes + diff_sizes)


def _combine_hashes(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash ``values`` along the last axis, using ``hashes`` as the seeds."""
    for index, multiplier in enumerate(make_hash_multipliers("runs", values.shape[-1])):
        hashes = (hashes ^ values[..., index]) * multiplier
        hashes ^= hashes >> 32
    return hashes
