"""Prefix-free parsing and suffix array construction.

See Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (WABI 2018). A rolling hash marks
some windows of a text as triggers, and a phrase runs from the start of one trigger to the end of
the next. No phrase suffix longer than a trigger is a prefix of another. Text suffixes can therefore
be sorted by their suffix in the dictionary of distinct phrases, with ties broken by the parse
suffix that follows. Repeated text is sorted only once.

Here a window is a trigger if its first or last seed (a short substring) has the minimum seed hash.
This depends only on the window, as the method requires, and bounds the distance between triggers
(Edgar, "Syncmers", PeerJ 2021). Every string of the comparison length therefore reaches the end of
its phrase, and equal strings have the same closing trigger.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from logweir.llm.arrays import (
    rows_to_binary,
    factorise_rows,
    make_hash_multipliers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_MIN_SEED = 6
_CHUNK_SIZE = 1 << 16
_MULTIPLIERS = make_hash_multipliers("triggers", 64)


class Phrases(NamedTuple):
    """Parsed phrases, each identified by the position of its closing trigger."""

    trigger: np.ndarray
    lead: np.ndarray
    tail: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Phrases:
        """Return the phrases selected by an index array, boolean mask or slice."""
        return Phrases(*(column[selection] for column in self))


class SortedSuffixes(NamedTuple):
    """Suffixes in sorted order.

    Each has a context index, a byte count before the trigger, and a flag for whether it differs
    from the previous suffix.
    """

    context: np.ndarray
    lead: np.ndarray
    differs: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for sorting suffixes by their first ``depth`` bytes."""

    depth: int

    def __post_init__(self):
        if not 16 <= self.depth <= 500:
            raise ValueError("the length of a repeat must be from 16 to 500 bytes")

    @property
    def gap(self) -> int:
        """Maximum number of bytes in a phrase before its closing trigger."""
        return (self.depth - _MIN_SEED) // 2

    @property
    def window(self) -> int:
        """Trigger length in bytes."""
        return self.depth - self.gap

    @property
    def context_width(self) -> int:
        """Width in bytes of a row returned by ``contexts``."""
        return self.depth + self.gap + 1

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse the texts delimited by ``offsets``. ``data`` needs ``depth`` bytes of padding.

        ``lead`` is the number of phrase bytes before the trigger. ``tail`` is the number of text
        bytes after it, capped at the furthest byte that the phrase's suffixes cover.
        """
        triggers = self._triggers(data, offsets[0], offsets[-1])
        text_idx = np.searchsorted(offsets, triggers, side="right") - 1
        leads = triggers - np.maximum(np.append(0, triggers)[:-1], offsets[text_idx])
        tails = np.minimum(offsets[text_idx + 1] - triggers - self.window, self.gap - 1)
        candidates = Phrases(triggers, leads.astype(np.uint8), tails.astype(np.uint8))
        return candidates.take((tails >= 0) & (leads + tails >= self.gap))

    def trigger_hashes(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the window at each trigger position."""
        words = _words(data)
        hashes = np.zeros(len(triggers), np.uint64)
        for start, multiplier in zip(
            [*range(0, self.window - 8, 8), self.window - 8], _MULTIPLIERS
        ):
            hashes = (hashes ^ words[triggers + start]) * multiplier
            hashes ^= hashes >> 32
        return hashes

    def contexts(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Return one row per phrase with its bytes and those that follow, aligned on the trigger.

        Bytes outside the phrase and its tail are zeroed. The last two store ``tail`` and ``lead``.
        """
        rows = sliding_window_view(data, self.context_width)[phrases.trigger - self.gap]
        rows[:, : self.gap] *= (
            np.arange(self.gap, 0, -1, np.uint8) <= phrases.lead[:, None]
        )
        rows[:, self.depth : -2] *= (
            np.arange(self.gap - 1, dtype=np.uint8) < phrases.tail[:, None]
        )
        rows[:, -2], rows[:, -1] = phrases.tail, phrases.lead
        return rows

    def suffix_array(self, contexts: np.ndarray) -> SortedSuffixes:
        """Sort all suffixes of at least ``depth`` bytes that start in the phrases, bytewise."""
        tails = contexts[:, -2].astype(np.int64)
        leads = contexts[:, -1].astype(np.int64)
        counts = leads + tails - self.gap + 1
        context_ids = offsets_to_parent_indices(lengths_to_offsets(counts))
        lead = concat_ranges(self.gap - tails, counts)
        suffix_offsets, dictionary_ranks = self._sort_dictionary(contexts, leads)
        parse_ranks, prefix_classes = self._sort_parse(contexts)
        major = dictionary_ranks[suffix_offsets[context_ids] + lead - 1]
        minor = parse_ranks[context_ids]
        order = np.argsort(major * len(contexts) + minor)
        context_ids = context_ids[order]
        lead = lead[order]
        major = major[order]
        tail_classes = prefix_classes[self.gap - lead, minor[order]]
        differs = np.append(
            True, (major[1:] != major[:-1]) | (tail_classes[1:] != tail_classes[:-1])
        )
        return SortedSuffixes(context_ids, lead, differs)

    def _sort_dictionary(
        self, contexts: np.ndarray, leads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank the suffixes of the distinct phrases.

        Returns each context's offset into the ranks, and the ranks, shortest suffix first within
        each phrase.
        """
        unique_idx, phrase_ids = factorise_rows(
            np.hstack([contexts[:, : self.depth], contexts[:, -1:]])
        )
        padded = np.pad(contexts[unique_idx, : self.depth], ((0, 0), (0, self.gap)))
        offsets = lengths_to_offsets(leads[unique_idx])
        starts = self.gap - concat_ranges(1, leads[unique_idx])
        suffixes = sliding_window_view(padded, self.depth, axis=1)[
            offsets_to_parent_indices(offsets), starts
        ]
        return offsets[phrase_ids], _dense_ranks(suffixes)

    def _sort_parse(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank the parse suffix after each phrase, and group ranks by common prefix.

        Row n of the second result groups the ranks that match up to n bytes past the trigger.
        Phrases are prefix-free, so sorting parse suffixes by bytes equals sorting them by phrases.
        """
        parse_suffixes = contexts[:, self.gap : -2]
        ranks = _dense_ranks(parse_suffixes)
        sorted_suffixes = np.empty((ranks.max() + 1, parse_suffixes.shape[1]), np.uint8)
        sorted_suffixes[ranks] = parse_suffixes
        lcp = np.append(
            0, np.argmax(sorted_suffixes[1:] != sorted_suffixes[:-1], axis=1)
        )
        prefix_lengths = self.window + np.arange(self.gap)[:, None]
        return ranks, np.cumsum(lcp < prefix_lengths, axis=1, dtype=np.int32)

    def _triggers(
        self, data: np.ndarray, start_offset: int, end_offset: int
    ) -> np.ndarray:
        words = _words(data)
        # Shift the multiplier so that bytes beyond the seed overflow out of the product.
        multiplier = _MULTIPLIERS[-1] << np.uint64(64 - 8 * (self.window - self.gap))
        positions = [np.empty(0, np.int64)]
        for start in range(start_offset, end_offset, _CHUNK_SIZE):
            size = min(_CHUNK_SIZE, end_offset - start)
            seed_hashes = (
                words[start : start + size + self.gap] * multiplier >> 32
            ).astype(np.uint32)
            rolling_min, width = seed_hashes, 1
            while step := min(width, self.gap + 1 - width):
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width = width + step
            is_trigger = (rolling_min == seed_hashes[:size]) | (
                rolling_min == seed_hashes[self.gap :]
            )
            positions.append(start + np.flatnonzero(is_trigger))
        return np.concatenate(positions)


def _words(data: np.ndarray) -> np.ndarray:
    """View ``data`` as overlapping little-endian uint64 values, one per byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _dense_ranks(strings: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank in bytewise order. Equal rows share a rank."""
    return (
        pc.rank(rows_to_binary(strings), tiebreaker="dense").to_numpy().astype(np.int64)
        - 1
    )
