"""Per-task word cache: tokenise each distinct word once and encode texts from the cached ids."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.arrays import to_list_array, lengths_to_offsets

# Target input size per tokenisation task. The cache hit rate improves the longer a task runs.
TASK_BYTES = 256 << 20
CACHE_BYTES = 48 << 20

ID_LIST_TYPE = pa.list_(pa.int32())


class WordIndexer:
    """Assigns sequential ids to words in first-seen order, starting with the ``known`` words.

    Lookups binary-search a sorted hash array and then check the word for equality, which uses a
    fifth of the memory of a dict.
    """

    def __init__(self, known: Iterable[bytes] = ()):
        self._words = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.int64)
        self._numbers = np.empty(0, np.int32)
        self._numbers_of(pa.array(list(known), pa.binary()))

    def __len__(self) -> int:
        return len(self._words)

    @property
    def size_bytes(self) -> int:
        """Memory used by the words and their index, in bytes."""
        return self._words.nbytes + self._hashes.nbytes + self._numbers.nbytes

    def number(
        self, texts: Iterable[list[str] | list[bytes]]
    ) -> tuple[pa.ListArray, pa.Array]:
        """Return the word ids of each text, and the newly indexed words as bytes in id order."""
        previous_size = len(self)
        batch_vocab = defaultdict(count().__next__)
        batch_ids = [
            np.fromiter(map(batch_vocab.__getitem__, words), int, len(words))
            for words in texts
        ]
        word_ids = self._numbers_of(pa.array(list(batch_vocab), pa.binary()))[
            np.concatenate(batch_ids)
        ]
        return (
            to_list_array(word_ids, lengths_to_offsets(list(map(len, batch_ids)))),
            self._words[previous_size:],
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        word_ids = np.zeros(len(words), np.int32)
        is_new = np.ones(len(words), bool)
        if len(self):
            word_ids[order] = self._numbers.take(slots, mode="clip")
            is_new = pc.not_equal(self._words.take(word_ids), words).to_numpy(
                zero_copy_only=False
            )
        word_ids[is_new] = len(self) + np.arange(is_new.sum())
        new_indices = order[is_new[order]]
        slots = slots[is_new[order]]
        self._hashes = np.insert(self._hashes, slots, hashes[new_indices])
        self._numbers = np.insert(self._numbers, slots, word_ids[new_indices])
        self._words = pa.concat_arrays([self._words, words.filter(is_new)])
        return word_ids


def expand_to_token_ids(
    word_ids: pa.ListArray, token_ids_by_word: pa.ListArray
) -> pa.ListArray:
    """Convert each text's list of word ids to a flat list of token ids."""
    word_tokens = token_ids_by_word.take(word_ids.flatten())
    offsets = word_tokens.offsets.to_numpy()[
        lengths_to_offsets(word_ids.value_lengths().to_numpy())
    ]
    return to_list_array(word_tokens.values, offsets)
