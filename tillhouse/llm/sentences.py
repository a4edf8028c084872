"""Sentence splitting and word normalization that reverses common spacing and punctuation obfuscation."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    to_list_array,
    find_run_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.words import WordSpans, build_byte_lookup, classify_bytes

MAX_WORDS = 24

_STOPS = build_byte_lookup(b".!?", 1, 0)
_PAUSES = build_byte_lookup(b".!?,;:", 1, 0)
_NOT_ALPHANUMERIC = re.compile(r"[^\w\n]|_")


class Sentences(NamedTuple):
    """Tokenized sentences for a batch of texts.

    `words` holds indices into `vocabulary`, `word_bounds` each sentence's word offsets, and `bounds` each
    text's sentence offsets.
    """

    vocabulary: list[bytes]
    words: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences at terminal punctuation, at newlines, or after `MAX_WORDS` words.

        Three or more consecutive single letters are merged into one word.
        """
        tokens = WordSpans.split(pc.utf8_lower(texts))
        data = tokens.data
        starts = tokens.starts
        ends = tokens.ends
        is_sentence_start = np.zeros(len(starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        ] = is_sentence_start[0] = True
        is_sentence_end = classify_bytes(data[ends - 1], _STOPS).view(bool)
        ends = ends - classify_bytes(data[ends - 1], _PAUSES)

        is_single_char = ends - starts == 1
        continues_run = np.zeros(len(starts) + 2, bool)
        continues_run[1 : len(starts)] = (
            is_single_char[1:] & is_single_char[:-1] & ~is_sentence_start[1:-1]
        )
        token_offsets = np.flatnonzero(
            ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))[
                :-1
            ]
        )
        is_sentence_start[1:] |= is_sentence_end
        words = WordSpans(
            data,
            starts[token_offsets[:-1]],
            ends[token_offsets[1:] - 1],
            np.searchsorted(token_offsets, tokens.bounds),
        )

        word_offsets = np.flatnonzero(is_sentence_start[token_offsets])
        chunk_counts = -(-np.diff(word_offsets) // MAX_WORDS)
        word_offsets = np.append(
            np.repeat(word_offsets[:-1], chunk_counts)
            + MAX_WORDS * concat_ranges(0, chunk_counts),
            word_offsets[-1],
        )
        vocabulary, word_ids = words.distinct()
        return cls(
            vocabulary.to_pylist(),
            word_ids,
            word_offsets,
            np.searchsorted(word_offsets, words.bounds),
        )

    def without_repeats(self) -> "Sentences":
        """Deduplicate the words within each sentence and sort them in vocabulary order."""
        keys = np.sort(offsets_to_segment_ids(self.word_bounds) << 32 | self.words)
        run_starts = find_run_offsets(keys)[:-1]
        return self._replace(
            words=keys[run_starts] & 0xFFFFFFFF,
            word_bounds=np.searchsorted(run_starts, self.word_bounds),
        )

    def as_words(self) -> pa.ListArray:
        """Return each text's sentences as lists of alphanumeric words."""
        words = pa.array(strip_non_alphanumeric(self.vocabulary), pa.string()).take(
            self.words
        )
        return to_list_array(to_list_array(words, self.word_bounds), self.bounds)


def strip_non_alphanumeric(words: list[bytes]) -> list[str]:
    """Decode each word and remove everything except letters and digits."""
    return (
        _NOT_ALPHANUMERIC.sub("", b"\n".join(words).decode()).split("\n")
        if words
        else []
    )
