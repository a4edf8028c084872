"""Segmentation lattice and N-best path search for SentencePiece models.

A forward Viterbi pass computes the best path score up to each position. Those scores are an exact
heuristic for a backward A* search, which therefore yields complete paths in score order without
expanding unnecessary nodes (Soong and Huang, 1991; Nagata, 1994).
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

SPACE_MARK = "▁"
# Scores are quantized to integer multiples of this, so that equal paths tie exactly.
SCORE_UNIT = 2.0**-16
NO_ALTERNATIVE = np.iinfo(np.int64).max

_UNKNOWN_PENALTY = 10
_NORMALIZER_PROBE = "  Á ﬁ Ａ\t\n"


class PieceModel:
    """The vocabulary of a serialized SentencePiece model, as bytes with space markers decoded, indexed by a trie.

    Unigram scores are log-probabilities and are used directly. A BPE model only ranks its pieces,
    so their log-probabilities are derived from the ranks using Zipf's law.
    """

    def __init__(self, model_proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        vocab = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(vocab))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.byte_pieces = np.array(
            [piece_id for piece_id in range(len(vocab)) if processor.is_byte(piece_id)],
            np.int32,
        )
        self.adds_space = processor.normalize("a") == f"{SPACE_MARK}a"
        # True if the normalizer only replaces spaces with markers and prepends one.
        self.verbatim = (
            processor.normalize(_NORMALIZER_PROBE).replace(SPACE_MARK, " ")
            == f" {_NORMALIZER_PROBE}"
        )

        surfaces = [b""] * len(vocab)
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for piece_id in normal_ids:
            surfaces[piece_id] = vocab[piece_id].replace(SPACE_MARK, " ").encode()
        for byte, piece_id in enumerate(self.byte_pieces):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces)
        self.spans_words = any(
            b" " in surfaces[piece_id].lstrip(b" ") for piece_id in normal_ids
        )

        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if not _is_unigram_model(processor):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(
            len(vocab), round((scores.min() - _UNKNOWN_PENALTY) / SCORE_UNIT)
        )
        self.scores[normal_ids] = np.round(scores / SCORE_UNIT)

        children, node_to_piece = {}, {}
        for piece_id in normal_ids:
            node = 0
            for byte in surfaces[piece_id]:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            node_to_piece[node] = piece_id
        self._branches = pd.Index(list(children))
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(children) + 1)], np.int32
        )

    def edges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece ID of all matches per segment of `data`, plus per-character fallbacks."""
        segment_ends = np.repeat(offsets[1:], np.diff(offsets))
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.zeros(len(data), np.int64)
        widths[char_starts] = np.diff(char_starts, append=len(data))
        edge_batches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[nodes]
            match_indices = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[match_indices]
            edge_batches.append(
                (match_starts, match_starts + length, piece_ids[match_indices])
            )
            widths[match_starts[widths[match_starts] == length]] = 0
            active = np.flatnonzero(
                (nodes > 0) & (starts + length < segment_ends[starts])
            )
            starts, nodes = starts[active], nodes[active]

        unknown_starts = np.flatnonzero(widths)
        if len(self.byte_pieces):
            positions = concat_ranges(unknown_starts, widths[unknown_starts])
            edge_batches.append(
                (positions, positions + 1, self.byte_pieces[data[positions]])
            )
        else:
            edge_batches.append(
                (
                    unknown_starts,
                    unknown_starts + widths[unknown_starts],
                    np.full(len(unknown_starts), self.processor.unk_id()),
                )
            )
        return tuple(
            np.concatenate(column, dtype=np.int32) for column in zip(*edge_batches)
        )


class Lattice:
    """Vectorized Viterbi forward pass over a batch of words.

    A *unit* is a span whose boundaries no piece crosses, so it is decoded independently. Per unit, `scores` holds
    the best path's score, `ids` and `id_bounds` its pieces, and `regrets` the score gap to the second-best path.
    `unit_bounds` holds the offsets of each word's units.
    """

    def __init__(self, model: PieceModel, data: np.ndarray, offsets: np.ndarray):
        starts, ends, piece_ids = model.edges(data, offsets)
        max_ends = np.zeros(len(data) + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        self._cuts = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        )
        self.unit_bounds = np.searchsorted(self._cuts, offsets)

        depths = concat_ranges(0, np.diff(self._cuts))
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        order = np.argsort(depths, kind="stable")
        # Position 0 is the shared start node of all units.
        self._sources = (starts * (depths > 0))[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._units = offsets_to_segment_ids(self._cuts).astype(np.int32)[
            self._ends - 1
        ]
        self._piece_scores = model.scores
        self._best, backpointers = self._forward(
            lengths_to_offsets(np.bincount(depths)).tolist()
        )

        on_path = np.zeros(len(max_ends), bool)
        nodes = self._cuts[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = self._sources[backpointers[nodes]]
            nodes = nodes[nodes > 0]
        best_edges = backpointers[on_path]
        self.scores, self.ids = self._best[self._cuts[1:]], self._pieces[best_edges]
        self.id_bounds = np.cumsum(on_path)[self._cuts]

        is_alternative = on_path[self._ends]
        is_alternative[best_edges] = False
        alt_edges = np.flatnonzero(is_alternative)
        self.regrets = np.full(len(self.scores), NO_ALTERNATIVE)
        np.minimum.at(
            self.regrets,
            self._units[alt_edges],
            self._best[self._ends[alt_edges]] - self._through(alt_edges),
        )

    def searcher(self, units: np.ndarray) -> "BackwardSearch":
        """Build an A* searcher for any sequence of the given units."""
        is_selected = np.zeros(len(self.scores), bool)
        is_selected[units] = True
        edges = np.flatnonzero(is_selected[self._units])
        sources = self._sources[edges]
        piece_ids = self._pieces[edges]
        columns = (
            self._ends[edges],
            sources,
            piece_ids,
            self._piece_scores[piece_ids],
            self._best[sources],
        )
        incoming_edges = {}
        for end, *edge in zip(*(column.tolist() for column in columns)):
            incoming_edges.setdefault(end, []).append(edge)
        return BackwardSearch(incoming_edges, self._cuts[1:], self.scores)

    def _forward(self, step_offsets: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's best score and backpointer, breaking ties by the longest edge."""
        self._best = np.full(self._cuts[-1] + 1, -NO_ALTERNATIVE)
        self._best[0] = 0
        backpointers = np.zeros(len(self._best), np.int64)
        for step in map(slice, step_offsets, step_offsets[1:]):
            candidate_scores = self._through(step)
            better_edges = np.flatnonzero(
                candidate_scores > self._best[self._ends[step]]
            )
            improved_nodes = self._ends[step][better_edges]
            self._best[improved_nodes], backpointers[improved_nodes] = (
                candidate_scores[better_edges],
                step.start + better_edges,
            )
        return self._best, backpointers

    def _through(self, edges: slice | np.ndarray) -> np.ndarray:
        return (
            self._best[self._sources[edges]] + self._piece_scores[self._pieces[edges]]
        )


class BackwardSearch:
    """Backward A* search over a sequence of units."""

    def __init__(
        self,
        incoming_edges: dict[int, list],
        unit_ends: np.ndarray,
        unit_scores: np.ndarray,
    ):
        self._arriving = incoming_edges
        self._unit_ends = unit_ends
        self._unit_scores = unit_scores

    def paths(self, units: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every path, best first, as its score gap to the best path and its piece IDs per unit."""
        ends = self._unit_ends[units].tolist()
        prefix_scores = lengths_to_offsets(self._unit_scores[units]).tolist()
        # Break ties in favor of the newest hypothesis, so tied paths are completed one at a time.
        tiebreaker = count(0, -1)
        heap = [(-prefix_scores[-1], next(tiebreaker), 0, len(ends), 0, None)]
        while heap:
            _, _, suffix_score, unit, node, path = heapq.heappop(heap)
            if node == 0 and unit == 0:
                piece_ids = [[] for _ in ends]
                while path:
                    piece_unit, piece_id, path = path
                    piece_ids[piece_unit].append(piece_id)
                yield prefix_scores[-1] - suffix_score, piece_ids
                continue
            if node == 0:
                unit, node = unit - 1, ends[unit - 1]
            for source, piece_id, score, forward_score in self._arriving[node]:
                total_score = prefix_scores[unit] + forward_score + score + suffix_score
                heapq.heappush(
                    heap,
                    (
                        -total_score,
                        next(tiebreaker),
                        suffix_score + score,
                        unit,
                        source,
                        (unit, piece_id, path),
                    ),
                )


def _is_unigram_model(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying N-best encoding, which SentencePiece supports only for that model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
