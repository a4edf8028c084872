"""SentencePiece encoding and decoding, with N-best segmentation of each full text."""

from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    sum_segments,
)
from tillhouse.llm.piece_lattice import (
    NO_ALTERNATIVE,
    SCORE_UNIT,
    SPACE_MARK,
    Lattice,
    PieceModel,
)
from tillhouse.llm.tasks import apply_text_udf, ship_library
from tillhouse.llm.words import to_padded_bytes

_CHUNK_BYTES = 1 << 20
_EDIT_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_ARROW_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_ARROW_TYPE)})
)
_ENCODED_SCHEMA = """struct<ids: array<int>, score: double, lossless: boolean,
    alternatives: array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>>"""


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Encode each row of `docs`, returning `doc_id`, `n_pieces`, `ids`, `score`, `alternatives` and `lossless`.

    `ids` is the segmentation with the highest `score`, the sum of its pieces' log-probabilities. `alternatives`
    holds up to `n_best - 1` next-best segmentations, each as a score and the `edits` that `apply_edits` uses to
    reconstruct its ids. Ties are broken deterministically. `lossless` is true if the ids decode to the input text.

    For a BPE model the ids are valid but may differ from SentencePiece's greedy merge output. Null text is treated
    as empty and has no pieces. Rows are encoded independently, without a shuffle. `model_path` is a local file
    on the driver.
    """
    if n_best < 1:
        raise UsageError("n_best must be at least 1")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    encoded = apply_text_udf(
        docs,
        lambda texts: encode(_load_cached_model(model_broadcast.value), texts, n_best),
        _ENCODED_SCHEMA,
        _CHUNK_BYTES,
    )
    return docs.select("doc_id", encoded.alias("best")).select(
        "doc_id",
        F.size("best.ids").cast("bigint").alias("n_pieces"),
        *(f"best.{name}" for name in ("ids", "score", "alternatives", "lossless")),
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null `ids` array decodes to null. Control pieces are omitted, null or out-of-range ids map to the unknown
    piece, and invalid UTF-8 bytes become replacement characters.
    """
    sc = encoded.sparkSession.sparkContext
    ship_library(sc)
    model_broadcast = sc.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        model = _load_cached_model(model_broadcast.value)
        return pa.concat_arrays(
            [
                decode(model, ids[offset : offset + 256])
                for offset in range(0, len(ids), 256)
            ]
        )

    return encoded.select("doc_id", decode_udf("ids").alias("text"))


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's ids. Each edit replaces `length` of the best ids at 0-based index `start`."""

    def splice(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, splice)


def encode(model: PieceModel, texts: pa.Array, n_best: int) -> pa.StructArray:
    """Encode a chunk of texts, building the lattice over distinct words only."""
    texts = texts.fill_null("")
    words, word_offsets = _split_words(model, texts)
    lattice = Lattice(model, *from_binary_array(words.dictionary, np.uint8))
    units, word_unit_offsets = from_list_array(
        to_list_array(np.arange(len(lattice.scores)), lattice.unit_bounds).take(
            words.indices
        )
    )
    ids, id_offsets = from_list_array(
        to_list_array(lattice.ids, lattice.id_bounds).take(units)
    )
    unit_offsets = word_unit_offsets[word_offsets]
    best_ids = to_list_array(ids, id_offsets[unit_offsets])
    scores = sum_segments(lattice.scores[units], unit_offsets)

    # A text's N best paths can differ only in the N - 1 units whose alternatives have the lowest score penalty.
    penalties_by_text = np.split(lattice.regrets[units], unit_offsets[1:-1])
    candidate_indices = [
        offset + _smallest_k_indices(penalties, n_best - 1)
        for offset, penalties in zip(unit_offsets, penalties_by_text)
    ]
    searcher = lattice.searcher(units[np.concatenate(candidate_indices)])

    def iter_alternatives(score: int, base_offset: int, indices: np.ndarray):
        spans = list(
            zip(id_offsets[indices].tolist(), id_offsets[indices + 1].tolist())
        )
        for penalty, path in searcher.paths(units[indices]):
            changed = (
                (start, end, new_ids)
                for (start, end), new_ids in zip(spans, path)
                if new_ids != ids[start:end].tolist()
            )
            if edits := [
                (start - base_offset, end - start, new_ids)
                for start, end, new_ids in changed
            ]:
                yield (score - penalty) * SCORE_UNIT, edits

    alternatives = map(
        iter_alternatives,
        scores.tolist(),
        id_offsets[unit_offsets].tolist(),
        candidate_indices,
    )
    return to_struct_array(
        ids=best_ids,
        score=scores * SCORE_UNIT,
        lossless=pc.equal(decode(model, best_ids), texts),
        alternatives=pa.array(
            [list(islice(paths, n_best - 1)) for paths in alternatives],
            _ALTERNATIVES_ARROW_TYPE,
        ),
    )


def decode(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode a chunk of id lists."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(model.surfaces)), ids, model.processor.unk_id()
    )
    data, piece_offsets = from_binary_array(model.surfaces.take(ids), np.uint8)
    texts = to_binary_array(
        data,
        piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    ).to_pylist()
    texts = [
        text.decode(errors="replace").removeprefix(" " * model.adds_space)
        for text in texts
    ]
    return pa.array(texts, pa.string(), mask=id_lists.is_null())


@lru_cache(maxsize=1)
def _load_cached_model(serialized: bytes) -> PieceModel:
    """Load the model, caching it across tasks on the same Python worker."""
    return PieceModel(serialized)


def _split_words(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalize texts and return their dictionary-encoded words and per-text word offsets.

    Texts are split before each run of spaces, unless the model's pieces can span words.
    """
    if model.verbatim:
        # Bypass the normalizer so a literal space marker stays distinct from a space and survives a round trip.
        texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
    else:
        texts = pa.array(
            [
                model.processor.normalize(text).replace(SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
        )
    data, text_offsets = to_padded_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if not model.spans_words:
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _smallest_k_indices(penalties: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` smallest penalties, breaking ties by lowest index."""
    cutoff = np.partition(penalties, k)[k] if len(penalties) > k else NO_ALTERNATIVE
    indices = np.flatnonzero(penalties <= min(cutoff, NO_ALTERNATIVE - 1))
    return np.sort(indices[np.argsort(penalties[indices], kind="stable")[:k]])
