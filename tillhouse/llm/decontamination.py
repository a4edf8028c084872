"""Finding benchmark items, verbatim or lightly edited, inside training documents."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bounds_of, owners, ranges
from tillhouse.llm.frames import ROW_KEY, row_key, settle, text_bytes
from tillhouse.llm.simhash import HEAVIEST, HammingIndex, window_fingerprints
from tillhouse.llm.tasks import per_text
from tillhouse.llm.words import WHITESPACE, Words, shingle_hashes

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_LEAKS = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"
_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """What counts as a leak.

    A document is a candidate if one of its windows has a SimHash within `radius` bits of one of an item's or,
    since edits can move a SimHash past any radius, if it has one of the item's rarest shingles. A passage of it
    is a leak if its shingles of `width` words have a weighted Jaccard similarity of `min_similarity` with the
    item's. At most about `slice_bytes` of the benchmark are broadcast; a larger one takes a pass per slice.
    """

    min_similarity: float = 0.8
    width: int = 5
    radius: int = 11
    slice_bytes: int = 2 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, whether it is `contaminated`, `n_items`, and its `leaks`.

    A leak is the `item_id` of a row of `benchmark` with its most similar passage, the earliest among equals:
    `first_word`, counted from 0, `n_words` and `similarity`. Case and ASCII punctuation are ignored. Every
    passage that reaches `min_similarity` is found, be it longer or shorter than its item. Not every light edit
    reaches it: by default, one word replaced in the middle of an item of under about 49 words falls short.

    Null and empty texts hold no leak. An item with fewer words than a shingle is no evidence and matches
    nothing. Repeated items count once. Documents are independent, so null and repeated ids pass through.
    """
    count = F.size("leaks").cast("bigint")
    found = _with_leaks(docs.select("doc_id", "text"), benchmark, rules)
    return found.select(
        "doc.doc_id", (count > 0).alias("contaminated"), count.alias("n_items"), "leaks"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_leaks` finds nothing."""
    return (
        _with_leaks(docs, benchmark, rules).where(F.size("leaks") == 0).select("doc.*")
    )


def _with_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Each row as the struct `doc`, beside its `leaks`. Nothing is shuffled unless the benchmark needs slicing."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    slices = 1 + text_bytes(items) // rules.slice_bytes
    rows = docs.select(F.struct("*").alias("doc"), "text", *row_key())

    def leaks_of_slice(number: int) -> Column:
        some = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number
        )
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(some.toArrow(), rules)
        )
        return per_text(rows, lambda texts: index.value.leaks(texts), _LEAKS)

    if slices == 1:
        return rows.withColumn("leaks", leaks_of_slice(0))
    found = None
    for number in range(slices):
        some = settle(
            rows.withColumn("leaks", leaks_of_slice(number)).select(
                *ROW_KEY, F.explode("leaks")
            )
        )
        found = some if found is None else found.union(some)
    found = found.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("col")).alias("leaks")
    )
    return rows.join(found, ROW_KEY, "left").withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )


def window_size(item_words: int) -> int:
    """An item's length, rounded down by a fifth at most, so that a few window sizes serve all items."""
    size = 1
    while (larger := size + max(1, size // 4)) <= item_words:
        size = larger
    return size


class BenchmarkIndex:
    """The fingerprints of all windows of some items, so that a verbatim copy always has one at distance 0."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        items = items.sort_by("item_id", null_placement="at_start")
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        hashes, bounds = _word_hashes(items["text"].combine_chunks())
        uses = (
            pd.DataFrame({"item": owners(bounds), "word": hashes})
            .drop_duplicates()["word"]
            .value_counts()
        )
        # A word weighs its inverse frequency among the items. The last entry is for all other words.
        rarity = np.log2((len(items) + 1) / np.append(uses.to_numpy(), 1))
        self._words = uses.index
        self._weights = np.clip(np.ceil(rarity), 1, HEAVIEST).astype(np.int64)
        self._items = self._weigh(hashes, bounds)

        lengths = np.diff(bounds)
        sizes = np.array(
            [window_size(length) if length >= rules.width else 0 for length in lengths],
            np.int64,
        )
        self._windows = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            members = np.flatnonzero(sizes == size)
            counts = lengths[members] - size + 1
            fingerprints = window_fingerprints(hashes, self._items.weights, [size])[0][
                ranges(bounds[members], counts)
            ]
            index = HammingIndex(fingerprints, rules.radius)
            self._windows[size] = index, np.repeat(members, counts)
        self._rarest = self._rarest_shingles()

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Each text's leaks, by `item_id`."""
        docs = self._weigh(*_word_hashes(texts))
        best = [{} for _ in texts]
        for doc, item in sorted({*self._candidates(docs), *self._sharing_rarest(docs)}):
            passage = _best_passage(
                *docs.shingles(doc),
                *self._items.shingles(item),
                self.rules.min_similarity,
            )
            item_id = self.item_ids[item]
            if passage and passage[-1] > best[doc].get(item_id, [0])[-1]:
                first, length, similarity = passage
                best[doc][item_id] = (
                    item_id,
                    first,
                    length + self.rules.width - 1,
                    similarity,
                )
        return pa.array([list(found.values()) for found in best], pa.list_(_LEAK))

    def _candidates(self, docs: "WeightedTexts") -> Iterator[tuple[int, int]]:
        """The document and the item of each pair of windows within the radius."""
        if not self._windows:
            return
        probes = window_fingerprints(docs.hashes, docs.weights, list(self._windows))
        for (size, (index, items)), fingerprints in zip(self._windows.items(), probes):
            places, stored = index.search(fingerprints)
            doc = np.searchsorted(docs.bounds, places, side="right") - 1
            found = np.column_stack([doc, items[stored]])
            yield from map(tuple, found[places + size <= docs.bounds[doc + 1]].tolist())

    def _rarest_shingles(self) -> pd.DataFrame:
        """So many of each item's rarest shingles that a passage without any of them cannot be a leak."""
        held = (
            self._items.all_shingles()
            .drop_duplicates(["text", "shingle"])
            .rename(columns={"text": "item"})
        )
        held["items"] = held.groupby("shingle")["item"].transform("size")
        held = held.sort_values(["items", "weight"], ascending=[False, True])
        weights = held.groupby("item")["weight"]
        return held.loc[
            weights.cumsum() / weights.transform("sum") >= self.rules.min_similarity,
            ["shingle", "item"],
        ]

    def _sharing_rarest(self, docs: "WeightedTexts") -> Iterator[tuple[int, int]]:
        """The document and the item, wherever a document has one of an item's rarest shingles."""
        held = docs.all_shingles()
        pairs = (
            held[held["shingle"].isin(self._rarest["shingle"])]
            .drop_duplicates()
            .merge(self._rarest, on="shingle")
        )
        return zip(pairs["text"].tolist(), pairs["item"].tolist())

    def _weigh(self, hashes: np.ndarray, bounds: np.ndarray) -> "WeightedTexts":
        return WeightedTexts(
            hashes,
            self._weights[self._words.get_indexer(hashes)],
            bounds,
            self.rules.width,
        )


class WeightedTexts:
    """The words of some texts with their weights. A shingle weighs as much as its words together."""

    def __init__(
        self, hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray, width: int
    ):
        self.hashes = hashes
        self.weights = weights
        self.bounds = bounds
        self._width = width
        self._shingles, self._shingle_bounds = shingle_hashes(hashes, bounds, width)
        running = np.append(0, np.cumsum(weights))
        self._shingle_weights = running[width:] - running[:-width]

    def shingles(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes and weights of a text's shingles."""
        count = max(self.bounds[text + 1] - self.bounds[text] - self._width + 1, 0)
        return (
            self._shingles[self._shingle_bounds[text] :][:count],
            self._shingle_weights[self.bounds[text] :][:count],
        )

    def all_shingles(self) -> pd.DataFrame:
        """Each `shingle` with its `weight` and the number of its `text`."""
        counts = np.maximum(np.diff(self.bounds) - self._width + 1, 0)
        shingles = self._shingles[ranges(self._shingle_bounds[:-1], counts)].view(
            np.int64
        )
        weights = self._shingle_weights[ranges(self.bounds[:-1], counts)]
        return pd.DataFrame(
            {"text": owners(bounds_of(counts)), "shingle": shingles, "weight": weights}
        )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(pc.utf8_lower(texts), _SEPARATORS)
    return words.hashes(), words.bounds


def _best_passage(
    shingles: np.ndarray,
    weights: np.ndarray,
    item_shingles: np.ndarray,
    item_weights: np.ndarray,
    least: float,
) -> tuple[int, int, float] | None:
    """The start, length and similarity of the run of `shingles` most like the item, if any reaches `least`.

    Runs of every length compete. Among equals the earliest wins, and then the shortest.
    """
    wanted = dict(zip(item_shingles.tolist(), item_weights.tolist()))
    total = sum(wanted.values())
    shared = np.isin(shingles, item_shingles)
    places = np.flatnonzero(shared)
    if (
        not len(places)
        or sum(map(wanted.get, set(shingles[places].tolist()))) / total < least
    ):
        return None
    # `ahead` has each shingle from `start` on once, the nearest last, so repeats do not lengthen the search.
    best, ahead = None, {}
    starts = np.arange(places[-1], places[0] - 1, -1)
    for start, shingle, weight in zip(
        starts.tolist(), shingles[starts].tolist(), weights[starts].tolist()
    ):
        ahead.pop(shingle, None)
        ahead[shingle] = start, weight, shingle in wanted
        # A run loses nothing by taking in a shared shingle before it.
        if shingle not in wanted or (start and shared[start - 1]):
            continue
        common, union = 0, total
        for place, added, is_shared in reversed(ahead.values()):
            if is_shared:
                common += added
                if common / union >= least:
                    least = common / union
                    best = start, place - start + 1, least
            else:
                union += added
                if total / union < least:
                    break
    return best
