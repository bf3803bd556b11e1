"""Benchmark passages in training documents, small changes included.

Spaced seeds: each fixed mask hashes half the words of a 12-word window and ignores
the rest. Six masks leave out every pair of the window's quarters, so any two changed
words are ignored by at least one of them. Two more catch the short overlaps with three
or four changes that never leave a window with only two. An
item of fewer words than the window has one seed, made of all its words. Documents and
benchmark items that share a seed are laid over each other there, and the overlap is
verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.tables import by_slices, documents, keyed_text
from tickframe.session import table_path

WINDOW = 12
#: The word positions that each mask keeps: two of the four quarters, or an irregular half.
MASKS = [np.concatenate([np.arange(3 * a, 3 * a + 3), np.arange(3 * b, 3 * b + 3)]) for a, b in combinations(range(4), 2)]
MASKS += [np.array([0, 1, 2, 4, 5, 8]), np.array([0, 1, 2, 4, 5, 6])]
HITS = "doc_id long, text_hash long, item_id long, start long, end long, n_words long, n_equal long"


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash in lower case, start, end and row of every word; marks around a word don't count."""
    lowered = arrays.LOWER[data]
    starts, ends, rows = arrays.words(data, offsets)
    marks = np.zeros(256, bool)
    marks[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
    solid = np.concatenate([[0], np.cumsum(~marks[data])])
    places = np.append(np.flatnonzero(~marks[data]), 0)
    filled = solid[ends] > solid[starts]
    first = np.where(filled, places[np.minimum(solid[starts], len(places) - 1)], starts)
    last = np.where(filled, places[solid[ends] - 1] + 1, ends)
    return arrays.RollingHash(lowered).of(first, last), starts, ends, rows


def _seeds(hashes: np.ndarray, rows: np.ndarray, size: int = WINDOW, masks: list[np.ndarray] = MASKS
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the first word of every window inside a row and its seed hash."""
    n = len(hashes) - size + 1
    at = np.flatnonzero(rows[:n] == rows[size - 1:]) if n > 0 else np.zeros(0, np.int64)
    for k, mask in enumerate(masks):
        seed = np.full(len(at), k + 1, np.uint64)
        for position in mask:
            seed = (seed ^ hashes[at + position]) * np.uint64(arrays.BASE)
            seed ^= seed >> np.uint64(29)
        yield at, seed


def _longest(equal: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch that begins and ends with an equal word and has ``share`` of them."""
    gain = np.concatenate([[0.0], np.cumsum(equal - share)])
    best = np.maximum.accumulate(gain[::-1])[::-1]  # never rises
    last = np.searchsorted(-best, -gain + 1e-9, side="right") - 1
    start = int(np.argmax(last - np.arange(len(gain))))
    inside = np.flatnonzero(equal[start:last[start]]) + start
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


class SeedIndex:
    """The seeds of one block of benchmark items, sorted, and the items' words."""

    def __init__(self, items: pa.Table):
        column = items.column("text").combine_chunks()
        self.keys = items.column("doc_id").to_pylist()
        self.hashes, _, _, rows = _word_hashes(*arrays.utf8(column))
        self.first = np.searchsorted(rows, np.arange(len(self.keys) + 1))
        size = np.diff(self.first)
        self.short = np.unique(size[(size > 0) & (size < WINDOW)]).tolist()
        found = list(_seeds(self.hashes, rows))
        for n in self.short:
            found += [(at[size[rows[at]] == n], seed[size[rows[at]] == n]) for at, seed in self._whole(self.hashes, rows, n)]
        seeds, at = np.concatenate([s for _, s in found]), np.concatenate([a for a, _ in found])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at, self.item = seeds[order], at[order], rows[at[order]]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seeds >> np.uint64(44)] = True

    @staticmethod
    def _whole(hashes: np.ndarray, rows: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Seeds of all stretches of ``n`` words, no word left out."""
        return _seeds(hashes, rows, n, [np.arange(n)])

    def overlaps(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct (item, place of the item's first word among ``hashes``, row) with a common seed."""
        found = [np.zeros((0, 3), np.int64)]
        for at, seed in chain(_seeds(hashes, rows), *(self._whole(hashes, rows, n) for n in self.short)):
            hit = np.flatnonzero(self.maybe[seed >> np.uint64(44)])
            low, high = (np.searchsorted(self.seeds, seed[hit], side=side) for side in ("left", "right"))
            many = high - low
            own = np.repeat(at[hit], many)
            which = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            item = self.item[which]
            found.append(np.stack([item, own - (self.at[which] - self.first[item]), rows[own]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, share: float = 0.8,
                 block: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """Where documents repeat benchmark items: one row per document, item and place.

    An overlap counts if it spans at least ``least_words`` words (or, for an item of
    12 words, all of them), ``share`` of which are equal. An item of fewer words must
    occur whole and unchanged. ``start`` and ``end`` are code points, ``n_words`` the
    words of the overlap and ``n_equal`` the equal ones; ``text_hash`` is Spark's
    xxhash64 of the text, which tells apart different texts under one key.
    The items are a query set: they are taken in blocks of about ``block``, each laid
    against all documents. NULL texts are empty; repeated items and documents each
    get their rows; further columns are ignored.
    """
    texts = keyed_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    items = keyed_text(benchmark, item_col, text_col)
    blocks = max(1, -(-items.count() // block))
    found = None
    for k in range(blocks):
        index = SeedIndex(items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) == k).toArrow())

        def search(batch: pa.RecordBatch, index: SeedIndex = index) -> pa.RecordBatch:
            data, offsets = arrays.utf8(batch.column("text"))
            hashes, starts, ends, rows = _word_hashes(data, offsets)
            bounds, out = np.searchsorted(rows, np.arange(batch.num_rows + 1)), []
            characters = arrays.code_points(data)
            for item, place, row in index.overlaps(hashes, rows).tolist():
                low, high = max(place, bounds[row]), min(place + index.first[item + 1] - index.first[item], bounds[row + 1])
                shift = index.first[item] - place
                equal = hashes[low:high] == index.hashes[low + shift:high + shift]
                start, end = _longest(equal, share)
                n_words = end - start
                if n_words >= min(least_words, index.first[item + 1] - index.first[item]):
                    base = characters[offsets[row]]
                    out.append((row, index.keys[item], int(characters[starts[low + start]] - base),
                                int(characters[ends[low + end - 1]] - base), n_words, int(equal[start:end].sum())))
            columns = list(zip(*dict.fromkeys(out), strict=True)) or [()] * 6
            own = pa.array(columns[0], pa.int64())
            return pa.record_batch([batch.column("doc_id").take(own), batch.column("text_hash").take(own),
                                    *(pa.array(c, pa.int64()) for c in columns[1:])],
                                   ["doc_id", "text_hash", "item_id", "start", "end", "n_words", "n_equal"])

        part = texts.mapInArrow(by_slices(search), HITS)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``documents`` that repeats an item of ``benchmark``."""
    return contaminated(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark"))).drop("text_hash")
