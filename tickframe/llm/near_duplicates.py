"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Fingerprints that differ in at most ``bits`` places agree on at least two of
``bits + 2`` bands, so they meet under the key of those two bands. Within a key, a
table of Hamming distances to reference fingerprints (pivots) discards most pairs:
by the triangle inequality, two fingerprints within ``bits`` of each other are
about equally far from every pivot. What survives is compared bit by bit. Keys
with very many fingerprints are dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.components import connected_components
from tickframe.llm.tables import by_slices, documents, keyed_text, stored
from tickframe.llm.xxh64 import xxh64

SEED = 42
#: Reference fingerprints: any fixed, unrelated bit patterns serve.
PIVOTS = arrays.mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(arrays.BASE))


def simhashes(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The fingerprint of each row: a bit is 1 if over half its shingles' hashes set it."""
    n = len(offsets) - 1
    out = np.zeros(n, np.uint64)
    starts, ends, rows = arrays.words(data, offsets)
    if not len(starts):
        return out
    keep = np.zeros(len(data) + 1, bool)  # every word and one space after it
    edges = np.zeros(len(data) + 2, np.int32)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, ends, 1)
    keep[:] = np.cumsum(edges[:-1]) > 0
    lowered = np.append(arrays.LOWER[data], np.uint8(32))
    gaps = starts[1:] == ends[:-1]  # the words touch where one row ends and the next begins
    keep[ends[:-1][~gaps]], keep[ends[-1]] = True, True
    lowered[ends[:-1][~gaps]], lowered[ends[-1]] = 32, 32
    place = np.concatenate([[0], np.cumsum(keep)])
    joined, starts, ends = lowered[keep], place[starts], place[ends]
    count = np.bincount(rows, minlength=n)
    first = np.cumsum(count) - count  # the row's first word
    index = np.arange(len(starts))
    begins = np.flatnonzero((index - first[rows] <= count[rows] - shingle) | (index == first[rows]))
    last = np.minimum(begins + shingle, (first + count)[rows[begins]]) - 1
    hashes, rows = xxh64(joined, starts[begins], ends[last], SEED), rows[begins]
    cuts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    total = np.diff(np.append(cuts, len(rows)))
    for bit in range(64):
        ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), cuts)
        out[rows[cuts]] |= (2 * ones > total).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` (Spark's xxhash64) and the 64-bit ``fingerprint`` (as a
    signed long) of every row. A text of fewer words than a shingle has counts as one
    shingle; one without words gets zero."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = simhashes(*arrays.utf8(batch.column("text")), shingle)
        return pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                               ["doc_id", "text_hash", "fingerprint"])

    texts = keyed_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    return texts.mapInArrow(by_slices(run), "doc_id long, text_hash long, fingerprint long")


def _close(one: np.ndarray, many: np.ndarray, near: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``many`` differ from their partner in ``one`` by at most ``bits`` bits.
    ``near`` and ``table`` hold both sides' distances to the pivots."""
    left = np.arange(len(many))
    for k in range(table.shape[1]):  # the largest coordinate difference, one pivot at a time
        left = left[np.abs(near[left, k] - table[left, k]) <= bits]
    return left[np.bitwise_count(one[left] ^ many[left]) <= bits]


def _links(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints with one key; keys are sorted. Enough links to
    connect whatever is connected, at most one fewer than a large group's members."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    size = np.diff(cuts)
    of = np.repeat(size, size)
    found_a, found_b = [], []
    for step in range(1, min(int(size.max(initial=1)), 16)):  # small groups: neighbours 1, 2, ... places apart
        a = np.flatnonzero((keys[step:] == keys[:-step]) & (of[step:] <= 16))
        near = _close(prints[a], prints[a + step], table[a], table[a + step], bits)
        found_a.append(a[near])
        found_b.append(a[near] + step)
    for k in np.flatnonzero(size > 16):  # large groups: spread from one member to all it reaches
        rest = np.arange(cuts[k], cuts[k + 1])
        front: list[int] = []
        while len(rest):
            if not front:
                front, rest = [int(rest[0])], rest[1:]
            at = front.pop()
            near = _close(np.broadcast_to(prints[at], len(rest)), prints[rest],
                          np.broadcast_to(table[at], (len(rest), len(PIVOTS))), table[rest], bits)
            found_a.append(np.full(len(near), at))
            found_b.append(rest[near])
            front.extend(rest[near].tolist())
            rest = np.delete(rest, near)
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def linked_fingerprints(prints: DataFrame, bits: int = 4, block: int = 4096) -> DataFrame:
    """Pairs (a, b) of ``node`` values whose distinct ``fingerprint`` differ by at most
    ``bits`` bits: not all pairs, but enough to connect all that are connected."""
    bands = bits + 2
    edges = [round(64 * k / bands) for k in range(bands + 1)]
    band = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            for low, high in zip(edges, edges[1:], strict=False)]
    keys = [F.xxhash64(F.lit(i * bands + j), band[i], band[j]) for i, j in combinations(range(bands), 2)]
    keyed = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    hot = keyed.groupBy("key").count().where(F.col("count") > block).select(
        "key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(7)), F.col("blocks")).cast("int")
    dealt = F.when(F.col("blocks").isNull(), F.array(F.col("key"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != own) | (F.col("blocks") == 1)),
        lambda k: F.xxhash64(F.col("key"), F.least(k, own), F.greatest(k, own))))
    groups = (keyed.join(hot, "key", "left").select("node", "fingerprint", F.explode(dealt).alias("key"))
              .repartition("key").sortWithinPartitions("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(part: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _links(part[2], part[1].view(np.uint64), bits)
            return pa.record_batch([pa.array(part[0][a]), pa.array(part[0][b])], ["a", "b"])

        waiting = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            columns = [batch.column(k).to_numpy() for k in range(3)]
            waiting = [np.concatenate(pair) for pair in zip(waiting, columns, strict=True)]
            whole = np.searchsorted(waiting[2], waiting[2][-1]) if len(waiting[2]) else 0
            if whole:  # the last key may go on in the next batch
                yield linked([x[:whole] for x in waiting])
                waiting = [x[whole:] for x in waiting]
        if len(waiting[0]):
            yield linked(waiting)

    return groups.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every row.

    Two texts are linked if their fingerprints differ by at most ``bits`` bits; the
    component is the smallest key reachable over links. Exact copies collapse into
    one fingerprint first. NULL and empty texts share fingerprint zero; rows with a
    NULL key are kept and take part; further columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(linked_fingerprints(distinct.where("node IS NOT NULL"), bits))
    roots = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(roots, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
