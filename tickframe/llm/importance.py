"""Importance resampling: draw the documents whose words look most like a target's.

Every run of words falls into one of 10,000 buckets. A bucket's gain is the log ratio
of its share in the target to its share in the corpus; a document's weight is the sum
of the gains of its features. Weights are exact integers, computed bit-sliced: bit k of
all bucket counts of a document makes up one plane of 10,000 bits, and so does each bit
of the positive and of the negative gains. The ones in the AND of two planes, times
their power of two, add up to the weight. Gumbel noise turns the largest scores into a
draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.tables import by_slices, documents, keyed_text, stored
from tickframe.session import table_path

BUCKETS = 10_000
WORD_BYTE = np.zeros(256, bool)  # digits, letters and everything beyond ASCII
WORD_BYTE[48:58] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True
#: What one byte does to the register of a CRC-32.
CRC_TABLE = np.array([zlib.crc32(bytes([k ^ 0xFF])) ^ 0xFF000000 for k in range(256)], np.uint32)


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int = 48) -> np.ndarray:
    """The CRC-32 of each ``data[start:end]``: byte by byte over all stretches at once,
    and one by one for those over ``longest`` bytes."""
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    lengths = ends - starts
    left = np.flatnonzero((lengths > 0) & (lengths <= longest))
    for k in range(longest):
        left = left[lengths[left] > k]
        if not len(left):
            break
        out[left] = CRC_TABLE[(out[left] ^ data[starts[left] + k]) & 0xFF] ^ (out[left] >> np.uint32(8))
    out ^= np.uint32(0xFFFFFFFF)
    for k in np.flatnonzero(lengths > longest):
        out[k] = zlib.crc32(data[starts[k]:ends[k]])
    return out


def features(column: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``longest`` words, and each row's word count."""
    data, offsets = arrays.utf8(column)
    lowered = arrays.LOWER[data]
    inside = WORD_BYTE[lowered]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], inside[:-1]])[:len(inside)], np.concatenate([inside[1:], [False]])[:len(inside)]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    found = [(rows, crc32(lowered, starts, ends))]
    if longest > 1 and len(starts):  # the words again, with one space after each
        size = ends - starts
        last = np.cumsum(size + 1)
        joined = np.full(last[-1], 32, np.uint8)
        gaps = np.ones(last[-1], bool)
        gaps[last - 1] = False
        joined[gaps] = lowered[inside]
        for n in range(2, longest + 1):
            first = np.flatnonzero(rows[n - 1:] == rows[:len(rows) - n + 1])
            found.append((rows[first], crc32(joined, (last - size - 1)[first], last[first + n - 1] - 1)))
    of, hashes = (np.concatenate(part) for part in zip(*found, strict=True))
    return of, (hashes % np.uint32(BUCKETS)).astype(np.int64), np.bincount(rows, minlength=len(column))


def bucket_counts(docs: DataFrame, longest: int = 1, text_col: str = "text") -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)

        def add(batch: pa.RecordBatch) -> pa.RecordBatch:
            total[:] += np.bincount(features(batch.column(0), longest)[1], minlength=BUCKETS)
            return batch

        for _ in by_slices(add)(batches):
            pass
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    out = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n  # one row per bucket, whatever the size of the table
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit k of every value (by row and bucket) as one plane of packed bits, for each k."""
    width = -(-values.shape[1] // 64) * 64
    planes = []
    for k in range(int(values.max(initial=0)).bit_length()):
        bits = np.zeros((len(values), width), bool)
        bits[:, :values.shape[1]] = (values >> k) & 1
        planes.append(np.packbits(bits, axis=1).view(np.uint64))
    return np.array(planes, np.uint64).reshape(len(planes), len(values), width // 64)


def weights(rows: np.ndarray, buckets: np.ndarray, n: int, gains: np.ndarray, block: int = 64) -> np.ndarray:
    """The sum of the gains of each row's features, from the bit planes of both."""
    signed = [(sign, bit_planes(np.maximum(sign * gains, 0)[None, :])[:, 0]) for sign in (1, -1)]
    order = np.argsort(rows, kind="stable")
    rows, buckets = rows[order], buckets[order]
    out = np.zeros(n, np.int64)
    for first in range(0, n, block):
        last = min(n, first + block)
        here = slice(*np.searchsorted(rows, [first, last]))
        counts = np.bincount((rows[here] - first) * BUCKETS + buckets[here], minlength=(last - first) * BUCKETS)
        for i, plane in enumerate(bit_planes(counts.reshape(last - first, BUCKETS))):
            some = np.flatnonzero(plane.any(axis=1))
            for sign, gain_planes in signed:
                for j, gain in enumerate(gain_planes):
                    ones = np.bitwise_count(plane[some] & gain).sum(axis=1, dtype=np.int64)
                    out[first + some] += sign * (ones << (i + j))
    return out


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, those most
    like the texts of ``target`` being the likeliest.

    One row per document: doc_id, n_features, weight, score (weight plus noise that only
    the seed and the key decide) and rank (1, 2, 3, ... by score, ties to the smaller
    key; NULL if not drawn). A NULL text counts as empty and weighs 0. A row without a
    key gets the noise of an empty key and yields to equal scores that have one.
    Repeated rows are ranked each for itself; further columns are ignored; an empty
    target counts as one with equal shares in all buckets.
    """
    texts = keyed_text(docs, id_col, text_col)
    gains = bucket_gains(bucket_counts(texts, longest), bucket_counts(target, longest, text_col))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, buckets, words = features(batch.column("text"), longest)
        n = batch.num_rows
        return pa.record_batch([batch.column("doc_id"), pa.array(words), pa.array(np.bincount(rows, minlength=n)),
                                pa.array(weights(rows, buckets, n, gains))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = texts.mapInArrow(by_slices(weigh), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored-documents")
    # Ranks without a single task that sees all rows: the rows are dealt out in the order
    # of their ranks, numbered within each part, and moved on by the sizes of the parts before.
    order = [(F.col("n_words") >= min_words).desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "weighed-documents")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("n_words") >= min_words).alias("fit"))
    before, seen, fit = [], 0, 0
    for row in sorted(sizes.collect()):  # one row per part
        before.append((row.part, seen))
        seen, fit = seen + row.n, fit + row.fit
    starts = docs.sparkSession.createDataFrame(before, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= percent * fit // 100, rank).alias("rank")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark's texts."""
    return resample(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
