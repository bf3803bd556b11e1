"""Best-fit packing of documents into training sequences of one length.

Pieces of one length are interchangeable, so documents and gaps are sorted into
size classes, at most ``capacity`` of each however large the corpus. Packing runs
in rounds over the classes: every class of documents sweeps up to its successor,
the smallest gap that holds it; documents that want the same gaps get them by
rank, longest first; the gaps shrink, and the next round begins. Spark counts the
classes, ranks the pieces inside them, and joins every piece with its place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import by_slices, documents, keyed_text, per_worker, stored, tokenizer_path
from tickframe.llm.token_ids import IdEncoder
from tickframe.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
#: Words whose ids a worker keeps. Workers outlive their tasks, so this memory stays taken.
CACHED_WORDS = 250_000
PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, rank long"
PLACES = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than ``capacity``
    into full pieces, the first of which may be shorter. ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit integers; ``rank`` numbers the pieces of one length
    within a task (``part``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = per_worker(IdEncoder, tokenizer_file, CACHED_WORDS), TaskContext.get().partitionId()
        end, seen = np.uint32(end_id).astype("<u4").tobytes(), Counter()

        def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for k, stop in enumerate(stops):
                    start = 0 if k == 0 else stop - capacity
                    rows.append((key, k, start, stop - start, ids[4 * start:4 * stop], part, seen[stop - start]))
                    seen[stop - start] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            return pa.record_batch([pa.array(column, kind) for column, kind in
                                   zip(list(zip(*rows, strict=True)) or [()] * 7, kinds, strict=True)],
                                  ["doc_id", "piece", "start", "length", "ids", "part", "rank"])

        yield from by_slices(pieces)(batches)

    return keyed_text(docs, id_col, text_col).mapInArrow(cut, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, last rank, first
    sequence, offset), one sequence after another for one rank after another.

    Lengths are taken in halving ranges, longest first. Within a range, rounds of
    successor sweeps go on until no gap holds any piece; the rest of the range
    opens as many new sequences as its tokens fill, and the sweeps resume.
    """
    waiting = {length: [0, count] for length, count in counts.items()}
    gaps: dict[int, list[list[int]]] = {}  # size: runs of (first sequence, how many)
    places, sequences = [], 0

    def put(length: int, first_sequence: int, count: int, gap: int, into: dict) -> None:
        rank, left = waiting[length]
        places.append((length, rank, rank + count - 1, first_sequence, capacity - gap))
        waiting[length] = [rank + count, left - count]
        if gap > length:
            into.setdefault(gap - length, []).append([first_sequence, count])

    top = capacity
    while top:
        lengths = sorted((n for n in waiting if top // 2 < n <= top), reverse=True)
        while any(waiting[n][1] for n in lengths):
            sizes, shrunk, moved = sorted(gaps), {}, False
            for length in lengths:  # the sweep: the longest choose first
                at = bisect_left(sizes, length)
                while waiting[length][1] and at < len(sizes):
                    runs = gaps[sizes[at]]
                    while runs and waiting[length][1]:
                        first, count = runs.pop()
                        taken = min(count, waiting[length][1])
                        put(length, first, taken, sizes[at], shrunk)
                        moved = True
                        if taken < count:
                            runs.append([first + taken, count - taken])
                    at += not runs
            if not moved:
                rest = sum(n * waiting[n][1] for n in lengths)
                room = -(-rest // capacity)
                for length in lengths:
                    if room and waiting[length][1]:
                        taken = min(room, waiting[length][1])
                        put(length, sequences, taken, capacity, shrunk)
                        sequences, room = sequences + taken, room - taken
            gaps = {size: runs for size, runs in gaps.items() if runs}
            for size, runs in shrunk.items():
                gaps.setdefault(size, []).extend(runs)
        top //= 2
    return places


def stored_by_part(pieces: DataFrame) -> DataFrame:
    """Write the pieces to the shared folder in buckets of whole parts. A join by part
    then reads every bucket where it lies, and no token ids are shuffled for it."""
    spark = pieces.sparkSession
    path = run_folder(spark, "token-pieces")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    pieces.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").option("path", path).saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalog's entry: the files stay, and ``found`` reads them
    return found


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: where it begins in its document, its length, its ids (little-endian
    unsigned 32-bit integers), its sequence and its offset there; ``whole_sequences`` puts
    them together. Offsets are gapless from 0. A NULL text counts
    as empty and takes one token, the end id; repeated rows are packed each for
    itself; further columns are ignored; an empty table gives no rows.
    """
    pieces = stored_by_part(token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col))
    by_part = stored(pieces.groupBy("length", "part").count(), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    bases = earlier.groupBy("part").agg(  # one entry per length, at most ``capacity``
        F.map_from_entries(F.collect_list(F.struct("length", "earlier"))).alias("bases"))
    counts = {row.length: row["count"] for row in by_part.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = docs.sparkSession.createDataFrame(best_fit(counts, capacity), PLACES)
    return (pieces.join(bases.hint("shuffle_hash"), "part").withColumn("rank", F.col("rank") + F.col("bases")[F.col("length")])
            .join(F.broadcast(places), "length")  # bounded by the size classes, not by the corpus
            .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", "length", "ids",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def whole_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences that ``pack_documents`` lays out, one row each: sequence_id,
    n_tokens, ids (little-endian unsigned 32-bit integers), and by offset the doc_ids of its
    pieces and their lengths, so that attention can be kept within documents."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))  # at most one per token
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into 2,048-token sequences, each ended by id 0; a checksum
    stands for the ids of each piece."""
    packed = pack_documents(documents(spark, folder), tokenizer_path(TOKENIZER))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
