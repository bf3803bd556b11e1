"""Phrases whose words occur together more often than apart, by language.

Phrases of all lengths are counted in one cyclic scan over shards of the corpus
(dynamic itemset counting). Single words are counted from the first shard on. As soon
as both halves of a longer phrase (all words but the last, all but the first) have
reached the threshold, the phrase joins in with the next shard, and leaves after one
full cycle at the latest.

The threshold is judged shard by shard: what occurs 10 times in 4 shards occurs 3 times
in one of them. So no running totals are kept, only a table of fixed size that says, by
hash, after which scan a phrase reached it. Phrases that share a slot can only join in
earlier than needed. A last scan counts the phrases that got there by their text, over
all shards, so neither shortcut changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.tables import by_slices, documents, stored
from tickframe.session import run_folder

BLANK, BREAK = np.zeros(256, bool), np.zeros(256, bool)
BLANK[[0x20, 0x09]] = True
BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEVER = 255
#: Neighbouring slots whose phrases are counted by one task at a time.
BLOCK = 1 << 16


def lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts ``data[start:end]``, each with a line end in place of the separator behind it."""
    ends = ends + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - offsets[:-1], ends - starts)
    at += np.arange(len(at))
    out = data[at]
    out[offsets[1:] - 1] = 10
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def plain_phrases(column: pa.Array) -> pa.Array:
    """Each text in lower case with one space between the words of a piece and a line
    end after each piece."""
    data, offsets = arrays.utf8(column)
    inside = ~(BLANK[data] | BREAK[data])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(starts):
        return pa.array([""] * len(column), pa.string())
    rows = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.concatenate([[0], np.cumsum(BREAK[data])])
    goes_on = (rows[1:] == rows[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
    last = np.cumsum(ends - starts + 1)  # behind the separator after each word
    out, is_text = np.empty(last[-1], np.uint8), np.ones(last[-1], bool)
    is_text[last - 1] = False
    out[is_text] = arrays.LOWER[data[inside]]
    out[last - 1] = np.where(np.append(goes_on, False), 32, 10)
    bounds = np.concatenate([[0], last])[np.searchsorted(rows, np.arange(len(column) + 1))]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())


def together(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, each ended once it holds ``rows``."""
    waiting, have = [], 0
    for batch in batches:
        waiting.append(batch)
        have += batch.num_rows
        if have >= rows:
            yield pa.concat_batches(waiting)
            waiting, have = [], 0
    if have:
        yield pa.concat_batches(waiting)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of an ordered array and where it stands."""
    first = np.flatnonzero(np.diff(values, prepend=-1))
    for start, end in zip(first, np.append(first, len(values))[1:], strict=True):
        yield int(values[start]), slice(int(start), int(end))


def slots_of(keys: np.ndarray, slots: int) -> np.ndarray:
    """The slot of each hash, of ``slots`` in all. Greater hashes never have lower slots."""
    return ((keys >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)


def phrases(langs: pa.DictionaryArray, data: np.ndarray, offsets: np.ndarray, longest: int, reached: dict[int, np.ndarray]
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, every place of a phrase whose halves have both reached the
    threshold: length, row, where it begins and ends, a 64-bit hash of language and
    phrase, and the scan after which the later half had reached it (-1 for words).

    ``data`` and ``offsets`` are texts made by :func:`plain_phrases`.
    """
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    goes_on = data[ends] == 32
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(ends, offsets)))
    names, edges = arrays.utf8(langs.dictionary)
    seeds = arrays.RollingHash(names).of(edges[:-1], edges[1:])[langs.indices.to_numpy()]
    words = arrays.RollingHash(data).of(starts, ends)
    at, keys, latest = np.arange(len(ends)), arrays.mix(words + seeds[rows]), np.full(len(ends), -1, np.int16)
    for length in range(1, longest + 1):
        yield length, rows[at], starts[at], ends[at + length - 1], keys, latest
        since, whole = np.full(len(ends) + 1, NEVER, np.uint8), np.zeros(len(ends), np.uint64)
        # A slot may have been filled by another phrase, before this one took part.
        since[at], whole[at] = np.maximum(reached[length][slots_of(keys, len(reached[length]))], latest), keys
        later = np.maximum(since[:-1], since[1:])
        at = np.flatnonzero((later != NEVER) & goes_on)
        keys, latest = arrays.mix(whole[at] * np.uint64(arrays.BASE) + words[at + length]), later[at].astype(np.int16)


def scan(corpus: DataFrame, step: int, shards: int, longest: int, share: int, reached: dict[int, np.ndarray]) -> dict[int, int]:
    """One scan of one shard: count the phrases that take part and note ``step`` in the
    slots of those that occur ``share`` times or more. Returns how many slots of each
    length were filled. The driver gets one bit a slot.

    Counts travel as arrays, one for each block of slots, not as a row for each phrase.
    There a phrase is its slot and 16 further bits of its hash; phrases that share both
    only join in earlier.
    """
    shared = corpus.sparkSession.sparkContext.broadcast(reached)  # of fixed size
    slots = len(reached[1])

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for length, _, _, _, keys, latest in phrases(batch.column("lang").dictionary_encode(), *arrays.utf8(batch.column("text")),
                                                     longest, shared.value):
            some = keys[(shared.value[length][slots_of(keys, slots)] == NEVER) & (latest + shards >= step)]
            found.append((np.full(len(some), length, np.int8), some))
        return pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*found, strict=True)], ["words", "key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in together(by_slices(find)(batches), 1 << 20):
            words, keys, out = batch.column("words").to_numpy(), batch.column("key").to_numpy(), []
            for length in range(1, longest + 1):
                some, n = np.unique(keys[words == length], return_counts=True)
                slot = slots_of(some, slots)
                marks = (slot % BLOCK << 16 | (some >> np.uint64(16)).astype(np.int64) & 0xFFFF).astype(np.uint32)
                out += [(length, block, marks[part].tobytes(), n[part].astype(np.int32).tobytes()) for block, part in runs(slot // BLOCK)]
            if out:
                yield pa.record_batch([pa.array(column) for column in zip(*out, strict=True)], ["words", "block", "marks", "n"])

    def judge(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint32)
        order = np.argsort(marks)
        marks, n = marks[order], np.frombuffer(b"".join(table["n"].to_pylist()), np.int32)[order]
        first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
        frequent = marks[first[np.add.reduceat(n, first, dtype=np.int64) >= share]]
        bits = np.zeros(BLOCK, bool)
        bits[frequent >> 16] = True
        return table.select(["words", "block"]).slice(0, min(1, len(frequent))).append_column(
            "bits", pa.array([np.packbits(bits).tobytes()][:len(frequent)], pa.binary()))

    filled = (corpus.where(F.col("shard") == step % shards).select("lang", "text")
              .mapInArrow(count, "words long, block long, marks binary, n binary")
              .groupBy("words", "block").applyInArrow(judge, "words long, block long, bits binary"))
    new = dict.fromkeys(reached, 0)
    for row in filled.collect():
        part = reached[row.words][row.block * BLOCK:(row.block + 1) * BLOCK]
        fresh = np.unpackbits(np.frombuffer(row.bits, np.uint8))[:len(part)].astype(bool) & (part == NEVER)
        part[fresh] = step
        new[row.words] += int(fresh.sum())
    shared.destroy()
    return new


def merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of lang, phrase, n and key (a hash of lang and phrase) in the order of their
    keys, equal neighbours added up."""
    keys = batch.column("key").to_numpy()
    order = np.argsort(keys)
    batch, keys = batch.take(pa.array(order)), keys[order]
    equal = keys[1:] == keys[:-1]
    for name in ("lang", "phrase"):
        equal &= pc.equal(batch.column(name)[1:], batch.column(name)[:-1]).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, ~equal)[:len(keys)])
    n = np.add.reduceat(batch.column("n").to_numpy(), first) if len(first) else np.zeros(0, np.int64)
    batch = batch.take(pa.array(first))
    return batch.set_column(batch.schema.get_field_index("n"), "n", pa.array(n))


def frequent_phrases(docs: DataFrame, longest: int, min_count: int, shards: int = 4, slots: int = 1 << 24,
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, words, phrase and n of every phrase of up to ``longest`` words that occurs
    ``min_count`` times or more in its language, and, as a phrase of no words, the number
    of all words of each language."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")

    def tidy(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("lang"), plain_phrases(batch.column("text"))], ["lang", "text"])

    (texts.mapInArrow(by_slices(tidy), "lang string, text string").where("text != ''")
     .withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int"))
     .write.partitionBy("shard").parquet(folder))
    corpus = spark.read.schema("lang string, text string, shard int").parquet(folder)
    reached = {k: np.full(slots, NEVER, np.uint8) for k in range(1, longest + 1)}
    new: list[dict[int, int]] = []  # how many slots each scan filled
    # Only phrases that longer ones can be made of bring new work.
    while len(new) < shards or any(seen[k] for seen in new[-shards:] for k in range(1, longest)):
        new.append(scan(corpus, len(new), shards, longest, -(-min_count // shards), reached))
    shared = spark.sparkContext.broadcast(reached)

    def name(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.utf8(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        codes, found = langs.indices.to_numpy(), []
        for length, rows, first, last, keys, _ in phrases(langs, data, offsets, longest, shared.value):
            some = shared.value[length][slots_of(keys, slots)] != NEVER
            found.append((codes[rows[some]], first[some], last[some], np.ones(some.sum(), np.int64), keys[some]))
            if length == 1 and len(rows):  # all words of a language: an empty line
                total = np.bincount(codes[rows], minlength=len(langs.dictionary)).astype(np.int64)
                end = np.full(len(total), last[0])
                found.append((np.arange(len(total), dtype=np.int32), end, end, total, np.zeros(len(total), np.uint64)))
        lang, first, last, n, keys = (np.concatenate(part) for part in zip(*found, strict=True))
        return merged(pa.record_batch([langs.dictionary.take(pa.array(lang)), lines(data, first, last), pa.array(n), pa.array(keys)],
                                      ["lang", "phrase", "n", "key"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in together(by_slices(name)(batches), 1 << 19):
            for lang in batch.column("lang").unique():
                own = merged(batch.filter(pc.equal(batch.column("lang"), lang)))
                (data, offsets), n = arrays.utf8(own.column("phrase")), own.column("n").to_numpy()
                out = [(lang.as_py(), block, data[offsets[part.start]:offsets[part.stop]].tobytes(), n[part].tobytes())
                       for block, part in runs((own.column("key").to_numpy() >> np.uint64(54)).astype(np.int64))]
                yield pa.record_batch([pa.array(column) for column in zip(*out, strict=True)], ["lang", "block", "phrases", "n"])

    def add_up(table: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(table["phrases"].to_pylist()), np.uint8)
        ends = np.flatnonzero(data == 10)
        rows = pa.table({"phrase": lines(data, np.append(0, ends[:-1] + 1), ends),
                         "n": np.frombuffer(b"".join(table["n"].to_pylist()), np.int64)})
        sums = rows.group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        sums = sums.filter((pc.field("n_sum") >= min_count) | (pc.field("phrase") == "\n"))
        phrase = pc.replace_substring(sums["phrase"], "\n", "")
        words = pc.if_else(pc.equal(phrase, ""), 0, pc.add(pc.count_substring(phrase, " "), 1)).cast(pa.int32())
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(sums), pa.string()), "words": words, "phrase": phrase,
                         "n": sums["n_sum"]})

    # As in the scans, the phrases of a block travel together.
    return stored(corpus.select("lang", "text").mapInArrow(count, "lang string, block long, phrases binary, n binary")
                  .groupBy("lang", "block").applyInArrow(add_up, "lang string, words int, phrase string, n long"), "frequent-phrases")


def collocations(docs: DataFrame, shortest: int = 2, longest: int = 3, min_count: int = 10, share: int = 50,
                 top: int = 2000, shards: int = 4, slots: int = 1 << 24, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    A phrase of ``shortest`` to ``longest`` words that occurs a >= ``min_count`` times is
    cut in two where 1,000,000 a² / (l r) is least, l and r being the counts of its
    parts; that is its score. It gives way to a longer phrase around it that occurs in
    at least ``share`` % of its places. n is the language's number of words. Ties go to
    the greater a, then to the phrase that comes first in byte order. Phrases never
    cross punctuation or line ends. NULL texts count as empty and a NULL language as
    'und'; repeated rows count each for itself; further columns are ignored; texts
    without such phrases give no rows.
    """
    frequent = frequent_phrases(docs, longest, min_count, shards, slots, text_col, lang_col)
    candidates = frequent.where(F.col("words") >= shortest).withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return frequent.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = (candidates.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    exact = {name: f"cast({name} AS decimal(15, 0))" for name in "alr"}
    score = F.expr(f"1000000BD * ({exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))
    inner = F.expr(f"""flatten(transform(sequence({shortest}, words - 1), size ->
        transform(sequence(1, words - size + 1), first -> array_join(slice(split(phrase, ' '), first, size), ' '))))""")
    around = (candidates.where(F.col("words") > shortest).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))))
    # The best of each sixty-fourth first, so that no task ranks all phrases of a language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = (kept.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(64)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    sizes = frequent.where("words = 0").select("lang", "n")
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language's documents."""
    return collocations(documents(spark, folder))
