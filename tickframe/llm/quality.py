"""Quality rules: repetition and length rules, and perplexity bands by language.

An n-gram model with modified Kneser-Ney smoothing is counted by Spark over the bytes
of all documents, as they are, and stays a table that grows with them. Only its
commonest n-grams are sent to the tasks; a join finds the others. Perplexity is taken
per word. A document whose perplexity lies far above or below that of its language is
rejected: noise and markup lie above, tables and endless repetition below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.tables import by_slices, documents, keyed_text, stored

ORDER = 5
BITS = 8
#: Stands before the first byte of a text; no UTF-8 text holds this byte.
START = 0xFF
#: At most so many of the commonest n-grams are sent to every task.
COMMON = 1 << 18
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
FEATURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, cost double, squares double, rare array<struct<word: int, known: double, gram: long>>")


def _grams(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> np.ndarray:
    """For each byte, the code of the ``order`` bytes of its text that end with it."""
    codes = data.astype(np.int64)
    for k in range(1, order):
        before = np.full(len(data), START, np.int64)
        before[k:] = data[:-k]
        first = (offsets[:-1, None] + np.arange(k)).ravel()
        before[first[first < len(data)]] = START
        codes |= before << (BITS * k)
    return codes


def count_grams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each n-gram occurs in all texts: gram, count. Every task adds up stretches of its own first."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array(_grams(*arrays.utf8(batch.column("text")), order)).value_counts()
        return pa.record_batch([found.field("values"), found.field("counts")], ["gram", "count"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_slices(lambda part: part, 16 << 20)(batches):
            parts = pa.Table.from_batches(by_slices(count, 2 << 20)([batch]))
            yield from parts.group_by("gram").aggregate([("count", "sum")]).rename_columns(["gram", "count"]).to_batches()

    return docs.select("text").mapInArrow(add_up, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Log-probability of the last byte of each counted n-gram after those before it
    (interpolated, modified Kneser-Ney): gram, count, log."""
    levels = [counts]
    for k in range(order - 1, 0, -1):  # lower orders count the bytes seen before an n-gram
        suffix = F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1))
        levels.insert(0, levels[0].groupBy(suffix.alias("gram")).agg(F.count("*").alias("count")))
    rare = reduce(DataFrame.unionAll, [level.select(F.lit(k).alias("k"), "count") for k, level in enumerate(levels, 1)])
    numbers = {row.k: row for row in rare.groupBy("k").agg(
        *(F.count_if(F.col("count") == x).alias(f"n{x}") for x in (1, 2, 3, 4))).collect()}
    below = None
    for k, level in enumerate(levels, 1):
        n1, n2, n3, n4 = (max(1, x) for x in numbers[k][1:]) if k in numbers else (1, 1, 1, 1)
        y = n1 / (n1 + 2 * n2)
        discounts = [max(x, 0.05) for x in (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)]
        discount = F.when(F.col("count") == 1, discounts[0]).when(F.col("count") == 2, discounts[1]).otherwise(discounts[2])
        context = Window.partitionBy(F.shiftright("gram", BITS))
        level = level.withColumn("discount", F.least(discount, 0.95 * F.col("count"))).select(
            "gram", "count", "discount", F.sum("count").over(context).alias("total"), F.sum("discount").over(context).alias("left"))
        if below is None:
            level = level.withColumn("lower", F.lit(2.0 ** -BITS))
        else:
            level = level.join(below, F.col("gram").bitwiseAND(F.lit((1 << BITS * (k - 1)) - 1)) == F.col("suffix"))
        chance = (F.col("count") - F.col("discount") + F.col("left") * F.col("lower")) / F.col("total")
        below = level.select(F.col("gram").alias("suffix"), chance.alias("lower"), "count")
        if k < order:
            below = below.drop("count")
    return below.select(F.col("suffix").alias("gram"), "count", F.log("lower").alias("log"))


def commonest(model: DataFrame, most: int = COMMON) -> tuple[pa.Array, np.ndarray]:
    """Codes and log-probabilities of the commonest n-grams, ``most`` at most."""
    size = F.length(F.bin("count"))
    kept, least = 0, 65
    for row in sorted(model.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect(), reverse=True):
        kept += row.n
        if kept > most:
            break
        least = row.size
    rows = model.where(size >= least).select("gram", "log").toArrow()
    return rows.column("gram").combine_chunks(), rows.column("log").to_numpy()


def word_costs(data: np.ndarray, offsets: np.ndarray, grams: pa.Array, logs: np.ndarray) -> list[pa.Array]:
    """Negative log-probability of each row's words, each with the white space after
    it: sum and sum of squares over the words whose n-grams are all in ``grams``, and
    of the other words each n-gram that is not, with what the rest of the word costs."""
    n, (starts, _, rows) = len(offsets) - 1, arrays.words(data, offsets)
    stops = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1]) if len(starts) else starts
    codes = _grams(data, offsets)
    place = pc.fill_null(pc.index_in(pa.array(codes), value_set=grams), -1).to_numpy()
    each = -np.append(logs, 0.0)[place]
    costs = np.add.reduceat(np.append(each, 0.0), np.column_stack([starts, stops]).ravel())[::2] if len(starts) else np.zeros(0)
    missing = np.flatnonzero(place < 0)
    word = np.searchsorted(starts, missing, side="right") - 1
    inside = (word >= 0) & (missing < np.append(stops, 0)[word])
    missing, word = missing[inside], word[inside]
    whole = np.ones(len(starts), bool)
    whole[word] = False
    ends = np.searchsorted(missing, offsets).astype(np.int32)
    first = np.searchsorted(rows, np.arange(n))
    rare = pa.StructArray.from_arrays([pa.array((word - first[rows[word]]).astype(np.int32)), pa.array(costs[word]),
                                       pa.array(codes[missing])], ["word", "known", "gram"])
    return [*(pa.array(np.bincount(rows[whole], costs[whole] ** power, n).astype(float)) for power in (1, 2)),
            pa.ListArray.from_arrays(pa.array(ends), rare)]


def with_perplexity(measured: DataFrame, model: DataFrame) -> DataFrame:
    """Add the log-perplexity per word and its standard error (NULL without words),
    after looking up the n-grams that the tasks did not have."""
    words = (measured.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(model.select("gram", "log"), "gram")
             .groupBy("row", "word").agg((F.first("known") - F.sum("log")).alias("more")))
    sums = words.groupBy("row").agg(F.sum("more").alias("more"), F.sum(F.col("more") ** 2).alias("more_squares"))
    mean, squares = (F.try_divide(F.col(a) + F.coalesce(F.col(b), F.lit(0.0)), F.col("n_words"))
                     for a, b in (("cost", "more"), ("squares", "more_squares")))
    return (measured.join(sums, "row", "left").withColumn("log_perplexity", mean)
            .withColumn("error", F.sqrt(F.try_divide(F.greatest(squares - mean ** 2, F.lit(0.0)), F.col("n_words"))))
            .drop("row", "cost", "squares", "rare", "more", "more_squares"))


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (row, hash) pairs in order: how often each occurs, and whether it did before."""
    keys = arrays.mix(hashes ^ arrays.mix(rows.astype(np.uint64) + np.uint64(1)))
    _, first, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[place], first[place] != np.arange(len(keys))


def text_features(data: np.ndarray, offsets: np.ndarray, window: int = 8) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated windows, by row."""
    n = len(offsets) - 1
    starts, ends, rows = arrays.words(data, offsets)
    characters = arrays.code_points(data)

    def count(where: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(where, weights, n).astype(np.int64)

    symbols = np.flatnonzero(_SYMBOL[data])
    hashing = arrays.RollingHash(data)
    line_starts = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_starts = line_starts[data[line_starts] != 10]
    stops = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    line_ends = stops[np.searchsorted(stops, line_starts, side="right")] if len(line_starts) else line_starts
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
    _, again = _repeats(line_rows, hashing.of(line_starts, line_ends) ^ (line_ends - line_starts).astype(np.uint64))
    runs = arrays.RollingHash(hashing.of(starts, ends)).windows(window)
    whole = np.flatnonzero(rows[:len(runs)] == rows[window - 1:]) if len(runs) else np.zeros(0, np.int64)
    counts, _ = _repeats(rows[whole], runs[whole])
    covered = arrays.runs_covered(whole[counts > 1], window, len(starts))
    return {"n_words": count(rows), "word_chars": count(rows, characters[ends] - characters[starts]),
            "n_symbols": count(np.searchsorted(offsets, symbols, side="right") - 1),
            "n_dup_lines": count(line_rows[again]), "n_repeat_words": count(rows[covered])}


def quality_rules(docs: DataFrame, least_words: int = 20, most_repeated: int = 30, fence: float = 2.0,
                  errors: float = 1.5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every document: the base rules, then its language's perplexity band.

    The band reaches ``fence`` interquartile ranges beyond the quartiles of
    log-perplexity of the documents of one language that pass the base rules, and
    ``errors`` standard errors further, since few words make a poor estimate.
    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated 8-word windows. One row per input row; a NULL text
    counts as empty, NULL is a language of its own, further columns are ignored.
    """
    model = stored(kneser_ney(stored(count_grams(keyed_text(docs, id_col, text_col)), "quality-grams")), "quality-model")
    grams, logs = commonest(model)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.utf8(batch.column("text"))
        found = text_features(data, offsets)
        return pa.record_batch([batch.column("doc_id"), batch.column("lang"), *map(pa.array, found.values()),
                                *word_costs(data, offsets, grams, logs)],
                               ["doc_id", "lang", *found, "cost", "squares", "rare"])

    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = named.mapInArrow(by_slices(measure), FEATURES).withColumn("row", F.monotonically_increasing_id())
    measured = stored(with_perplexity(stored(measured, "quality-costs"), model), "quality-measures").withColumn("base_failed", failed)
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), 10_000)
    bands = measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q")).select(
        "of", (F.col("q")[0] - fence * (F.col("q")[1] - F.col("q")[0])).alias("lower"),
        (F.col("q")[1] + fence * (F.col("q")[1] - F.col("q")[0])).alias("upper"))
    slack = errors * F.col("error")
    within = F.coalesce(F.col("log_perplexity").between(F.col("lower") - slack, F.col("upper") + slack), F.lit(True))
    return (measured.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("of")), "left")  # one row per language
            .withColumn("kept", ~F.col("base_failed") & within).drop("of"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "log_perplexity", "lower", "upper")
