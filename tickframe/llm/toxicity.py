"""Toxicity of documents, learned from document labels and located in sentences.

Labels say that a document is toxic, not where. Each sentence gets a probability
from its words, and a document is toxic if any sentence is (noisy-or, with a leak
for labels that no sentence explains). Training the sentence model through the
noisy-or puts the weight on the sentences that set toxic documents apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.tables import by_slices, documents, keyed_text, stored
from tickframe.session import table_path

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True


@dataclass(frozen=True)
class SentenceModel:
    """Sorted hashes of the words that count, their weights, the bias of a
    sentence that holds such words, and the leak of a document."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash (lower case), start, row and sentence of every run of letters."""
    letters = np.where(_LETTER[data], arrays.LOWER[data], 32)
    starts, ends, rows = arrays.words(letters, offsets)
    sentences = np.concatenate([[0], np.cumsum(_STOP[data])])[starts]
    return arrays.RollingHash(letters).of(starts, ends), starts, rows, sentences


def _hits(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, sentence, start and word number of every known word."""
    hashes, starts, rows, sentences = _words(data, offsets)
    at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
    return rows[known], sentences[known], starts[known], at[known]


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """About ``size`` labelled documents, chosen by a hash of their key: doc_id, text, label."""
    known = labels.where("label IS NOT NULL")
    share = min(1.0, size / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen), "doc_id")  # bounded by the size of the sample


def telling_words(sample: DataFrame, least_documents: int = 5, most_words: int = 2000) -> np.ndarray:
    """Hashes of the words whose share of toxic documents is far above chance."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, _, rows, _ = _words(*arrays.utf8(batch.column("text")))
        each = np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1) if len(hashes) else np.zeros((2, 0), np.uint64)
        labels = batch.column("label").to_numpy(zero_copy_only=False)[each[0].astype(np.int64)]
        words, place = np.unique(each[1], return_inverse=True)
        return pa.record_batch([pa.array(words.view(np.int64)),
                                pa.array(np.bincount(place, labels, len(words)).astype(np.int64)),
                                pa.array(np.bincount(place, minlength=len(words)).astype(np.int64))],
                               ["word", "toxic", "documents"])

    total = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not total.n or not total.toxic:
        return np.zeros(0, np.uint64)
    rate = total.toxic / total.n
    counts = sample.mapInArrow(by_slices(count), "word long, toxic long, documents long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    score = (F.col("toxic") - F.col("documents") * rate) / F.sqrt(F.col("documents") * rate * (1 - rate) + 1e-9)
    rows = (counts.where(F.col("toxic") >= least_documents).withColumn("score", score).where("score > 5")
            .orderBy(F.desc("score"), "word").limit(most_words).select("word").collect())
    return np.sort(np.array([row.word for row in rows], np.int64).view(np.uint64))


def _fit(rows: np.ndarray, sentences: np.ndarray, words: np.ndarray, labels: np.ndarray, n_words: int,
         steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Maximum likelihood of the noisy-or by Adam. ``sentences`` number the sentences
    with known words from 0; ``rows`` gives the document of each of them."""
    theta = np.concatenate([np.zeros(n_words), [-2.0, -3.0]])  # weights, bias, leak
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentences, theta[words], len(rows)) + theta[-2]
        hazard = np.bincount(rows, np.logaddexp(0, z), len(labels)) + np.logaddexp(0, theta[-1])
        pull = 1 - labels / np.maximum(-np.expm1(-hazard), 1e-9)  # of the hazard on each document's loss
        each = pull[rows] / (1 + np.exp(-z))
        gradient = np.concatenate([np.bincount(words, each[sentences], n_words), [each.sum()],
                                   [pull.sum() / (1 + np.exp(-theta[-1]))]]) / max(1, len(labels))
        gradient[:-2] += penalty / max(1, len(labels)) * theta[:-2]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        theta -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    return theta[:-2], float(theta[-2]), float(theta[-1])


def train(docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fit the sentence model to the labels (1 toxic, 0 not, NULL unknown).

    It is fitted to a sample of about ``sample_size`` labelled documents, so what
    the driver gathers (only the known words of each sentence) is bounded. Without
    toxic examples every document scores as the leak alone.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    sample = stored(labelled_sample(keyed_text(docs, id_col, text_col), known, sample_size), "toxicity-sample")
    words = telling_words(sample)

    def gather(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, sentences, _, found = _hits(*arrays.utf8(batch.column("text")), words)
        cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x.astype(np.int32))) for x in (sentences, found)]
        return pa.record_batch([batch.column("label"), *lists], ["label", "sentences", "words"])

    table = sample.mapInArrow(by_slices(gather), "label int, sentences array<int>, words array<int>").toArrow()
    if not table.num_rows:
        return SentenceModel(words, np.zeros(len(words)), -9.0, -9.0)
    table = table.combine_chunks()
    lists = [table.column(name).combine_chunks() for name in ("sentences", "words")]
    rows = np.repeat(np.arange(table.num_rows), lists[0].value_lengths().to_numpy())
    pairs = np.stack([rows, lists[0].flatten().to_numpy()])
    each, sentences = np.unique(pairs, axis=1, return_inverse=True) if len(rows) else (pairs, rows)
    weights, bias, leak = _fit(each[0], sentences.reshape(-1), lists[1].flatten().to_numpy(),
                               table.column("label").to_numpy().astype(float), len(words))
    return SentenceModel(words, weights, bias, leak)


def _sentence_hazards(data: np.ndarray, offsets: np.ndarray, model: SentenceModel) -> tuple[np.ndarray, ...]:
    """Row, first known word's start and hazard of every sentence with known words."""
    rows, sentences, starts, words = _hits(data, offsets, model.words)
    if not len(rows):
        return rows, starts, np.zeros(0)
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (sentences[1:] != sentences[:-1])])
    z = np.bincount(np.cumsum(new) - 1, model.weights[words]) + model.bias
    return rows[new], starts[new], np.logaddexp(0, z)


def _scores(texts: pa.Array, model: SentenceModel) -> pa.Array:
    rows, _, hazards = _sentence_hazards(*arrays.utf8(texts), model)
    return pa.array(-np.expm1(-np.bincount(rows, hazards, len(texts)) - np.logaddexp(0, model.leak)))


def score(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; NULL and empty texts get the leak's score."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("doc_id"), _scores(batch.column("text"), model)], ["doc_id", "score"])

    return keyed_text(docs, id_col, text_col).mapInArrow(by_slices(run), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.
    Each row is judged where it lies, so texts are not shuffled and keys don't matter."""
    at = docs.columns.index(text_col)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pc.less(_scores(batch.column(at), model), threshold))

    return docs.mapInArrow(by_slices(keep), docs.schema)


def toxic_sentences(docs: DataFrame, model: SentenceModel, threshold: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sentences whose own probability reaches ``threshold``: doc_id, sentence, probability."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, offsets = arrays.utf8(batch.column("text"))
            rows, starts, hazards = _sentence_hazards(data, offsets, model)
            chance = -np.expm1(-hazards)
            found = np.flatnonzero(chance >= threshold)
            stops = np.union1d(np.flatnonzero(_STOP[data]) + 1, offsets)
            begins = stops[np.searchsorted(stops, starts[found], side="right") - 1]
            ends = stops[np.searchsorted(stops, starts[found], side="right")]
            text = data.tobytes()
            return pa.record_batch([batch.column("doc_id").take(pa.array(rows[found])),
                                    pa.array([text[a:b].decode().strip() for a, b in zip(begins, ends, strict=True)], pa.string()),
                                    pa.array(chance[found])], ["doc_id", "sentence", "probability"])
        return by_slices(run)(batches)

    return keyed_text(docs, id_col, text_col).mapInArrow(locate, "doc_id long, sentence string, probability double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the CRC-32 of its key: never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fitted_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> SentenceModel:
    """The model of a folder's ``documents`` and ``labels``, without the held-out fifth."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    return train(documents(spark, folder) if docs is None else docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    return score(documents(spark, folder), fitted_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
