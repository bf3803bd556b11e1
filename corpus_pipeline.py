"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that its predecessor kept, and every stage but the
last returns the columns of ``documents``: toxic documents go, one document of every
group of near-duplicates stays, documents that repeat benchmark items go, personal
data is masked, and the rest is packed into sequences. Rows without a key can't be
named as copies and stay; NULL texts count as empty; further columns stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontamination import contaminated
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.packing import TOKENIZER, pack_documents, whole_sequences
from tickframe.llm.personal_data import redact
from tickframe.llm.tables import documents, stored, tokenizer_path
from tickframe.llm.toxicity import fitted_model, without_toxic
from tickframe.session import table_path


def without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` less the rows with one of ``ids``. These are stored first: Spark then
    knows their size, and shuffles the texts only if they are too many to broadcast."""
    gone = stored(ids.select("doc_id").distinct(), name)
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score below 0.5 on the model of the folder's labels."""
    return without_toxic(docs, fitted_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest key of every near-duplicate component, once
    if its row is repeated. Of different texts under one key, only the copies go."""
    found = stored(near_duplicates(docs).select("doc_id", "text_hash", "component_id"), "near-duplicates")
    copies = stored(found.where("doc_id != component_id").select("doc_id", "text_hash").distinct(), "near-duplicate-ids")
    same_text = F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == copies["text_hash"]
    kept = docs.join(copies, (docs["doc_id"] == copies["doc_id"]) & same_text, "left_anti")
    repeated = stored(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, kept["doc_id"] == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated, "repeated-ids").unionByName(again)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop every document that repeats a benchmark item, small changes included. Of
    different texts under one key, or without a key, only those that repeat one go."""
    leaks = contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))
    gone = stored(leaks.select("doc_id", "text_hash").distinct(), "contaminated-ids")
    same_text = F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == gone["text_hash"]
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]) & same_text, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return redact(docs).withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 2,048 tokens, one row each: its token
    ids, and the keys and lengths of the documents, or pieces of them, that it holds."""
    return whole_sequences(pack_documents(docs, tokenizer_path(TOKENIZER)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
