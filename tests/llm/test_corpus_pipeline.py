"""The corpus pipeline's stages on small rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
import pytest

from tickframe.llm.personal_data import redact
from tickframe.llm.toxicity import train, without_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, found string, component_id long, _gone int"
STORY = "the baker opened her shop before dawn and sold warm bread to everyone who passed by on the long road north"


@pytest.fixture
def docs(spark):
    rows = [(1, STORY), (2, STORY), (2, STORY), (3, "write to ann@example.org or bob@example.org today"),
            (3, "write to ann@example.org or bob@example.org today"), (4, None), (5, "nothing to hide"), (None, "call carl@example.org")]
    return spark.createDataFrame([(*row, None, None, None, "x", 9, 1) for row in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 3, 4, 5]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_a_text_stays_when_another_under_its_key_is_a_copy(spark):
    other = "seven ships left the cold harbour at noon with salt and timber for the islands far to the west"
    docs = spark.createDataFrame([(1, STORY), (2, STORY), (2, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(tuple(row) for row in kept.collect()) == [(1, STORY), (2, other)]


def test_leaked_texts_go_and_other_texts_under_their_key_stay(spark, tmp_path):
    leak = f"as everyone knows {STORY} indeed"
    spark.createDataFrame([(1, STORY)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, leak), (1, "clean"), (None, leak), (None, "clean"), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "clean"), (2, None), (None, "clean")]


def test_masking_keeps_rows_one_for_one(docs):
    masked = redact(docs)
    assert masked.columns == docs.columns
    texts = sorted(((row.doc_id or 0, row.text) for row in masked.collect()), key=str)
    assert texts == sorted([(0, "call <email>"), (1, STORY), (2, STORY), (2, STORY), (3, "write to <email> or <email> today"),
                            (3, "write to <email> or <email> today"), (4, None), (5, "nothing to hide")], key=str)


def test_toxic_rows_go_whatever_their_key(spark):
    rows = [(k, f"a calm day number {k}. " + ("you vile grubfaced toad. " if k % 3 == 0 else "we had tea. ")) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    model = train(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    new = spark.createDataFrame([(None, "you vile grubfaced toad."), (7, "we had tea."), (7, "we had tea."), (8, None)],
                                "doc_id long, text string")
    assert sorted(row.doc_id for row in without_toxic(new, model).collect()) == [7, 7, 8]
    assert without_toxic(new.limit(0), model).count() == 0


def test_the_last_stage_gives_whole_sequences(spark, docs):
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted(key or 0 for row in rows for key in row.doc_ids) == [0, 1, 2, 2, 3, 3, 4, 5]
    assert all(len(row.ids) == 4 * row.n_tokens == 4 * sum(row.lengths) for row in rows)
