"""Stages of the corpus pipeline on small tables; all texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, x, "en", "web", len(x)) for i, x in rows], SCHEMA)


@pytest.mark.parametrize("labels", [[], [(1, None)], [(77, 1)]])
def test_all_documents_stay_without_a_usable_label(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [(1, "a fine day"), (2, "another one"), (3, "")])
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted(kept.collect()) == sorted(docs.collect())


def test_one_document_of_each_class_stays_whatever_its_id(spark):
    one, two = "a b c d e f g", "h i j k l m n"
    docs = documents(spark, [(None, one), (5, one), (5, one), (None, two), (None, two), (None, "alone"), (7, ""), (None, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("5", one), ("7", ""), ("None", ""), ("None", "alone"), ("None", two)]
