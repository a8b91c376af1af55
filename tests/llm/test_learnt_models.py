"""Held-out accuracy of the trained models."""

from pyspark.sql import functions as F

from skein.llm import language, quality, queries
from skein.sources.tables import read_table
from tests.llm.samples import ODD, table


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "lang")
    got = queries.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_texts_have_a_language_or_none(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language.train(docs)
    got = table(spark, [*ODD, "and the dog"]).select("text", language.predict(F.col("text"), model).alias("g")).collect()
    assert all((r.g.lang == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.g.score <= 1 for r in got)
    assert got[-1].g.lang == "en"
    assert table(spark, ["a"]).select(language.predict(F.col("text"), language.train(docs.limit(0))).alias("g")).first().g.lang == "und"


def test_quality_of_held_out_documents(spark, data_dir):
    labels = read_table(spark, f"{data_dir}/sf0.1", "labels")
    rows = queries.quality_scores(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("held_out and quality is not null").select("score", "quality").toPandas()
    ranks, good = rows.score.rank(), rows.quality == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.9


def test_quality_without_labels_of_both_kinds(spark):
    docs = table(spark, ODD)
    for rows in ([], [(0, 1), (1, 1)], [(0, None)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        assert all(0 <= r.score <= 1 for r in quality.score(docs, quality.train(docs, labels)).collect())
