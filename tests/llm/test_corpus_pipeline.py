"""Stages of the corpus pipeline on rows whose ids are repeated or missing."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages, keep_one_of_each_class

WORDS = {"en": "the cat and the dog were in the house with that thing", "de": "der hund und die katze sind nicht im haus"}


def text(seed, lang="en"):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=40))


def written(spark, rows, folder):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture
def data_dir(spark, workdir):
    page = [(1, "https://a.example/en/1.html", "<html lang='en'>")]
    spark.createDataFrame(page, "page_id long, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    return workdir


def test_one_row_of_each_class_stays(spark, data_dir):
    rows = [(7, text(1), "en"), (7, text(1), "en"), (3, text(1), "en"), (3, text(2), "en"), (None, text(1), "en"),
            (None, text(3), "en"), (None, text(3), "en"), (5, text(4), "en")]
    kept = keep_one_of_each_class(spark, written(spark, rows, f"{data_dir}/docs"), data_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, text(1)), (3, text(2)), (0, text(3)), (5, text(4))])


def test_a_column_of_the_input_named_like_the_keys_is_kept_apart(spark, data_dir):
    rows = [(i, text(i % 2), "en") for i in range(8)]
    docs = written(spark, rows, f"{data_dir}/docs").withColumn("row_key", F.lit(5))
    kept = keep_one_of_each_class(spark, docs, data_dir)
    assert sorted((r.doc_id, r.row_key) for r in kept.collect()) == [(0, 5), (1, 5)]


def test_languages_are_judged_row_by_row(spark, data_dir):
    good = [(i, text(i, lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    # the repeated and missing ids are made up for the test
    good += [(1, text(90), "en"), (None, text(91, "de"), "de"), (None, text(91, "de"), "de")]
    foreign = "Все люди рождаются свободными и равными в своем достоинстве и правах."
    bad = [(1, foreign, None), (None, foreign, None), (None, None, None), (1, "12 34", None)]
    kept = keep_known_languages(spark, written(spark, good + bad, f"{data_dir}/docs"), data_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t, _ in good)
