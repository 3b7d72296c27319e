"""Candidates for personal data are learned from all texts, however many there are."""

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from strata.llm import privacy


@pytest.fixture
def docs(spark):
    rng = random.Random(4)  # made-up numbers and tokens

    def number(form):
        return "".join(str(rng.randrange(1, 10)) if c == "9" else c for c in form)

    texts = [f"call {number('+1 (999) 999-9999')} or {number('+44 99 9999 9999')}, token a{number('99999999')}f{number('9999999')}b, "
             f"order {number('99999999')}, {number('9.99')}" for _ in range(120)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")


def test_every_candidate_is_learned_from(docs, monkeypatch):
    tables, stored = [], privacy.stored
    monkeypatch.setattr(privacy, "stored", lambda df, name: tables.append(stored(df, name)) or tables[-1])
    privacy.fit_candidates(docs)
    rows, weight = tables[0].agg(F.count("*"), F.sum("weight")).first()
    assert rows < weight == docs.select(F.explode(privacy._examples(F.col("text")))).count()


def test_trees_learn_from_every_candidate(docs, monkeypatch):
    weights, fit = [], GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, data: weights.append(data.agg(F.sum("weight")).first()[0]) or fit(self, data))
    assert privacy.fit_candidates(docs).trees
    assert weights[-1] == docs.select(F.explode(privacy._examples(F.col("text")))).count()


def test_long_runs_of_numbers_are_learned_from(spark):
    numbers = " ".join(["4111 1111 1111 1111"] * 6)  # a well-known test number
    examples = spark.createDataFrame([(numbers,)], "text string").select(F.explode(privacy._examples(F.col("text"))).alias("m"))
    assert examples.where("m.label = 1").count() >= 6
