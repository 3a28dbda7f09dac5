"""Grades learnt from few or repeated texts.  All texts are made up for the tests."""

from __future__ import annotations

import random

from starmart.llm import grading

FILLER = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda".split()


def texts(n: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(FILLER, k=12) + [("poor", "fine")[i % 2]]), i % 2) for i in range(n)]


def test_thirty_texts_suffice(spark):
    """A word that separates thirty texts also grades other texts."""
    schema = "doc_id long, text string, grade int"
    model = grading.fit(spark.createDataFrame(texts(30, 1), schema), 2)
    others = texts(40, 2)
    found = {r["doc_id"]: r["kept"] for r in grading.grade_documents(spark.createDataFrame(others, schema), model, wanted=1).collect()}
    assert found == {i: grade == 1 for i, _, grade in others}


def test_repeats_teach_once(spark):
    rows = texts(30, 1)
    once, often = (grading.fit(spark.createDataFrame(r, "doc_id long, text string, grade int"), 2) for r in (rows, rows + rows[:1] * 500))
    assert abs(once.weights - often.weights).max() < 1e-5
