"""Licence notices wherever they stand in a text, against a search of every passage.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
import time

from starmart.llm import licenses

SCHEMA = "doc_id long, text string"


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_wrapped_notices_and_full_texts(spark):
    """A notice in a source file's header and a licence's own text are found among other lines."""
    code = "\n".join(f"value_{i} = compute({i})" for i in range(60))
    notice = next(text for name, text in licenses.TEMPLATES if name == "MPL-2.0")
    header = "\n".join(" * " + line for line in textwrap.wrap(notice, 50))
    full = dict(licenses.full_texts())["MIT"]
    texts = [(1, f"/* Example\n{header}\n */\n{code}"), (2, f"Copyright Example\n\n{full}\n{code}"), (3, code), (4, None), (5, full.replace("\n", " "))]
    found = licenses.license_notices(spark.createDataFrame(texts, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in found) == [(1, 2, "MPL-2.0"), (2, 3, "MIT"), (5, 1, "MIT")]


def test_every_passage_compared(spark):
    """Notices with replaced words score as in a plain search of every passage as long as a template."""
    draw = random.Random(3)
    texts = []
    for i in range(60):
        words = words_of(draw.choice(licenses.TEMPLATES)[1])
        for at in draw.sample(range(len(words)), draw.choice([0, 0, 1, 2])):
            words[at] = draw.choice(["license", "the", "other"])
        around = [[draw.choice(["the", "license", "of", "under", "this", "word"]) for _ in range(draw.randrange(30))] for _ in range(2)]
        texts.append((i, " ".join(around[0] + words + around[1])))

    def pairs(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    best = {}
    for i, text in texts:
        words = text.split()
        for _, notice in licenses.TEMPLATES:
            wanted, length = pairs(words_of(notice)), len(words_of(notice))
            for first in range(max(len(words) - length, 0) + 1):
                here = pairs(words[first:first + length])
                shared = len(here & wanted)
                dice = 2 * shared / (len(here) + len(wanted))
                if dice >= licenses.MIN_DICE:
                    best[i] = max(best.get(i, (0, 0)), (shared, round(dice, 9)))
    found = licenses.license_notices(spark.createDataFrame(texts, SCHEMA), licenses.TEMPLATES).groupBy("doc_id").agg({"dice": "max"}).collect()
    assert {r[0] for r in found} == set(best) and len(best) > 40
    assert all(round(r[1], 9) >= best[r[0]][1] for r in found)


def test_padded_and_repeated_notices(spark):
    """Blanks after a notice hide nothing, each repeat counts, and long logs of notices take seconds."""
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    attribution = "This work is licensed under a Creative Commons Attribution 4.0 International License."
    texts = [(1, apache + " " * 3000), (2, " ".join([apache] * 40)), (3, "\n".join([mit] * 20_000)), (4, "\n".join([attribution] * 300)),
             (5, apache), (5, apache), (5, "\n" + apache), (6, ""), (7, "license")]
    start = time.monotonic()
    found = licenses.license_notices(spark.createDataFrame(texts, SCHEMA)).groupBy("doc_id", "license").count().collect()
    assert {tuple(r) for r in found} == {(1, "Apache-2.0", 1), (2, "Apache-2.0", 40), (3, "MIT", 20_000), (4, "CC-BY", 300), (5, "Apache-2.0", 2)}
    assert time.monotonic() - start < 60


def test_no_python_on_executors(spark):
    plan = licenses.license_notices(spark.createDataFrame([(1, "a b")], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
