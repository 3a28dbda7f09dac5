"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.spelling import minimal_acceptor, one_edit_pairs, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abé", max_size=6), max_size=25))
def test_composed_machines_accept_words_one_edit_apart(words):
    pairs = one_edit_pairs(list(words))
    assert {frozenset(p) for p in pairs} == {frozenset((a, b)) for a in words for b in words if a < b and one_apart(a, b)}


def test_acceptor_is_minimal():
    states, _ = minimal_acceptor(sorted(a + b + "ing" for a in "abc" for b in "xyz"))
    assert len(states) == 6


def brute_force(texts, least=7, ratio=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least and n >= 2}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = top if top and counts[top] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_variants_match_brute_force(spark):
    # Made-up words with chains of ever rarer spellings, ties, accents, and runs cut by digits or other scripts.
    rng = random.Random(5)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randint(6, 10))) for _ in range(150)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    texts += ["station " * 400, "statiom " * 40, "stetiom " * 4, "Station-STATIONαstation1station", None, "", "x" * 50_000,
              "x" * 50_000 + " " + "x" * 49_999 + "y", "x" * 49_999 + "y"]
    docs = spark.createDataFrame([(t, "own column") for t in texts], "text string, word string").repartition(5)
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, found.collect())) == brute_force(texts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("1 2",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
