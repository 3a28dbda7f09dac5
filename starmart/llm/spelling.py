"""Groups words that are spelling variants of each other, by composing finite-state machines.

An acceptor of the vocabulary is composed with a transducer that makes one
edit, and with the acceptor again: the machine accepts exactly the pairs of
words one insertion, deletion or replacement apart.  A pair agrees before or
after the middle of its shorter word.  The vocabulary is therefore dealt out
by the letters kept there, which lead every word of a part to one initial
state; a part's own small acceptor, minimised, reads the remaining letters.
Parts are independent of each other, and no two words are compared directly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

# Shorter words are left out: too many of them are one letter apart by chance.
MIN_LETTERS = 7
MIN_COUNT = 2
# A variant's form is at least this many times as frequent.
FORM_RATIO = 10
# Different words counted in a task before they are passed on.
COUNTED_WORDS = 500_000

# Letters are ASCII letters and the characters U+00C0 to U+00FF; in Latin-1 each is one byte.  Others become blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))

# A state of an acceptor: whether a word may end here, and the labelled arcs to later states.
State = tuple[bool, tuple[tuple[str, int], ...]]


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The vocabulary of all texts, ``word`` and ``n``: runs of letters, A-Z in lower case."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Characters beyond Latin-1 become question marks, which are no letters either.
                words = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
                counts.update([word for word in words if len(word) >= min_letters])
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def minimal_acceptor(words: Iterable[str]) -> tuple[list[State], int]:
    """The smallest acyclic automaton that accepts ``words`` (sorted, all different): its states and the initial one."""
    states: list[State] = []
    numbers: dict[State, int] = {}
    # The letters of the last word, each state on its path still open for further arcs.
    path: list[list] = [["", False, []]]

    def close(depth: int) -> None:
        while len(path) > depth:
            letter, final, arcs = path.pop()
            state = (final, tuple(arcs))
            number = numbers.setdefault(state, len(states))
            if number == len(states):
                states.append(state)
            if path:
                path[-1][2].append((letter, number))

    last = ""
    for word in words:
        shared = 0
        while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
            shared += 1
        close(shared + 1)
        path.extend([letter, False, []] for letter in word[shared:])
        path[-1][1] = True
        last = word
    close(0)
    return states, len(states) - 1


def common_endings(states: list[State], a: int, b: int, not_first: str = "") -> Iterator[str]:
    """What both states accept, unless it begins with ``not_first``: the composed machine once its edit is made."""
    todo = [(a, b, "")]
    while todo:
        a, b, read = todo.pop()
        if states[a][0] and states[b][0]:
            yield read
        arcs = dict(states[b][1])
        todo.extend((to, arcs[letter], read + letter) for letter, to in states[a][1]
                    if letter in arcs and (read or letter != not_first))


def one_edit_pairs(words: list[str]) -> set[tuple[str, str]]:
    """All pairs of ``words`` one insertion, deletion or replacement apart, each once."""
    states, start = minimal_acceptor(sorted(words))
    pairs = set()
    todo = [(start, "")]
    while todo:
        state, read = todo.pop()
        arcs = states[state][1]
        for i, (letter, to) in enumerate(arcs):
            todo.append((to, read + letter))
            # One word has this letter more (the last of a run of equal ones), or another one in its place.
            pairs.update((read + end, read + letter + end) for end in common_endings(states, state, to, letter))
            for other, there in arcs[:i]:
                pairs.update((read + other + end, read + letter + end) for end in common_endings(states, there, to))
    return pairs


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, in both directions: ``word``, ``near`` and the count of that one, ``near_n``.

    ``vocabulary`` has different words of two letters or more, with their counts ``n``.
    """
    # A word takes part as one of the pair's shorter length and as one letter longer than that.
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    half = F.floor(F.col("shorter") / 2).cast("int")
    rest = F.col("shorter") - half

    def part(before: Column, after: Column, read: Column) -> Column:
        return F.struct(before.alias("before"), after.alias("after"), read.alias("read"))

    cut_before = part(F.left("word", half), F.lit(""), F.expr("substring(word, half + 1)"))
    cut_after = part(F.lit(""), F.right("word", rest), F.left("word", F.length("word") - rest))
    keys = ["shorter", "before", "after"]
    entries = (vocabulary.select("word", "n", shorter).withColumn("half", half)
               .select("shorter", "n", F.explode(F.array(cut_before, cut_after)).alias("part")).select("shorter", "n", "part.*"))
    # Words all one letter longer than the part's length meet in another part too.
    part_rows = Window.partitionBy(*keys)
    several = (entries.withColumn("size", F.count("*").over(part_rows))
               .withColumn("least", F.min(F.length("before") + F.length("after") + F.length("read")).over(part_rows))
               .where("size > 1 AND least = shorter").select(*keys, "read", "n"))

    def compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[str, str, int]] = []

        def batch_of_pairs() -> pa.RecordBatch:
            words, near, counts = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()),
                                               pa.array(counts, pa.int64())], ["word", "near", "near_n"])

        for (_, before, after), group in groupby(rows, key=lambda row: row[:3]):
            counts = {read: n for *_, read, n in group}
            for a, b in one_edit_pairs(list(counts)):
                found.append((before + a + after, before + b + after, counts[b]))
                found.append((before + b + after, before + a + after, counts[a]))
            if len(found) > 10_000:
                yield batch_of_pairs()
                found.clear()
        yield batch_of_pairs()

    # The window leaves the rows of a part next to each other.  Some pairs agree on both sides of the middle.
    return several.mapInArrow(compose, "word string, near string, near_n long").distinct()


def follow_forms(words: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each word with a ``form``: the last word reached from form to form.

    Counts grow from form to form, so chains are short and end.  Each pass doubles the steps taken.
    """
    steps = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word one edit away (of equal ones the first
    in code-point order), if it is ``ratio`` times as frequent or more; ``root``
    is where the chain of forms ends, the word itself if it has none.  Null
    texts have no words; a table without words gives no rows.
    """
    vocabulary = materialize(count_words(docs, min_letters, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.order")
    frequent = form_n >= ratio * F.col("n")
    words = materialize(vocabulary.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, form_n).alias("form_n")), "word_forms")
    return words.join(follow_forms(words), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
