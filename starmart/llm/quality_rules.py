"""Rule ledger for text quality.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so a policy (a versioned set of rules) is a bit
mask: verdicts under any policy, and what each rule alone removes, follow from
the ledger without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import free_name

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
MEASUREMENT_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in MEASUREMENTS])

# Failure conditions over the measurements, in SQL.  A rule's place is its bit: append new rules, never reorder.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

# The rules whose failure rejects a document.  A policy never changes, so its verdicts stay comparable: new rules need a new policy.
POLICIES = {
    "basic": ("too_few_words", "repeated_passages"),
    "standard": ("too_few_words", "repeated_passages", "symbol_heavy", "repeated_lines", "odd_word_length"),
}


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in a ``width``-word window that occurs twice or more in ``words``."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + width - max(end, start)
            end = start + width
    return covered


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASUREMENTS``; a null text has no words."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_window_words(words))


@F.arrow_udf(returnType=MEASUREMENT_TYPE)
def measured(texts: pa.Array) -> pa.Array:
    rows = [measure_text(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [[] for _ in MEASUREMENTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASUREMENTS))


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under ``policy``."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rejected(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is rejected under ``policy``."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def _with_failures(df: DataFrame, measures: str, failures: str) -> DataFrame:
    bits = []
    for bit, condition in enumerate(RULES.values()):
        for name in MEASUREMENTS:
            condition = condition.replace(name, f"`{measures}`.`{name}`")
        bits.append(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return df.withColumn(failures, reduce(lambda a, b: a.bitwiseOR(b), bits))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failures``, a bit per failed rule.

    Null and empty texts measure zero throughout and fail ``too_few_words``.
    Repeated rows give repeated ledger rows; other columns of ``docs`` are not read.
    """
    ledger = docs.select("doc_id", measured("text").alias("measures"))
    return _with_failures(ledger, "measures", "failures").select("doc_id", "measures.*", "failures")


def ablations(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """What each rule of ``policy`` does: ``rule``, ``failed`` documents, and ``only``, those no other rule rejects.

    The ledger is first summed by its failure bits, so one row per bit pattern is shuffled.
    """
    patterns = (ledger.select(F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("bits"))
                .groupBy("bits").count())
    names = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                                for rule in POLICIES[policy]))).alias("r")
    return (patterns.select("bits", "count", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))


def keep_good_quality(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, all columns unchanged."""
    measures = free_name(docs, "measures")
    failures = free_name(docs, "failures")
    judged = _with_failures(docs.withColumn(measures, measured("text")), measures, failures)
    return judged.where(~rejected(F.col(failures), policy)).select(*(F.col(f"`{c}`") for c in docs.columns))
