"""Identifying column sets against a search of all sets."""

import random
from itertools import combinations

import pytest

from starmart.plans import keys


@pytest.mark.parametrize("seed", range(4))
def test_same_as_trying_every_set(spark, seed):
    draw = random.Random(seed)
    columns = ["d", "b", "a.x", "c", "e"]
    values = [[None, 1.0, float("nan"), 2.0][:draw.randint(2, 4)] for _ in columns]
    rows = [tuple(draw.choice(v) for v in values) for _ in range(draw.choice([5, 12, 40]))]
    table = spark.createDataFrame(rows + rows[:3], ", ".join(f"`{c}` double" for c in columns))
    different = {tuple(map(str, r)) for r in rows}

    def identifies(chosen) -> bool:
        return len({tuple(r[columns.index(c)] for c in chosen) for r in different}) == len(different)

    wanted = next(found for size in range(1, 6) if (found := [list(c) for c in combinations(sorted(columns), size) if identifies(c)]))
    assert keys.smallest_keys(table) == (wanted, len(different), len(rows) + 3 - len(different))


def test_empty_table(spark):
    assert keys.smallest_keys(spark.createDataFrame([], "b int, a string")) == ([["a"], ["b"]], 0, 0)


def test_large_tables_are_compared_whole_in_part_only(spark, monkeypatch):
    # Many parts: the one pair of rows that agree in "a" is found although hardly any part holds it.
    monkeypatch.setattr(keys, "ROWS_PER_PASS", 2000)
    compared = []
    whole = keys.differences_of
    monkeypatch.setattr(keys, "differences_of", lambda picked, *rest: compared.append(picked.count()) or whole(picked, *rest))
    rows = [(i, i % 7, i // 7) for i in range(2000)] + [(5, 3, 900)]
    table = spark.createDataFrame(rows, "a int, b int, c int")
    assert keys.smallest_keys(table) == ([["a", "b"], ["a", "c"], ["b", "c"]], 2001, 0)
    assert max(compared) < 2001


def test_sets_that_fail_in_part_of_a_large_table_are_not_compared_with_all_of_it(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_PASS", 6000)
    compared = []
    first = keys.first_differences
    monkeypatch.setattr(keys, "first_differences", lambda rows, *rest: compared.append(rows.count()) or first(rows, *rest))
    table = spark.createDataFrame([(i, i % 7, None if i % 3 else i % 5) for i in range(2000)], "a int, b int, c int")
    assert keys.smallest_keys(table.union(table.limit(10))) == ([["a"]], 2000, 10)
    assert compared.count(2000) == 1


def test_key_of_several_columns_in_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_PASS", 6000)
    table = spark.range(2401).selectExpr("id % 7 AS a", "id div 7 % 7 AS b", "nullif(id div 49 % 7, 3) AS c", "id div 343 AS d", "id % 7 * 2 AS e")
    assert keys.smallest_keys(table) == ([["a", "b", "c", "d"], ["b", "c", "d", "e"]], 2401, 0)
