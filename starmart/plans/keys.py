"""Find the smallest sets of columns that identify a table's rows.

A set identifies the rows if no two different rows agree in all of its columns.
So for every two rows it must hold one of the columns in which they differ.
The search keeps such differences and only checks sets that hold a column of
each.  A check either confirms a set or finds rows that agree in it, whose
differences rule out many other sets at once; few of the possible sets are
ever checked, and several are in each pass.  Most sets already fail in a small
part of the rows, which is stored once; only those that hold there are compared
with the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import dimensions
from starmart.plans.lake import RAW_TABLES
from starmart.session import settings
from starmart.sources.sinks import SMALL_SPLITS, materialize
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

# Column sets checked in one pass, and differences that a pass brings back.
SETS_PER_PASS = 12
DIFFERENCES_PER_PASS = 500
# Rows that a pass compares whole before it turns to all rows.
ROWS_PER_PASS = 1_000_000


def covering_sets(differences: list[frozenset[str]], columns: list[str], size: int,
                  chosen: frozenset[str] = frozenset()) -> Iterator[frozenset[str]]:
    """Sets of ``size`` columns, ``chosen`` among them, that share a column with each difference; some come repeatedly."""
    missed = next((d for d in differences if not d & chosen), None)
    if missed is None and len(chosen) == size:
        yield chosen
    elif len(chosen) < size:
        for column in sorted(missed if missed is not None else set(columns) - chosen):
            yield from covering_sets(differences, columns, size, chosen | {column})


def with_hashes(rows: DataFrame) -> DataFrame:
    """``rows`` as columns ``v0``, ``v1`` ..., each with a hash of its value: ``h0``, ``h1`` ..."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return rows.select(*(c.alias(f"v{at}") for at, c in enumerate(columns)), *(F.xxhash64(F.lit(at), c).alias(f"h{at}") for at, c in enumerate(columns)))


def shared_hash(chosen: frozenset[str], columns: list[str]) -> Column:
    """A number that is the same for rows that agree in the ``chosen`` ones of ``columns``, and rarely for others."""
    return reduce(Column.bitwiseXOR, (F.col(f"h{at}") for at, c in enumerate(columns) if c in chosen))


def differences_of(picked: DataFrame, sets: list[frozenset[str]], columns: list[str]) -> dict[frozenset[str], set[frozenset[str]]]:
    """In which columns rows differ that agree in one of ``sets``.

    ``picked`` holds rows (columns ``v0``, ``v1`` ...), each with the number of
    the ``set`` it is compared in.  The smallest differences are brought back
    first, at least one for every set that has any.
    """
    masked = (F.when(F.col("set").isin([i for i, chosen in enumerate(sets) if c in chosen]), F.col(f"v{at}")).alias(f"k{at}") for at, c in enumerate(columns))
    whole = F.struct(*(f"v{at}" for at in range(len(columns))))
    groups = (picked.select(F.struct("set", *masked).alias("key"), whole.alias("row")).groupBy("key")
              .agg(F.min("row").alias("low"), F.max("row").alias("high"), F.count("*").alias("n")).where("n > 1"))
    differ = F.array_compact(F.array(*(F.when(~F.col(f"low.v{at}").eqNullSafe(F.col(f"high.v{at}")), F.lit(at)) for at in range(len(columns)))))
    kinds = materialize(groups.select(F.col("key.set").alias("set"), differ.alias("differ")).distinct(), "row_differences")
    least = kinds.groupBy("set").agg(F.min(F.struct(F.size("differ"), "differ")).alias("least")).select("set", "least.differ").collect()
    more = kinds.orderBy(F.size("differ"), "differ", "set").limit(DIFFERENCES_PER_PASS).collect() if least else []
    found: dict[frozenset[str], set[frozenset[str]]] = {}
    for r in least + more:
        found.setdefault(sets[r["set"]], set()).add(frozenset(columns[at] for at in r["differ"]))
    return found


def part_of(rows: DataFrame, parts: int) -> DataFrame:
    """One of ``parts`` about equal parts of ``rows``, which are all different."""
    return rows.where(F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)), F.lit(parts)) == 0)


def first_differences(rows: DataFrame, sets: list[frozenset[str]], parts: int) -> dict[frozenset[str], set[frozenset[str]]]:
    """:func:`differences_of` the rows in one of ``parts`` equal parts of each set's values."""
    columns = rows.columns
    in_part = F.array_compact(F.array(*(F.when(F.pmod(shared_hash(chosen, columns), F.lit(parts)) == 0, F.lit(i)) for i, chosen in enumerate(sets))))
    return differences_of(with_hashes(rows).select(*(f"v{at}" for at in range(len(columns))), F.explode(in_part).alias("set")), sets, columns)


def differences_within(rows: DataFrame, sets: list[frozenset[str]], parts: int = 1) -> dict[frozenset[str], set[frozenset[str]]]:
    """For each of ``sets`` that does not identify ``rows``, in which columns some rows that agree in it differ.

    ``rows`` are all different.  Many sets fail within one of ``parts`` parts
    of their values.  The others are compared in all rows, by hashes first:
    only rows that share one are looked at whole.
    """
    found = first_differences(rows, sets, parts)
    left = [chosen for chosen in sets if chosen not in found]
    if parts == 1 or not left:
        return found
    columns, hashed = rows.columns, with_hashes(rows)
    hashes = F.inline(F.array(*(F.struct(F.lit(i).alias("set"), shared_hash(chosen, columns).alias("hash")) for i, chosen in enumerate(left))))
    shared = materialize(hashed.select(hashes).groupBy("set", "hash").count().where("count > 1").select("set", "hash"), "shared_values")
    if shared.isEmpty():
        return found
    picked = hashed.select(*(f"v{at}" for at in range(len(columns))), hashes).join(shared, ["set", "hash"])
    return found | differences_of(picked, left, columns)


def smallest_keys(table: DataFrame) -> tuple[list[list[str]], int, int]:
    """All identifying column sets of the smallest size, the table's different rows, and its rows beyond those.

    NULL equals NULL and NaN equals NaN.  In a table of one row or none every column identifies it.
    """
    with settings(table.sparkSession, SMALL_SPLITS):
        rows = materialize(table.distinct(), "different_rows")
    different, every = rows.count(), table.count()
    columns = sorted(rows.columns)
    parts = -(-different * SETS_PER_PASS // ROWS_PER_PASS) or 1
    some = rows if parts == 1 else materialize(part_of(rows, parts), "some_rows")
    differences: set[frozenset[str]] = set()
    keys: set[frozenset[str]] = set()
    # Sets that identify the rows of ``some``.
    likely: set[frozenset[str]] = set()
    size, narrowed = 1, False
    while True:
        ordered = sorted(differences, key=lambda d: (len(d), sorted(d)))
        smallest = [d for at, d in enumerate(ordered) if not any(other < d for other in ordered[:at])]
        open_sets: set[frozenset[str]] = set()
        for candidate in covering_sets(smallest, columns, size):
            if candidate not in keys:
                open_sets.add(candidate)
            if len(open_sets) == SETS_PER_PASS:
                break
        if size > 2 and len(open_sets) == SETS_PER_PASS and not narrowed:
            # Many sets are left.  Rows that differ in one column only name columns that every key needs.
            for start in range(0, len(columns), SETS_PER_PASS):
                rest = [frozenset(columns) - {c} for c in columns[start:start + SETS_PER_PASS]]
                differences |= set().union(*first_differences(rows, rest, parts).values())
            narrowed = True
        elif new := open_sets - likely:
            failed = differences_within(some, sorted(new, key=sorted))
            likely |= new - failed.keys()
            differences |= set().union(*failed.values())
            if parts == 1:
                keys |= new - failed.keys()
        elif open_sets:
            failed = differences_within(rows, sorted(open_sets, key=sorted), parts)
            keys |= open_sets - failed.keys()
            differences |= set().union(*failed.values())
        elif keys:
            return sorted(sorted(key) for key in keys), different, every - different
        else:
            size += 1


def table_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and smallest identifying set: ``table_name``, ``key_columns``, ``different_rows`` and ``repeated_rows``."""
    found = []
    for name, table in tables.items():
        keys, different, repeated = smallest_keys(table)
        found += [(name, ",".join(key), different, repeated) for key in keys]
    return spark.createDataFrame(found, "table_name string, key_columns string, different_rows long, repeated_rows long")


def find_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """The smallest identifying column sets of each lake table, to know what can safely be joined on."""
    lists = {name: build(read_table(spark, root, RAW_TABLES[name])) for name, build in dimensions.BUILDS.items()}
    return table_keys(spark, {"arrivals": read_fact(spark, root), **lists})
