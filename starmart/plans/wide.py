"""One wide table for analysts: every arrival record with its dates and the labels of all its codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import sas_date
from starmart.operators.joins import lookup
from starmart.plans.dimensions import build_carrier
from starmart.plans.sqltext import FACT_SQL, carrier_dim_sql, sas_date_sql
from starmart.session import fresh_work_path
from starmart.sources.sinks import write_parquet
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

# The state code whose name also stands for codes that are not in the list.
CATCH_ALL_STATE = "99"


def one_per_code(codes: DataFrame, code: str, labels: dict[str, str], key: str, numeric: bool = False) -> DataFrame:
    """A lookup with one row per code: the code as ``key`` and each label under its new name.

    Of several rows with one code the smallest in label order counts, so a
    lookup never multiplies the rows it is joined to.
    """
    value = F.col(code).cast("double") if numeric else F.col(code)
    first = F.min(F.struct(*labels)).alias("first")
    return (codes.where(F.col(code).isNotNull()).groupBy(value.alias(key)).agg(first)
            .select(key, *[F.col("first")[old].alias(new) for old, new in labels.items()]))


def names_per_code(codes: DataFrame, code: str, name: str, key: str, names: str) -> DataFrame:
    """A one-to-many lookup folded into one row per code: its different names in ascending order."""
    return codes.groupBy(F.col(code).alias(key)).agg(F.array_sort(F.collect_set(name)).alias(names))


def enriched_arrivals_of(fact: DataFrame, ports: DataFrame, countries: DataFrame, states: DataFrame, purposes: DataFrame,
                         modes: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per fact row: its columns, two dates, and the labels of its codes (NULL where a code has none).

    State codes that are not listed take the catch-all's name.  A carrier code
    shared by several carriers gives all their names in ``carriers``; an
    unknown one gives an empty list.
    """
    lookups: Sequence[tuple[str, DataFrame]] = [
        ("i94port", one_per_code(ports, "code", {"city": "port_city", "state": "port_state"}, "i94port")),
        ("i94cit", one_per_code(countries, "code", {"country": "origin_country"}, "i94cit", numeric=True)),
        ("i94res", one_per_code(countries, "code", {"country": "residence_country"}, "i94res", numeric=True)),
        ("i94addr", one_per_code(states, "statecode", {"statename": "listed_state"}, "i94addr").withColumn("listed", F.lit(True))),
        ("i94visa", one_per_code(purposes, "code", {"purpose": "purpose"}, "i94visa", numeric=True)),
        ("i94mode", one_per_code(modes, "mode", {"modetype": "entry_mode"}, "i94mode", numeric=True)),
        ("airline", names_per_code(carriers, "code", "carrier", "airline", "carriers")),
    ]
    wide = fact.select(*schemas.FACT_COLUMNS)
    for key, codes in lookups:
        wide = lookup(wide, codes, key, "left")
    catch_all = states.where(F.col("statecode") == CATCH_ALL_STATE).agg(F.min("statename")).first()[0]
    unlisted = F.col("listed").isNull() & F.col("i94addr").isNotNull()
    return wide.select(
        *schemas.FACT_COLUMNS, sas_date("arrdate").alias("arrival_date"), sas_date("depdate").alias("departure_date"),
        "port_city", "port_state", "origin_country", "residence_country",
        F.when(unlisted, F.lit(catch_all)).otherwise(F.col("listed_state")).alias("stay_state"), "purpose", "entry_mode",
        F.coalesce("carriers", F.array().cast("array<string>")).alias("carriers"))


def enriched_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the wide table of arrival records with dates and labels as Parquet, in place of any earlier copy."""
    path = out or fresh_work_path(spark, "enriched_arrivals")
    lists = [read_table(spark, root, name) for name in ("ports", "countries", "addr_states", "visa_purposes", "entry_modes")]
    write_parquet(enriched_arrivals_of(read_fact(spark, root), *lists, build_carrier(read_table(spark, root, "airlines"))), path)
    return spark.read.parquet(path)


ENRICHED_ARRIVALS_SQL = f"""
WITH fact AS ({FACT_SQL}),
names AS (SELECT code, list_sort(list(DISTINCT carrier)) AS carriers FROM ({carrier_dim_sql()}) GROUP BY code),
port AS (SELECT DISTINCT code, city, state FROM ports)
SELECT f.*, {sas_date_sql('f.arrdate')} AS arrival_date, {sas_date_sql('f.depdate')} AS departure_date,
       p.city AS port_city, p.state AS port_state, o.country AS origin_country, r.country AS residence_country,
       CASE WHEN f.i94addr IS NULL THEN NULL WHEN s.statecode IS NULL THEN (SELECT statename FROM addr_states WHERE statecode = '99')
            ELSE s.statename END AS stay_state,
       v.purpose, m.modetype AS entry_mode, coalesce(n.carriers, []) AS carriers
FROM fact f LEFT JOIN port p ON f.i94port = p.code LEFT JOIN countries o ON f.i94cit = o.code
LEFT JOIN countries r ON f.i94res = r.code LEFT JOIN addr_states s ON f.i94addr = s.statecode
LEFT JOIN visa_purposes v ON f.i94visa = v.code LEFT JOIN entry_modes m ON f.i94mode = m.mode LEFT JOIN names n ON f.airline = n.code
"""
