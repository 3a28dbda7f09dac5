"""Traffic reports over the arrival fact.

Two measures are both called travellers and are kept apart: *distinct*
travellers count distinct client ids (``cicid``); *records* count rows with a
client id.  Reports that count records aggregate the fact by its raw code
first and join the handful of resulting rows to the dimension; reports that
count distinct ids join first (the dimension broadcast after a size check), so
that codes sharing a label pool their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_name, sas_date, sas_day_range
from starmart.operators.aggregates import (crosstab, group_count_distinct, rows_with_max, stack_offsets, top_k,
                                           top_k_per_group)
from starmart.operators.joins import bounded_broadcast, lookup
from starmart.operators.transforms import filter_day_range
from starmart.plans.dimensions import build_carrier
from starmart.plans.sqltext import FACT_SQL, carrier_dim_sql, sas_date_sql
from starmart.sources.sinks import materialize
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

# Purposes stacked from the bottom of a monthly bar upwards.
STACK_ORDER = ("Student", "Pleasure", "Business")
# Text of the catch-all origin label (air and sea arrivals not reported by country), left out of country rankings.
EXCLUDED_COUNTRY_TEXT = "Air Sea, and Not Reported"


def _records(alias: str = "travelers"):
    return F.count("cicid").alias(alias)


def _port_dim(ports: DataFrame) -> DataFrame:
    return ports.select(F.col("code").alias("i94port"), "city", "state")


def _purpose_dim(purposes: DataFrame) -> DataFrame:
    return purposes.select(F.col("code").cast("double").alias("i94visa"), "purpose")


def _purpose_labels(purposes: DataFrame) -> list[str]:
    """The purpose labels of the purpose code list, in stacking order."""
    rows = purposes.select("purpose").distinct().collect()
    labels = [r[0] for r in rows if r[0] is not None]
    rank = {p: i for i, p in enumerate(STACK_ORDER)}
    return sorted(labels, key=lambda p: (rank.get(p, len(rank)), p))


# ---------------------------------------------------------------- destinations

def top_destinations_of(fact: DataFrame, ports: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (city, state) by distinct travellers, through an inner join of the port code."""
    joined = lookup(fact.select("i94port", "cicid"), _port_dim(ports), "i94port", "inner")
    counts = group_count_distinct(joined, ["city", "state"], "cicid", "travelers")
    return top_k(counts, "travelers", ["city", "state"], k)


def top_destinations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten destination cities by distinct travellers, through the port of entry."""
    return top_destinations_of(read_fact(spark, root), read_table(spark, root, "ports"), k)


TOP_DESTINATIONS_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT p.city, p.state, count(DISTINCT f.cicid) AS travelers
FROM fact f JOIN ports p ON f.i94port = p.code
GROUP BY p.city, p.state
ORDER BY travelers DESC, p.city ASC NULLS LAST, p.state ASC NULLS LAST
LIMIT 10
"""


def top_destinations_by_purpose_of(fact: DataFrame, ports: DataFrame, purposes: DataFrame,
                                   k: int = 10) -> DataFrame:
    """Per purpose, top ``k`` (city, state) by distinct travellers; unknown ports pool in one NULL group."""
    f = fact.select("i94port", "i94visa", "cicid")
    joined = lookup(lookup(f, _purpose_dim(purposes), "i94visa", "inner"), _port_dim(ports), "i94port", "left")
    counts = group_count_distinct(joined, ["purpose", "city", "state"], "cicid", "travelers")
    ranked = top_k_per_group(counts, ["purpose"], "travelers", ["city", "state"], k)
    return ranked.select("purpose", "city", "state", "travelers")


def top_destinations_by_purpose(spark: SparkSession, root: str, k: int = 10, purpose: str | None = None) -> DataFrame:
    """For each travel purpose (or only ``purpose``), the top ten destination cities by distinct travellers."""
    purposes = read_table(spark, root, "visa_purposes")
    if purpose is not None:
        purposes = purposes.filter(F.col("purpose") == F.lit(purpose))
    return top_destinations_by_purpose_of(read_fact(spark, root), read_table(spark, root, "ports"), purposes, k)


TOP_DESTINATIONS_BY_PURPOSE_SQL = f"""
WITH fact AS ({FACT_SQL}),
g AS (
  SELECT v.purpose, p.city, p.state, count(DISTINCT f.cicid) AS travelers
  FROM fact f JOIN visa_purposes v ON f.i94visa = v.code
  LEFT JOIN ports p ON f.i94port = p.code
  GROUP BY v.purpose, p.city, p.state),
r AS (
  SELECT *, row_number() OVER (PARTITION BY purpose
      ORDER BY travelers DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS rn FROM g)
SELECT purpose, city, state, travelers FROM r WHERE rn <= 10
"""


# ---------------------------------------------------------------- countries

def top_countries_of(fact: DataFrame, countries: DataFrame, code_col: str, k: int = 10,
                     exclude_text: str = EXCLUDED_COUNTRY_TEXT) -> DataFrame:
    """Top ``k`` country labels by distinct travellers through ``code_col`` (i94cit or i94res)."""
    dim = (countries.filter(~F.col("country").contains(exclude_text))
           .select(F.col("code").cast("double").alias(code_col), "country"))
    joined = lookup(fact.select(code_col, "cicid"), dim, code_col, "inner")
    counts = group_count_distinct(joined, ["country"], "cicid", "travelers")
    return top_k(counts, "travelers", ["country"], k)


def top_origin_countries(spark: SparkSession, root: str, k: int = 10,
                         exclude_text: str = EXCLUDED_COUNTRY_TEXT) -> DataFrame:
    """Top ten countries travellers came from (i94cit), by distinct travellers per country label."""
    return top_countries_of(read_fact(spark, root), read_table(spark, root, "countries"), "i94cit", k, exclude_text)


def top_residence_countries(spark: SparkSession, root: str, k: int = 10,
                            exclude_text: str = EXCLUDED_COUNTRY_TEXT) -> DataFrame:
    """Top ten countries of residence (i94res), by distinct travellers per country label."""
    return top_countries_of(read_fact(spark, root), read_table(spark, root, "countries"), "i94res", k, exclude_text)


def _top_countries_sql(code_col: str) -> str:
    return f"""
WITH fact AS ({FACT_SQL})
SELECT c.country, count(DISTINCT f.cicid) AS travelers
FROM fact f JOIN countries c ON f.{code_col} = c.code
WHERE c.country NOT LIKE '%{EXCLUDED_COUNTRY_TEXT}%'
GROUP BY c.country
ORDER BY travelers DESC, c.country ASC
LIMIT 10
"""


TOP_ORIGIN_COUNTRIES_SQL = _top_countries_sql("i94cit")
TOP_RESIDENCE_COUNTRIES_SQL = _top_countries_sql("i94res")


# ---------------------------------------------------------------- carriers

def top_carriers_of(fact: DataFrame, carriers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` carrier names by records; a code shared by several carriers credits each in full."""
    return top_carriers_from(fact.groupBy("airline").agg(_records("n")), carriers, k)


def top_carriers_from(per_code: DataFrame, carriers: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_carriers_of` from counts per carrier code (``airline``, ``n``)."""
    dim = carriers.select(F.col("code").alias("airline"), "carrier")
    joined = lookup(per_code, dim, "airline", "inner")
    counts = joined.groupBy("carrier").agg(F.sum("n").cast("bigint").alias("travelers"))
    return top_k(counts, "travelers", ["carrier"], k)


def top_carriers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten carriers by arrival records, through the carrier code."""
    return top_carriers_of(read_fact(spark, root), build_carrier(read_table(spark, root, "airlines")), k)


TOP_CARRIERS_SQL = f"""
WITH fact AS ({FACT_SQL}), carrier AS ({carrier_dim_sql()})
SELECT c.carrier, count(f.cicid) AS travelers
FROM fact f JOIN carrier c ON f.airline = c.code
GROUP BY c.carrier
ORDER BY travelers DESC, c.carrier ASC
LIMIT 10
"""


def popular_flights_of(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (airline, fltno) pairs by records; rows lacking either are ignored."""
    pairs = fact.filter(F.col("airline").isNotNull() & F.col("fltno").isNotNull())
    counts = pairs.groupBy("airline", "fltno").agg(_records())
    return top_k(counts, "travelers", ["airline", "fltno"], k)


def popular_flights(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most used flights (carrier code and flight number) by arrival records."""
    return popular_flights_of(read_fact(spark, root), k)


POPULAR_FLIGHTS_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT airline, fltno, count(cicid) AS travelers
FROM fact WHERE airline IS NOT NULL AND fltno IS NOT NULL
GROUP BY airline, fltno
ORDER BY travelers DESC, airline ASC, fltno ASC
LIMIT 10
"""


# ---------------------------------------------------------------- gender

def gender_by_purpose_of(fact: DataFrame, purposes: DataFrame) -> DataFrame:
    """Men and women records per purpose; every purpose of the code list gets a row, zeros kept."""
    return gender_by_purpose_from(crosstab(fact, "i94visa", "gender", ["M", "F"], ["men", "women"], measure=F.col("cicid")), purposes)


def gender_by_purpose_from(per_code: DataFrame, purposes: DataFrame) -> DataFrame:
    """:func:`gender_by_purpose_of` from counts per purpose code (``i94visa``, ``men``, ``women``)."""
    joined = _purpose_dim(purposes).join(per_code, "i94visa", "left")
    return joined.groupBy("purpose").agg(F.coalesce(F.sum("men"), F.lit(0)).cast("bigint").alias("men"),
                                         F.coalesce(F.sum("women"), F.lit(0)).cast("bigint").alias("women"))


def gender_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Men and women arrival records for each travel purpose, as a three-row matrix."""
    return gender_by_purpose_of(read_fact(spark, root), read_table(spark, root, "visa_purposes"))


GENDER_BY_PURPOSE_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT v.purpose,
       CAST(count(CASE WHEN f.gender = 'M' THEN f.cicid END) AS BIGINT) AS men,
       CAST(count(CASE WHEN f.gender = 'F' THEN f.cicid END) AS BIGINT) AS women
FROM visa_purposes v LEFT JOIN fact f ON f.i94visa = v.code
GROUP BY v.purpose
"""


def gender_ratio_by_purpose_of(fact: DataFrame, purposes: DataFrame) -> DataFrame:
    """Men per woman for each purpose; NULL where there are no women."""
    g = gender_by_purpose_of(fact, purposes)
    return g.withColumn("ratio", F.try_divide(F.col("men").cast("double"), F.col("women").cast("double")))


def gender_ratio_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """The ratio of men to women among arrival records for each travel purpose."""
    return gender_ratio_by_purpose_of(read_fact(spark, root), read_table(spark, root, "visa_purposes"))


GENDER_RATIO_BY_PURPOSE_SQL = f"""
WITH g AS ({GENDER_BY_PURPOSE_SQL})
SELECT purpose, men, women, CASE WHEN women = 0 THEN NULL ELSE men / women END AS ratio FROM g
"""


# ---------------------------------------------------------------- visa types and posts

def top_visa_types_of(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` admission classes by records (NULL is a group; ties to the smaller class, NULL last)."""
    counts = fact.groupBy("visatype").agg(_records())
    return top_k(counts, "travelers", ["visatype"], k)


def top_visa_types(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten admission classes (visa types) by arrival records."""
    return top_visa_types_of(read_fact(spark, root), k)


TOP_VISA_TYPES_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT visatype, count(cicid) AS travelers FROM fact
GROUP BY visatype ORDER BY travelers DESC, visatype ASC NULLS LAST LIMIT 10
"""


def top_visa_posts_of(fact: DataFrame, k_types: int = 10, k: int = 10) -> DataFrame:
    """Among the ``k_types`` most used visa types, the ``k`` posts with most distinct travellers.

    The types are ranked first; as at most ``k_types`` values they then filter the scan of the fact.
    """
    types = [row["visatype"] for row in top_visa_types_of(fact, k_types).collect()]
    counts = group_count_distinct(fact.filter(issued_for(types)), ["visapost"], "cicid", "travelers")
    return top_k(counts, "travelers", ["visapost"], k)


def issued_for(types: list[str | None]) -> Column:
    """Whether a record names the post that issued its visa, and the visa is of one of ``types``."""
    of_type = F.col("visatype").isin([t for t in types if t is not None])
    if None in types:
        of_type = F.coalesce(of_type, F.lit(True))
    return F.col("visapost").isNotNull() & (F.col("visapost") != F.lit("null")) & of_type


def top_visa_posts(spark: SparkSession, root: str, k_types: int = 10, k: int = 10) -> DataFrame:
    """Among the ten most used visa types, the ten posts that issued visas to most distinct travellers."""
    return top_visa_posts_of(read_fact(spark, root), k_types, k)


TOP_VISA_POSTS_SQL = f"""
WITH fact AS ({FACT_SQL}),
t AS ({TOP_VISA_TYPES_SQL})
SELECT visapost, count(DISTINCT cicid) AS travelers FROM fact
WHERE visatype IN (SELECT visatype FROM t) AND visapost IS NOT NULL AND visapost <> 'null'
GROUP BY visapost ORDER BY travelers DESC, visapost ASC LIMIT 10
"""


# ---------------------------------------------------------------- monthly series

def _month(d: Column) -> Column:
    return F.month(d).cast("int").alias("month_num")


def named_months(counts: DataFrame) -> DataFrame:
    """Counts per month number with the month's name beside it, in month order."""
    others = [c for c in counts.columns if c != "month_num"]
    return counts.select("month_num", month_name("month_num").alias("month_name"), *others).orderBy(F.col("month_num").asc_nulls_last())


def _of_purpose(fact: DataFrame, purposes: DataFrame | None, purpose: str | None) -> DataFrame:
    """The fact rows of one purpose label (all rows when no purpose is given)."""
    if purpose is None:
        return fact
    codes = purposes.filter(F.col("purpose") == F.lit(purpose)).select(F.col("code").cast("double").alias("i94visa"))
    return fact.join(bounded_broadcast(codes), "i94visa", "left_semi")


def arrivals_by_month_of(fact: DataFrame, purposes: DataFrame | None = None, purpose: str | None = None) -> DataFrame:
    """Records per calendar month of arrival, years pooled; undated rows form one NULL row.

    The month is derived with native date functions inside the scan's code, so
    one partial aggregation per task and one small shuffle suffice.
    """
    d = sas_date("arrdate")
    return named_months(_of_purpose(fact, purposes, purpose).groupBy(_month(d)).agg(_records()))


def arrivals_by_month(spark: SparkSession, root: str, purpose: str | None = None) -> DataFrame:
    """Arrival records per calendar month of arrival, in month order; no year filter.

    With ``purpose`` (Business, Pleasure or Student), only that purpose's records count.
    """
    purposes = read_table(spark, root, "visa_purposes") if purpose else None
    return arrivals_by_month_of(read_fact(spark, root), purposes, purpose)


ARRIVALS_BY_MONTH_SQL = f"""
WITH fact AS ({FACT_SQL}), d AS (SELECT {sas_date_sql('arrdate')} AS arrival_date, cicid FROM fact)
SELECT CAST(month(arrival_date) AS INTEGER) AS month_num, strftime(arrival_date, '%b') AS month_name,
       count(cicid) AS travelers
FROM d GROUP BY ALL ORDER BY month_num NULLS LAST
"""


def departures_by_month_of(fact: DataFrame, year: int = 2016, purposes: DataFrame | None = None,
                           purpose: str | None = None) -> DataFrame:
    """Records per departure month for stays whose arrival and departure both fall in ``year``."""
    first, after = sas_day_range(year)
    kept = filter_day_range(_of_purpose(fact, purposes, purpose), ["arrdate", "depdate"], first, after)
    d = sas_date("depdate")
    return named_months(kept.groupBy(_month(d)).agg(_records()))


def departures_by_month(spark: SparkSession, root: str, year: int = 2016, purpose: str | None = None) -> DataFrame:
    """Departure records per month of a year, counting stays that begin and end in that year.

    With ``purpose`` (Business, Pleasure or Student), only that purpose's records count.
    """
    purposes = read_table(spark, root, "visa_purposes") if purpose else None
    return departures_by_month_of(read_fact(spark, root), year, purposes, purpose)


def _departures_sql(year: int) -> str:
    return f"""
WITH fact AS ({FACT_SQL}),
d AS (SELECT {sas_date_sql('arrdate')} AS a, {sas_date_sql('depdate')} AS dd, cicid, i94visa FROM fact)
SELECT CAST(month(dd) AS INTEGER) AS month_num, strftime(dd, '%b') AS month_name, count(cicid) AS travelers
FROM d WHERE year(a) = {year} AND year(dd) = {year}
GROUP BY ALL ORDER BY month_num
"""


DEPARTURES_BY_MONTH_SQL = _departures_sql(2016)


def traffic_from(per_code: DataFrame, purposes: DataFrame) -> DataFrame:
    """Monthly records per purpose with stacking bases, from (month_num, i94visa, n) counts.

    Every month with a record of a known purpose gets one row per purpose label,
    zero when that purpose has none.
    """
    labels = _purpose_labels(purposes)
    known = per_code.filter(F.col("month_num").isNotNull())
    joined = lookup(known, _purpose_dim(purposes), "i94visa", "inner")
    grouped = joined.groupBy("month_num").agg(
        *[F.coalesce(F.sum(F.when(F.col("purpose") == F.lit(p), F.col("n"))), F.lit(0)).alias(f"p{i}")
          for i, p in enumerate(labels)])
    stacked = grouped.select("month_num", month_name("month_num").alias("month_name"), F.inline(F.array(*[
        F.struct(F.lit(p).alias("purpose"), F.col(f"p{i}").cast("bigint").alias("travelers"),
                 F.lit(i).alias("position"))
        for i, p in enumerate(labels)])))
    out = stack_offsets(stacked, "month_num", "position", "travelers")
    return out.select("month_num", "month_name", "purpose", "travelers", "base")


def _traffic_by_purpose(dated: DataFrame, date_col, purposes: DataFrame) -> DataFrame:
    """Monthly records per purpose with stacking bases, over rows with a date and a known purpose."""
    per_code = dated.groupBy(_month(date_col), "i94visa").agg(_records("n"))
    return traffic_from(per_code, purposes)


def arrival_traffic_by_purpose_of(fact: DataFrame, purposes: DataFrame) -> DataFrame:
    """Monthly arrival records per purpose with stacking bases (Student, then Pleasure, then Business)."""
    d = sas_date("arrdate")
    return _traffic_by_purpose(fact.select("cicid", "i94visa", "arrdate"), d, purposes)


def arrival_traffic_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrival records per purpose with stacking bases, for stacked monthly bars."""
    return arrival_traffic_by_purpose_of(read_fact(spark, root), read_table(spark, root, "visa_purposes"))


def departure_traffic_by_purpose_of(fact: DataFrame, purposes: DataFrame, year: int = 2016) -> DataFrame:
    """Monthly departure records per purpose within ``year``, with stacking bases."""
    first, after = sas_day_range(year)
    kept = filter_day_range(fact.select("cicid", "i94visa", "arrdate", "depdate"), ["arrdate", "depdate"],
                            first, after)
    return _traffic_by_purpose(kept, sas_date("depdate"), purposes)


def departure_traffic_by_purpose(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Monthly departure records per purpose within a year, with stacking bases."""
    return departure_traffic_by_purpose_of(read_fact(spark, root), read_table(spark, root, "visa_purposes"), year)


def _traffic_sql(date_expr: str, where: str) -> str:
    return f"""
WITH fact AS ({FACT_SQL}),
d AS (SELECT {date_expr} AS dt, cicid, i94visa, arrdate, depdate FROM fact),
k AS (SELECT d.*, v.purpose FROM d JOIN visa_purposes v ON d.i94visa = v.code WHERE d.dt IS NOT NULL {where}),
m AS (SELECT DISTINCT CAST(month(dt) AS INTEGER) AS month_num, strftime(dt, '%b') AS month_name FROM k),
grid AS (SELECT m.*, v.purpose,
           CASE v.purpose WHEN 'Student' THEN 0 WHEN 'Pleasure' THEN 1 WHEN 'Business' THEN 2 ELSE 3 END AS pos
         FROM m, (SELECT DISTINCT purpose FROM visa_purposes) v),
c AS (SELECT CAST(month(dt) AS INTEGER) AS month_num, purpose, count(cicid) AS n FROM k GROUP BY ALL),
t AS (SELECT grid.month_num, grid.month_name, grid.purpose, grid.pos, CAST(coalesce(c.n, 0) AS BIGINT) AS travelers
      FROM grid LEFT JOIN c ON grid.month_num = c.month_num AND grid.purpose = c.purpose)
SELECT month_num, month_name, purpose, travelers,
       CAST(coalesce(sum(travelers) OVER (PARTITION BY month_num ORDER BY pos, purpose
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS base
FROM t
"""


ARRIVAL_TRAFFIC_BY_PURPOSE_SQL = _traffic_sql(sas_date_sql("arrdate"), "")
DEPARTURE_TRAFFIC_BY_PURPOSE_SQL = _traffic_sql(
    sas_date_sql("depdate"),
    f"AND year({sas_date_sql('arrdate')}) = 2016 AND year({sas_date_sql('depdate')}) = 2016")


def peak_months_of(fact: DataFrame, purposes: DataFrame, year: int = 2016) -> DataFrame:
    """The month(s) with most arrivals and with most departures, overall and per purpose; ties all kept.

    One scan of the fact: records are counted per (arrival month, departure
    month within ``year``, purpose code), and all four series are summed from
    that small table, written once to the shared work folder.
    """
    first, after = sas_day_range(year)
    a, d = sas_date("arrdate"), sas_date("depdate")
    in_year = ((F.col("arrdate") >= float(first)) & (F.col("arrdate") < float(after))
               & (F.col("depdate") >= float(first)) & (F.col("depdate") < float(after)))
    counts = (fact.select(F.month(a).cast("int").alias("a_num"), F.when(in_year, F.month(d).cast("int")).alias("d_num"),
                          "i94visa", "cicid")
              .groupBy("a_num", "d_num", "i94visa").agg(_records("n")))
    # The table has at most (13 x 13 x purpose codes) rows; it is written once to the
    # shared work folder so that the four series below do not each scan the fact again.
    counts = materialize(counts, "peak_month_counts")

    def per_code(num: str) -> DataFrame:
        return (counts.filter(F.col(num).isNotNull()).groupBy(F.col(num).alias("month_num"), "i94visa")
                .agg(F.sum("n").cast("bigint").alias("n")))

    def overall(codes: DataFrame, direction: str) -> DataFrame:
        return codes.groupBy("month_num").agg(F.sum("n").cast("bigint").alias("travelers")) \
            .select(F.lit(direction).alias("direction"), F.lit("All").alias("series"), "month_num",
                    month_name("month_num").alias("month_name"), "travelers")

    def by_purpose(codes: DataFrame, direction: str) -> DataFrame:
        return traffic_from(codes, purposes).select(
            F.lit(direction).alias("direction"), F.col("purpose").alias("series"), "month_num", "month_name",
            "travelers")

    arrivals, departures = per_code("a_num"), per_code("d_num")
    allseries = (overall(arrivals, "arrival").unionByName(by_purpose(arrivals, "arrival"))
                 .unionByName(overall(departures, "departure")).unionByName(by_purpose(departures, "departure")))
    return rows_with_max(allseries, ["direction", "series"], "travelers")


def peak_months(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """The month with most arrivals and the month with most departures, overall and per purpose."""
    return peak_months_of(read_fact(spark, root), read_table(spark, root, "visa_purposes"), year)


PEAK_MONTHS_SQL = f"""
WITH s AS (
  SELECT 'arrival' AS direction, 'All' AS series, month_num, month_name, travelers FROM ({ARRIVALS_BY_MONTH_SQL})
  UNION ALL SELECT 'arrival', purpose, month_num, month_name, travelers FROM ({ARRIVAL_TRAFFIC_BY_PURPOSE_SQL})
  UNION ALL SELECT 'departure', 'All', month_num, month_name, travelers FROM ({DEPARTURES_BY_MONTH_SQL})
  UNION ALL SELECT 'departure', purpose, month_num, month_name, travelers FROM ({DEPARTURE_TRAFFIC_BY_PURPOSE_SQL})),
r AS (SELECT *, max(travelers) OVER (PARTITION BY direction, series) AS top FROM s WHERE month_num IS NOT NULL)
SELECT direction, series, month_num, month_name, travelers FROM r WHERE travelers = top
"""


# ---------------------------------------------------------------- states and modes

def arrivals_by_state_of_stay_of(fact: DataFrame, states: DataFrame, catch_all: str = "99") -> DataFrame:
    """Records per state name; codes missing from the list fall under the catch-all code's name."""
    per_code = fact.groupBy("i94addr").agg(_records("n"))
    codes = states.select(F.col("statecode").alias("known"))
    marked = per_code.join(bounded_broadcast(codes), F.col("i94addr") == F.col("known"), "left")
    key = (F.when(F.col("known").isNotNull(), F.col("i94addr"))
           .when(F.col("i94addr").isNotNull(), F.lit(catch_all)))
    named = (marked.withColumn("statecode", key)
             .join(bounded_broadcast(states.select("statecode", "statename")), "statecode", "left"))
    return named.groupBy("statename").agg(F.sum("n").cast("bigint").alias("travelers"))


def arrivals_by_state_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per state of stay, unknown codes grouped under the catch-all label."""
    return arrivals_by_state_of_stay_of(read_fact(spark, root), read_table(spark, root, "addr_states"))


ARRIVALS_BY_STATE_OF_STAY_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT CASE WHEN s.statecode IS NOT NULL THEN s.statename
            WHEN f.i94addr IS NOT NULL THEN (SELECT statename FROM addr_states WHERE statecode = '99') END
         AS statename,
       count(f.cicid) AS travelers
FROM fact f LEFT JOIN addr_states s ON f.i94addr = s.statecode
GROUP BY 1
"""


def arrivals_by_entry_mode_of(fact: DataFrame, modes: DataFrame) -> DataFrame:
    """Records per mode of entry; NULL and unknown modes form one NULL group."""
    per_code = fact.groupBy("i94mode").agg(_records("n"))
    dim = modes.select(F.col("mode").cast("double").alias("i94mode"), "modetype")
    joined = per_code.join(bounded_broadcast(dim), "i94mode", "left")
    return joined.groupBy("modetype").agg(F.sum("n").cast("bigint").alias("travelers"))


def arrivals_by_entry_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per mode of entry (air, sea, land, not reported)."""
    return arrivals_by_entry_mode_of(read_fact(spark, root), read_table(spark, root, "entry_modes"))


ARRIVALS_BY_ENTRY_MODE_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT m.modetype, count(f.cicid) AS travelers
FROM fact f LEFT JOIN entry_modes m ON f.i94mode = m.mode
GROUP BY m.modetype
"""


# ---------------------------------------------------------------- one purpose at a time

def arrivals_by_month_for_purpose(spark: SparkSession, root: str, purpose: str = "Business") -> DataFrame:
    """Arrival records per calendar month of arrival for one travel purpose, in month order."""
    return arrivals_by_month(spark, root, purpose)


def departures_by_month_for_purpose(spark: SparkSession, root: str, year: int = 2016, purpose: str = "Business") -> DataFrame:
    """Departure records per month of ``year`` for one travel purpose, for stays that lie within that year."""
    return departures_by_month(spark, root, year, purpose)


def top_destinations_for_purpose(spark: SparkSession, root: str, purpose: str = "Pleasure", k: int = 10) -> DataFrame:
    """Top ten destination cities by distinct travellers for one travel purpose; unknown ports pool in one group."""
    return top_destinations_by_purpose(spark, root, k, purpose).drop("purpose")
