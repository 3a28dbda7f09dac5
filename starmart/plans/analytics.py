"""Further traffic analyses: stays, overstays, port and month traffic, origin-destination pairs,
destination climate, state demographics, airports near ports and cheap estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mmddyyyy, sas_date, sas_day_range
from starmart.operators.joins import bounded_broadcast, lookup
from starmart.plans.dimensions import build_carrier, build_weather
from starmart.plans.sqltext import FACT_SQL, carrier_dim_sql, sas_date_sql
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

# Relative standard deviation of the distinct-traveller estimate (HyperLogLog++).
DISTINCT_ESTIMATE_RSD = 0.01
# Accuracy parameter of the age quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def overstays_by_visa_type_of(fact: DataFrame) -> DataFrame:
    """Per admission class: stays with a departure and an admitted-until date, and those ending after it."""
    dep = sas_date("depdate")
    until = parse_mmddyyyy("dtaddto")
    checked = dep.isNotNull() & until.isNotNull()
    out = fact.groupBy("visatype").agg(
        F.count(F.when(checked, F.lit(1))).alias("checked"),
        F.count(F.when(checked & (dep > until), F.lit(1))).alias("overstays"))
    return out.withColumn("share", F.try_divide(F.col("overstays").cast("double"), F.col("checked").cast("double")))


def overstays_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    """Per admission class, how many stays ended after the admitted-until date."""
    return overstays_by_visa_type_of(read_fact(spark, root))


OVERSTAYS_BY_VISA_TYPE_SQL = f"""
WITH fact AS ({FACT_SQL}),
d AS (SELECT visatype, {sas_date_sql('depdate')} AS dep,
        CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
          AS until FROM fact)
SELECT visatype, count(CASE WHEN dep IS NOT NULL AND until IS NOT NULL THEN 1 END) AS checked,
       count(CASE WHEN dep IS NOT NULL AND until IS NOT NULL AND dep > until THEN 1 END) AS overstays,
       CASE WHEN count(CASE WHEN dep IS NOT NULL AND until IS NOT NULL THEN 1 END) = 0 THEN NULL ELSE
         count(CASE WHEN dep IS NOT NULL AND until IS NOT NULL AND dep > until THEN 1 END)::DOUBLE
         / count(CASE WHEN dep IS NOT NULL AND until IS NOT NULL THEN 1 END) END AS share
FROM d GROUP BY visatype
"""


def port_monthly_traffic_of(fact: DataFrame) -> DataFrame:
    """Distinct travellers and records per port and arrival year and month.

    Two plain aggregations instead of a distinct and a plain count side by
    side: rows are first counted per (port, year, month, id), collapsing a hot
    id in every task, then the ids are counted per group.  A NULL id stays a
    group of its own in the first step, so a group of only NULL ids still
    gets a row (with zeros).
    """
    d = sas_date("arrdate")
    keys = ["i94port", "arrival_year", "arrival_month"]
    per_id = (fact.select("i94port", F.year(d).cast("int").alias("arrival_year"),
                          F.month(d).cast("int").alias("arrival_month"), "cicid")
              .groupBy(*keys, "cicid").agg(F.count(F.lit(1)).alias("n")))
    return per_id.groupBy(*keys).agg(
        F.count("cicid").alias("travelers"),
        F.coalesce(F.sum(F.when(F.col("cicid").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("records"))


def port_monthly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Distinct travellers and records per port of entry and arrival month."""
    return port_monthly_traffic_of(read_fact(spark, root))


PORT_MONTHLY_TRAFFIC_SQL = f"""
WITH fact AS ({FACT_SQL}), d AS (SELECT i94port, {sas_date_sql('arrdate')} AS a, cicid FROM fact)
SELECT i94port, CAST(year(a) AS INTEGER) AS arrival_year, CAST(month(a) AS INTEGER) AS arrival_month,
       count(DISTINCT cicid) AS travelers, count(cicid) AS records
FROM d GROUP BY ALL
"""


def origin_destination_pairs_of(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Records per (origin country label, state of stay); unknown origins are NULL, shared labels pool."""
    per_code = fact.groupBy("i94cit", "i94addr").agg(F.count("cicid").alias("n"))
    dim = countries.select(F.col("code").cast("double").alias("i94cit"), "country")
    joined = lookup(per_code, dim, "i94cit", "left")
    return joined.groupBy("country", "i94addr").agg(F.sum("n").cast("bigint").alias("records"))


def origin_destination_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records for every pair of origin country and state of stay."""
    return origin_destination_pairs_of(read_fact(spark, root), read_table(spark, root, "countries"))


ORIGIN_DESTINATION_PAIRS_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT c.country, f.i94addr, count(f.cicid) AS records
FROM fact f LEFT JOIN countries c ON f.i94cit = c.code
GROUP BY c.country, f.i94addr
"""


def stay_length_by_purpose_of(fact: DataFrame, purposes: DataFrame) -> DataFrame:
    """Per purpose: completed stays, their mean and longest length in days, and stays ending before they begin."""
    length = F.datediff(sas_date("depdate"), sas_date("arrdate"))
    per_code = (fact.select("i94visa", length.alias("len")).filter(F.col("len").isNotNull())
                .groupBy("i94visa").agg(
                    F.count(F.when(F.col("len") >= 0, F.lit(1))).alias("stays"),
                    F.sum(F.when(F.col("len") >= 0, F.col("len"))).alias("total"),
                    F.max(F.when(F.col("len") >= 0, F.col("len"))).alias("longest"),
                    F.count(F.when(F.col("len") < 0, F.lit(1))).alias("bad")))
    dim = purposes.select(F.col("code").cast("double").alias("i94visa"), "purpose")
    joined = dim.join(per_code, "i94visa", "left")
    out = joined.groupBy("purpose").agg(
        F.coalesce(F.sum("stays"), F.lit(0)).cast("bigint").alias("stays"),
        F.sum("total").alias("total"), F.max("longest").cast("int").alias("max_stay_days"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_stays"))
    return out.select("purpose", "stays",
                      F.try_divide(F.col("total").cast("double"), F.col("stays").cast("double")).alias("avg_stay_days"),
                      "max_stay_days", "bad_stays")


def stay_length_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay per travel purpose: stays, mean and longest stay, and stays with departure before arrival."""
    return stay_length_by_purpose_of(read_fact(spark, root), read_table(spark, root, "visa_purposes"))


STAY_LENGTH_BY_PURPOSE_SQL = f"""
WITH fact AS ({FACT_SQL}),
s AS (SELECT i94visa, {sas_date_sql('depdate')} - {sas_date_sql('arrdate')} AS len FROM fact)
SELECT v.purpose, count(CASE WHEN s.len >= 0 THEN 1 END) AS stays,
       CAST(sum(CASE WHEN s.len >= 0 THEN s.len END) AS DOUBLE)
         / nullif(count(CASE WHEN s.len >= 0 THEN 1 END), 0) AS avg_stay_days,
       CAST(max(CASE WHEN s.len >= 0 THEN s.len END) AS INTEGER) AS max_stay_days,
       count(CASE WHEN s.len < 0 THEN 1 END) AS bad_stays
FROM visa_purposes v LEFT JOIN s ON s.i94visa = v.code
GROUP BY v.purpose
"""


def destination_temperature_of(fact: DataFrame, ports: DataFrame, weather: DataFrame) -> DataFrame:
    """Records per port city and arrival month beside the city's long-run mean temperature for that month."""
    d = sas_date("arrdate")
    per_port = (fact.select("i94port", "cicid", F.month(d).cast("int").alias("month_num"))
                .filter(F.col("month_num").isNotNull())
                .groupBy("i94port", "month_num").agg(F.count("cicid").alias("n")))
    joined = lookup(per_port, ports.select(F.col("code").alias("i94port"), "city"), "i94port", "inner")
    records = joined.groupBy("city", "month_num").agg(F.sum("n").cast("bigint").alias("records"))
    climate = (weather.groupBy(F.lower("city").alias("city_key"), F.month("dt").cast("int").alias("month_num"))
               .agg(F.avg("averagetemperature").alias("avg_temperature")))
    out = records.withColumn("city_key", F.lower("city")).join(climate, ["city_key", "month_num"], "left")
    return out.select("city", "month_num", "records", F.col("avg_temperature").cast("double"))


def destination_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per destination city and month beside the city's average temperature for that month."""
    return destination_temperature_of(read_fact(spark, root), read_table(spark, root, "ports"),
                                      build_weather(read_table(spark, root, "weather_obs")))


DESTINATION_TEMPERATURE_SQL = f"""
WITH fact AS ({FACT_SQL}),
r AS (SELECT p.city, CAST(month({sas_date_sql('f.arrdate')}) AS INTEGER) AS month_num, count(f.cicid) AS records
      FROM fact f JOIN ports p ON f.i94port = p.code
      WHERE {sas_date_sql('f.arrdate')} IS NOT NULL GROUP BY ALL),
w AS (SELECT lower(city) AS city_key, CAST(month(dt) AS INTEGER) AS month_num,
             avg(averagetemperature)::DOUBLE AS avg_temperature
      FROM (SELECT DISTINCT * FROM weather_obs WHERE country = 'United States') GROUP BY ALL)
SELECT r.city, r.month_num, r.records, w.avg_temperature
FROM r LEFT JOIN w ON lower(r.city) = w.city_key AND r.month_num = w.month_num
"""


def arrivals_vs_demographics_by_state_of(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """Records per state code beside the population and foreign-born population of its listed cities."""
    cities = demographics.groupBy("city", "st_cd").agg(F.max("totalpop").alias("pop"),
                                                      F.max("foreign_born").alias("fb"))
    states = cities.groupBy("st_cd").agg(F.sum("pop").cast("bigint").alias("population"),
                                         F.sum(F.col("fb").cast("double")).alias("foreign_born"))
    per_code = fact.groupBy(F.col("i94addr").alias("st_cd")).agg(F.count("cicid").alias("records"))
    out = states.join(per_code, "st_cd", "left")
    return out.select("st_cd", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "population",
                      "foreign_born",
                      F.try_divide(F.lit(1000.0) * F.coalesce("records", F.lit(0)),
                                   F.nullif(F.col("population"), F.lit(0)).cast("double")).alias("records_per_1000"))


def arrivals_vs_demographics_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per state of stay beside the population of that state's listed cities."""
    return arrivals_vs_demographics_by_state_of(read_fact(spark, root), read_table(spark, root, "city_demographics"))


ARRIVALS_VS_DEMOGRAPHICS_BY_STATE_SQL = f"""
WITH fact AS ({FACT_SQL}),
c AS (SELECT city, st_cd, max(totalpop) AS pop, max(foreign_born) AS fb FROM city_demographics GROUP BY ALL),
s AS (SELECT st_cd, CAST(sum(pop) AS BIGINT) AS population, sum(fb::DOUBLE) AS foreign_born FROM c GROUP BY st_cd),
r AS (SELECT i94addr AS st_cd, count(cicid) AS records FROM fact GROUP BY 1)
SELECT s.st_cd, coalesce(r.records, 0) AS records, s.population, s.foreign_born,
       CASE WHEN s.population = 0 OR s.population IS NULL THEN NULL
            ELSE 1000.0::DOUBLE * coalesce(r.records, 0) / CAST(s.population AS DOUBLE) END AS records_per_1000
FROM s LEFT JOIN r ON s.st_cd = r.st_cd
"""


def airports_per_port_of(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """For each port with a two-letter state, the airports in the same city (ignoring case) and state."""
    domestic = ports.filter(F.col("state").rlike(r"^[A-Za-z]{2}\z"))
    per_place = (airports.groupBy(F.lower("municipality").alias("city_key"), F.col("iso_region").alias("region"))
                 .agg(F.count(F.lit(1)).alias("airports"),
                      F.count(F.when(F.col("type") == "large_airport", F.lit(1))).alias("large_airports"),
                      F.count(F.when(F.col("type") == "medium_airport", F.lit(1))).alias("medium_airports")))
    keyed = domestic.select("code", "city", "state", F.lower("city").alias("city_key"),
                            F.concat(F.lit("US-"), F.col("state")).alias("region"))
    out = keyed.join(per_place, ["city_key", "region"], "left")
    return out.select("code", "city", "state",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("airports", "large_airports", "medium_airports")])


def airports_per_port(spark: SparkSession, root: str) -> DataFrame:
    """For each domestic port of entry, the airports listed in the same city and state."""
    return airports_per_port_of(read_table(spark, root, "ports"), read_table(spark, root, "airports"))


AIRPORTS_PER_PORT_SQL = """
SELECT p.code, p.city, p.state, count(a.ident) AS airports,
       count(CASE WHEN a.type = 'large_airport' THEN 1 END) AS large_airports,
       count(CASE WHEN a.type = 'medium_airport' THEN 1 END) AS medium_airports
FROM (SELECT row_number() OVER () AS rid, * FROM ports WHERE regexp_full_match(state, '[A-Za-z]{2}')) p
LEFT JOIN airports a ON lower(a.municipality) = lower(p.city) AND a.iso_region = 'US-' || p.state
GROUP BY p.rid, p.code, p.city, p.state
"""


def approx_distinct_travelers_by_port_of(fact: DataFrame, rsd: float = DISTINCT_ESTIMATE_RSD) -> DataFrame:
    """Estimated distinct travellers per port, one HyperLogLog++ sketch per port merged across tasks."""
    return fact.groupBy("i94port").agg(F.approx_count_distinct("cicid", rsd).cast("double").alias("travelers_est"))


def approx_distinct_travelers_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct travellers for every port of entry, cheap over the whole fact."""
    return approx_distinct_travelers_by_port_of(read_fact(spark, root))


def approx_age_quantiles_by_purpose_of(fact: DataFrame, purposes: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile age per purpose (mergeable quantile sketches); n is exact."""
    ages = fact.filter(F.col("i94bir").isNotNull() & ~F.isnan("i94bir"))
    dim = purposes.select(F.col("code").cast("double").alias("i94visa"), "purpose")
    # Labels come first: codes that share one share its quantiles.
    sketched = ages.join(bounded_broadcast(dim), "i94visa").groupBy("purpose").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("i94bir", [0.5, 0.9], accuracy).alias("q"))
    return sketched.select("purpose", F.col("n").cast("bigint"), F.col("q")[0].alias("age_p50"),
                         F.col("q")[1].alias("age_p90"))


def approx_age_quantiles_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile age of arrivals for each travel purpose."""
    return approx_age_quantiles_by_purpose_of(read_fact(spark, root), read_table(spark, root, "visa_purposes"))


def arrivals_by_weekday_of(fact: DataFrame) -> DataFrame:
    """Records per day of the week of arrival (1 = Monday ... 7 = Sunday); undated rows form one NULL row."""
    d = sas_date("arrdate")
    iso_day = ((F.dayofweek(d) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    return (fact.groupBy(iso_day.alias("weekday_num"), F.date_format(d, "E").alias("weekday_name"))
            .agg(F.count("cicid").alias("travelers")).orderBy(F.col("weekday_num").asc_nulls_last()))


def arrivals_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per day of the week, to show the weekly rhythm of traffic."""
    return arrivals_by_weekday_of(read_fact(spark, root))


ARRIVALS_BY_WEEKDAY_SQL = f"""
WITH fact AS ({FACT_SQL}), d AS (SELECT {sas_date_sql('arrdate')} AS a, cicid FROM fact)
SELECT CAST(isodow(a) AS INTEGER) AS weekday_num, strftime(a, '%a') AS weekday_name, count(cicid) AS travelers
FROM d GROUP BY ALL
"""


def carrier_monthly_traffic_of(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Records per carrier name and arrival month (years pooled, undated rows left out).

    The fact is counted per (carrier code, month) first; a code shared by
    several carriers credits each of them in full.
    """
    d = sas_date("arrdate")
    per_code = (fact.select("airline", "cicid", F.month(d).cast("int").alias("month_num"))
                .filter(F.col("month_num").isNotNull())
                .groupBy("airline", "month_num").agg(F.count("cicid").alias("n")))
    joined = lookup(per_code, carriers.select(F.col("code").alias("airline"), "carrier"), "airline", "inner")
    return joined.groupBy("carrier", "month_num").agg(F.sum("n").cast("bigint").alias("travelers"))


def carrier_monthly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per carrier and calendar month, for the seasonality of each carrier's traffic."""
    return carrier_monthly_traffic_of(read_fact(spark, root), build_carrier(read_table(spark, root, "airlines")))


CARRIER_MONTHLY_TRAFFIC_SQL = f"""
WITH fact AS ({FACT_SQL}), carrier AS ({carrier_dim_sql()})
SELECT c.carrier, CAST(month({sas_date_sql('f.arrdate')}) AS INTEGER) AS month_num, count(f.cicid) AS travelers
FROM fact f JOIN carrier c ON f.airline = c.code
WHERE {sas_date_sql('f.arrdate')} IS NOT NULL
GROUP BY ALL
"""


def stay_length_by_destination_of(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Completed stays and their mean and longest length in days per destination (port city and state).

    Repeated rows of the port list count once; stays ending before they begin are left out.
    """
    length = F.datediff(sas_date("depdate"), sas_date("arrdate"))
    per_port = (fact.select("i94port", length.alias("len")).filter(F.col("len") >= 0)
                .groupBy("i94port").agg(F.count(F.lit(1)).alias("stays"), F.sum("len").alias("total"),
                                        F.max("len").alias("longest")))
    dim = ports.select(F.col("code").alias("i94port"), "city", "state").dropDuplicates()
    joined = lookup(per_port, dim, "i94port", "inner")
    out = joined.groupBy("city", "state").agg(F.sum("stays").cast("bigint").alias("stays"),
                                              F.sum("total").alias("total"),
                                              F.max("longest").cast("int").alias("max_stay_days"))
    return out.select("city", "state", "stays",
                      (F.col("total").cast("double") / F.col("stays").cast("double")).alias("avg_stay_days"),
                      "max_stay_days")


def stay_length_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """How long travellers stay, per destination city and state of the port of entry."""
    return stay_length_by_destination_of(read_fact(spark, root), read_table(spark, root, "ports"))


STAY_LENGTH_BY_DESTINATION_SQL = f"""
WITH fact AS ({FACT_SQL}),
s AS (SELECT i94port, {sas_date_sql('depdate')} - {sas_date_sql('arrdate')} AS len FROM fact),
p AS (SELECT DISTINCT code, city, state FROM ports)
SELECT p.city, p.state, count(*) AS stays, CAST(sum(s.len) AS DOUBLE) / count(*) AS avg_stay_days,
       CAST(max(s.len) AS INTEGER) AS max_stay_days
FROM s JOIN p ON s.i94port = p.code WHERE s.len >= 0
GROUP BY p.city, p.state
"""


def visitors_present_by_day_of(fact: DataFrame, year: int = 2016) -> DataFrame:
    """Distinct travellers in the country per state of stay and day of ``year``, arrival and departure day included.

    Stays are never spread over their days.  Each stay keeps the days that the
    traveller's earlier stays in the state do not cover, counts one up on the
    first and one down after the last, and a running sum over these changes
    gives the travellers present.
    """
    first, after = sas_day_range(year)
    arrival, departure = sas_date("arrdate"), sas_date("depdate")
    stays = fact.filter((F.col("arrdate") < after) & (F.col("depdate") >= first) & F.col("cicid").isNotNull()
                        & (departure >= arrival))
    clipped = stays.select(
        "i94addr", "cicid", F.greatest(F.floor("arrdate"), F.lit(first)).cast("int").alias("start"),
        F.least(F.floor("depdate") + 1, F.lit(after)).cast("int").alias("stop")).distinct()
    earlier = (Window.partitionBy("i94addr", "cicid").orderBy("start", "stop")
               .rowsBetween(Window.unboundedPreceding, -1))
    own = clipped.withColumn("start", F.greatest("start", F.max("stop").over(earlier))).filter("start < stop")
    changes = (own.select("i94addr", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("day"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("i94addr", F.col("c.day").alias("day")).agg(F.sum("c.change").alias("change")))
    by_day = Window.partitionBy("i94addr").orderBy("day")
    present = changes.select("i94addr", "day", F.sum("change").over(by_day).alias("travelers"),
                             F.lead("day").over(by_day).alias("next")).filter("travelers > 0")
    days = F.explode(F.sequence("day", F.col("next") - 1)).alias("day")
    return present.select("i94addr", "travelers", days).select(
        "i94addr", sas_date(F.col("day").cast("double")).alias("day"), "travelers")


def visitors_present_by_day(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """How many visitors are in the country on each day of a year, per state of stay."""
    return visitors_present_by_day_of(read_fact(spark, root), year)


VISITORS_PRESENT_BY_DAY_SQL = f"""
WITH fact AS ({FACT_SQL}),
s AS (SELECT i94addr, cicid, {sas_date_sql('arrdate')} AS arrival, {sas_date_sql('depdate')} AS departure FROM fact),
d AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT i94addr, day, count(DISTINCT cicid) AS travelers
FROM s JOIN d ON day BETWEEN arrival AND departure WHERE cicid IS NOT NULL GROUP BY i94addr, day
"""
