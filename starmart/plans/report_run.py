"""All analysts' reports in one run that reads the fact twice, however many reports there are.

The first pass counts records for every report that counts records, with one
grouping set each.  The second counts distinct travellers for all reports that
rank by them; each record takes part under the groups it belongs to.  Both
leave small tables, from which every report is ranked and written.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date, sas_day_range
from starmart.operators.aggregates import order_keys, top_k, top_k_ascending, top_k_per_group
from starmart.operators.joins import lookup
from starmart.plans import reports
from starmart.plans.dimensions import build_carrier
from starmart.session import fresh_work_path, settings
from starmart.sources.sinks import materialize, write_parquet
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

# Reports drawn as horizontal bars, smallest first.
SMALLEST_FIRST = ("top_origin_countries", "top_residence_countries", "top_carriers")
# Reports that rank by distinct travellers.
BY_TRAVELLERS = ("top_destinations", "top_destinations_by_purpose", "top_origin_countries", "top_residence_countries", "top_visa_posts")
# To tell travellers apart, a task holds every traveller under each of their groups.  That takes many times the memory
# that the records take on disk, so tasks read and merge little at once.
SMALL_PARTS = {"spark.sql.files.maxPartitionBytes": "8m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def count_records(fact: DataFrame, year: int = 2016) -> DataFrame:
    """Records (``n``) per ``series``: by carrier code, visa type, gender, arrival month and departure month.

    The last three are also split by purpose code.  Departures count for stays within ``year``.
    """
    first, after = sas_day_range(year)
    within = (F.col("arrdate") >= float(first)) & (F.col("arrdate") < float(after)) & (F.col("depdate") >= float(first)) \
        & (F.col("depdate") < float(after))
    keys = {"airline": ["airline"], "visatype": ["visatype"], "gender": ["gender", "i94visa"],
            "arrival_month": ["arrival_month", "i94visa"], "departure_month": ["departure_month", "i94visa"]}
    dated = fact.select("cicid", "airline", "visatype", "gender", "i94visa", F.month(sas_date("arrdate")).alias("arrival_month"),
                        F.when(within, F.month(sas_date("depdate"))).alias("departure_month"))
    series = F.coalesce(*[F.when(F.grouping(name) == 0, F.lit(name)) for name in keys])
    return dated.groupingSets(list(keys.values()), *keys, "i94visa").agg(series.alias("series"), F.count("cicid").alias("n"))


def count_travellers(fact: DataFrame, ports: DataFrame, countries: DataFrame, purposes: DataFrame,
                     visa_types: list[str | None]) -> DataFrame:
    """Distinct travellers per ``report``, ``purpose``, ``label`` and ``state``, for the five reports that rank by them.

    Labels are looked up first, so codes that share a label pool their travellers.
    Until they are counted, a number stands for the report's name, which would be longer than all else in a row.
    """
    def listed(codes: DataFrame, key: str, *labels: str) -> DataFrame:
        return codes.select(F.col("code").cast("double" if key != "i94port" else "string").alias(key), F.struct(*labels).alias(f"{key}_label"))

    named = countries.where(~F.col("country").contains(reports.EXCLUDED_COUNTRY_TEXT))
    rows = fact.select("cicid", "i94port", "i94cit", "i94res", "i94visa", "visatype", "visapost")
    for key, codes in (("i94port", listed(ports, "i94port", "city", "state")), ("i94cit", listed(named, "i94cit", "country")),
                       ("i94res", listed(named, "i94res", "country")), ("i94visa", listed(purposes, "i94visa", "purpose"))):
        rows = lookup(rows, codes, key, "left")

    def group(report: str, belongs: Column, label: Column, state: Column | None = None, purpose: Column | None = None) -> Column:
        nothing = F.lit(None).cast("string")
        return F.when(belongs, F.struct(F.lit(BY_TRAVELLERS.index(report)).alias("report"), (nothing if purpose is None else purpose).alias("purpose"),
                                        label.alias("label"), (nothing if state is None else state).alias("state")))

    port, purpose = F.col("i94port_label"), F.col("i94visa_label")
    groups = F.array_compact(F.array(
        group("top_destinations", port.isNotNull(), port["city"], port["state"]),
        group("top_destinations_by_purpose", purpose.isNotNull(), port["city"], port["state"], purpose["purpose"]),
        group("top_origin_countries", F.col("i94cit_label").isNotNull(), F.col("i94cit_label")["country"]),
        group("top_residence_countries", F.col("i94res_label").isNotNull(), F.col("i94res_label")["country"]),
        group("top_visa_posts", reports.issued_for(visa_types), F.col("visapost"))))
    counts = (rows.select("cicid", F.inline(groups)).groupBy("report", "purpose", "label", "state")
              .agg(F.count_distinct("cicid").alias("travelers")))
    return counts.withColumn("report", F.get(F.lit(list(BY_TRAVELLERS)), "report"))


def build_reports(fact: DataFrame, ports: DataFrame, countries: DataFrame, purposes: DataFrame, carriers: DataFrame,
                  k: int = 10, year: int = 2016) -> dict[str, DataFrame]:
    """Every report by name, with the columns of the single report of that name."""
    counts = materialize(count_records(fact, year), "report_record_counts")

    def series(name: str, *columns: str | Column) -> DataFrame:
        return counts.where(F.col("series") == name).select(*columns, "n")

    def per_month(name: str) -> DataFrame:
        return series(name, F.col(name).alias("month_num"), "i94visa")

    def all_purposes(months: DataFrame) -> DataFrame:
        return reports.named_months(months.groupBy("month_num").agg(F.sum("n").alias("travelers")))

    visa_types = top_k(series("visatype", "visatype").withColumnRenamed("n", "travelers"), "travelers", ["visatype"], k)
    with settings(fact.sparkSession, SMALL_PARTS):
        distinct = materialize(count_travellers(fact, ports, countries, purposes, [r["visatype"] for r in visa_types.collect()]),
                               "report_traveller_counts")

    def ranked(report: str, *labels: str) -> DataFrame:
        names = [F.col(old).alias(new) for old, new in zip(("label", "state"), labels)]
        order = top_k_ascending if report in SMALLEST_FIRST else top_k
        return order(distinct.where(F.col("report") == report).select(*names, "travelers"), "travelers", labels, k)

    by_purpose = distinct.where("report = 'top_destinations_by_purpose'").select("purpose", F.col("label").alias("city"), "state", "travelers")
    sexes = [F.coalesce(F.sum(F.when(F.col("gender") == code, F.col("n"))), F.lit(0)).alias(name) for code, name in (("M", "men"), ("F", "women"))]
    departures = per_month("departure_month").where("month_num IS NOT NULL")
    return {
        "top_destinations": ranked("top_destinations", "city", "state"),
        "top_destinations_by_purpose": top_k_per_group(by_purpose, ["purpose"], "travelers", ["city", "state"], k),
        "top_origin_countries": ranked("top_origin_countries", "country"),
        "top_residence_countries": ranked("top_residence_countries", "country"),
        "top_carriers": top_k_ascending(reports.top_carriers_from(series("airline", "airline"), carriers, k), "travelers", ["carrier"], k),
        "gender_by_purpose": reports.gender_by_purpose_from(series("gender", "gender", "i94visa").groupBy("i94visa").agg(*sexes), purposes),
        "top_visa_types": visa_types,
        "top_visa_posts": ranked("top_visa_posts", "visapost"),
        "arrivals_by_month": all_purposes(per_month("arrival_month")),
        "arrival_traffic_by_purpose": reports.traffic_from(per_month("arrival_month"), purposes),
        "departures_by_month": all_purposes(departures),
        "departure_traffic_by_purpose": reports.traffic_from(departures, purposes),
    }


def chart_bars(name: str, report: DataFrame) -> DataFrame:
    """A report's rows as bars: ``report``, ``purpose``, ``position``, ``label``, ``state`` and ``travelers``."""
    columns = report.columns
    purpose = F.col("purpose") if "purpose" in columns else F.lit(None).cast("string")
    state = F.col("state") if "state" in columns else F.lit(None).cast("string")
    if "men" in columns:
        bars = F.inline(F.array(*[F.struct(F.lit(place).alias("position"), F.lit(label).alias("label"), F.col(label).alias("travelers"))
                                  for place, label in enumerate(("men", "women"), 1)]))
        placed = report.select("purpose", bars)
    elif "month_num" in columns:
        placed = report.withColumn("position", F.col("month_num")).withColumn("label", F.col("month_name"))
    else:
        label = next(c for c in columns if c not in ("purpose", "state", "travelers"))
        order = order_keys("travelers", [c for c in (label, "state") if c in columns])
        if name in SMALLEST_FIRST:
            order = [F.col("travelers"), F.col(label).desc_nulls_first()]
        # A report has at most a few rows for each purpose.
        rank = F.row_number().over(Window.partitionBy(purpose).orderBy(*order))
        placed = report.withColumn("position", rank).withColumn("label", F.col(label))
    return placed.select(F.lit(name).alias("report"), purpose.alias("purpose"), "position", "label", state.alias("state"), "travelers")


def publish_reports(spark: SparkSession, root: str, out: str | None = None, k: int = 10, year: int = 2016) -> DataFrame:
    """Run all reports, write each as a table below ``out`` in place of its earlier copy, and return their chart bars."""
    out = out or fresh_work_path(spark, "reports")
    ports, countries, purposes, airlines = (read_table(spark, root, name) for name in ("ports", "countries", "visa_purposes", "airlines"))
    bars = None
    for name, report in build_reports(read_fact(spark, root), ports, countries, purposes, build_carrier(airlines), k, year).items():
        path = posixpath.join(out, name)
        write_parquet(report.coalesce(1), path)
        drawn = chart_bars(name, spark.read.parquet(path))
        bars = drawn if bars is None else bars.unionByName(drawn)
    return bars


def _bars_sql(name: str, text: str, label: str, purpose: str = "NULL", state: str = "NULL") -> str:
    order = ", ".join(["travelers DESC", f"{label} NULLS LAST", *([f"{state} NULLS LAST"] if state != "NULL" else [])])
    rank = f"row_number() OVER (PARTITION BY {purpose} ORDER BY {order})"
    if name in SMALLEST_FIRST:
        rank = f"count(*) OVER () + 1 - {rank}"
    if label == "month_name":
        rank = "month_num"
    return (f"SELECT '{name}' AS report, {purpose} AS purpose, CAST({rank} AS INTEGER) AS position, {label} AS label, {state} AS state, travelers "
            f"FROM ({text})")


PUBLISH_REPORTS_SQL = "\nUNION ALL ".join([
    _bars_sql("top_destinations", reports.TOP_DESTINATIONS_SQL, "city", state="state"),
    _bars_sql("top_destinations_by_purpose", reports.TOP_DESTINATIONS_BY_PURPOSE_SQL, "city", "purpose", "state"),
    _bars_sql("top_origin_countries", reports.TOP_ORIGIN_COUNTRIES_SQL, "country"),
    _bars_sql("top_residence_countries", reports.TOP_RESIDENCE_COUNTRIES_SQL, "country"),
    _bars_sql("top_carriers", reports.TOP_CARRIERS_SQL, "carrier"),
    f"SELECT 'gender_by_purpose', purpose, 1, 'men', NULL, men FROM ({reports.GENDER_BY_PURPOSE_SQL})",
    f"SELECT 'gender_by_purpose', purpose, 2, 'women', NULL, women FROM ({reports.GENDER_BY_PURPOSE_SQL})",
    _bars_sql("top_visa_types", reports.TOP_VISA_TYPES_SQL, "visatype"),
    _bars_sql("top_visa_posts", reports.TOP_VISA_POSTS_SQL, "visapost"),
    _bars_sql("arrivals_by_month", reports.ARRIVALS_BY_MONTH_SQL, "month_name"),
    _bars_sql("arrival_traffic_by_purpose", reports.ARRIVAL_TRAFFIC_BY_PURPOSE_SQL, "month_name", "purpose"),
    _bars_sql("departures_by_month", reports.DEPARTURES_BY_MONTH_SQL, "month_name"),
    _bars_sql("departure_traffic_by_purpose", reports.DEPARTURE_TRAFFIC_BY_PURPOSE_SQL, "month_name", "purpose"),
])
