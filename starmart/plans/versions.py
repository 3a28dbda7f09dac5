"""Versions of the published lake: all ten tables change for readers at once, and earlier versions stay readable.

The data of a table lies in folders that are never changed once written.  A
version names the folders of each table, in one row of a small Parquet log.
That row is a single file, which appears whole or not at all: until it is
there, readers see the version before, and what a stopped publication wrote
is never seen.  Tables that a delivery does not touch keep their folders, and
a table that only grows gets one more, so a version costs no more space than
the delivery itself.  One publication runs at a time.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.plans import dimensions
from starmart.plans.lake import LAKE_COUNTS_SQL, RAW_TABLES
from starmart.plans.sqltext import FACT_WITH_FILE_SQL, batch_date_sql
from starmart.session import fresh_work_path
from starmart.sources.monthly import batch_months, read_month, write_monthly
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

LOG = "_versions"
LOG_SCHEMA = "entry int, version int, delivery string, latest_batch date, tables map<string, array<string>>"


def log_entries(spark: SparkSession, lake_root: str) -> list[Row]:
    """All publications and returns to earlier versions, oldest first (one small row for each delivery)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(posixpath.join(lake_root, LOG)).orderBy("entry").collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return []


def _append(spark: SparkSession, lake_root: str, entry: Row) -> None:
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(posixpath.join(lake_root, LOG))


def find_version(spark: SparkSession, lake_root: str, version: int | None = None) -> Row:
    """The log entry of ``version``, or of the current one."""
    entries = [e for e in log_entries(spark, lake_root) if version in (None, e["version"])]
    if not entries:
        raise ValueError(f"{lake_root} has no version {version}" if version else f"{lake_root} has no published version")
    return entries[-1]


def open_lake(spark: SparkSession, lake_root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version (the current one by default), by name.

    The version is looked up once, so the tables belong together even if
    another version is published while they are in use.
    """
    tables = find_version(spark, lake_root, version)["tables"]
    return {name: spark.read.parquet(*[posixpath.join(lake_root, name, folder) for folder in folders])
            for name, folders in tables.items()}


def register_version(spark: SparkSession, lake_root: str, version: int | None = None) -> None:
    """Expose all tables of one version to SQL under their names."""
    for name, table in open_lake(spark, lake_root, version).items():
        table.createOrReplaceTempView(name)


def publish_version(spark: SparkSession, lake_root: str, delivery: str, replaced: dict[str, DataFrame],
                    added: dict[str, DataFrame], latest_batch: dt.date | None = None) -> int:
    """Publish the next version: some tables replaced, rows added to others, the rest as they were.

    ``delivery`` names what is published.  If a version of that name exists,
    nothing is written and its number is returned, so a publication that
    stopped can be run again whether or not it had finished.
    """
    entries = log_entries(spark, lake_root)
    for entry in entries:
        if entry["delivery"] == delivery:
            return entry["version"]
    tables = dict(entries[-1]["tables"]) if entries else {}
    for changed, keeps in ((replaced, False), (added, True)):
        for name, rows in changed.items():
            folder = f"part-{uuid.uuid4().hex}"
            rows.write.parquet(posixpath.join(lake_root, name, folder))
            tables[name] = [*(tables.get(name, []) if keeps else []), folder]
    version = max((e["version"] for e in entries), default=0) + 1
    _append(spark, lake_root, Row(entry=len(entries) + 1, version=version, delivery=delivery, latest_batch=latest_batch, tables=tables))
    return version


def restore_version(spark: SparkSession, lake_root: str, version: int) -> None:
    """Make an earlier version current again; later versions stay readable by their number."""
    entry = find_version(spark, lake_root, version)
    _append(spark, lake_root, Row(**{**entry.asDict(), "entry": len(log_entries(spark, lake_root)) + 1}))


def version_contents(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per version and table: its latest batch, the rows stored for it, and whether readers get it by default.

    Every folder is counted once, however many versions share it.
    """
    entries = log_entries(spark, lake_root)
    versions = {e["version"]: e for e in entries}
    listed = spark.createDataFrame(
        [(v, name, e["latest_batch"], v == entries[-1]["version"], folder)
         for v, e in versions.items() for name, folders in e["tables"].items() for folder in folders],
        "version int, table_name string, latest_batch date, is_current boolean, folder string")
    counts = None
    for name in sorted({name for e in entries for name in e["tables"]}):
        folders = sorted({f for e in entries for f in e["tables"].get(name, [])})
        stored = spark.read.parquet(*[posixpath.join(lake_root, name, f) for f in folders])
        per_folder = stored.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder")).agg(F.count("*").alias("n"))
        counts = per_folder if counts is None else counts.unionByName(per_folder)
    return (listed.join(counts, "folder", "left").groupBy("version", "table_name", "latest_batch", "is_current")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
            .select("version", "table_name", "latest_batch", "rows", "is_current"))


def publish_lake_versions(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish a new version of the lake after each monthly delivery, and list what every version holds.

    Records from files whose name gives no month are delivered last.
    """
    lake_root = lake_root or fresh_work_path(spark, "versioned_lake")
    monthly = posixpath.join(fresh_work_path(spark, "versioned_lake_input"), "months")
    write_monthly(read_fact(spark, root, with_source_file=True), monthly)
    lists = {name: build(read_table(spark, root, RAW_TABLES[name])) for name, build in dimensions.BUILDS.items()}
    for month in batch_months(spark, monthly):
        # The code lists come with the first delivery and have not changed since.
        publish_version(spark, lake_root, f"arrivals of {month}", lists, {"arrivals": read_month(spark, monthly, month)}, month)
        lists = {}
    return version_contents(spark, lake_root)


PUBLISH_LAKE_VERSIONS_SQL = f"""
WITH batches AS (
  SELECT {batch_date_sql('source_file')} AS latest_batch, count(*) AS n FROM ({FACT_WITH_FILE_SQL}) GROUP BY 1),
versions AS (
  SELECT CAST(row_number() OVER by_month AS INTEGER) AS version, latest_batch, CAST(sum(n) OVER by_month AS BIGINT) AS arrivals
  FROM batches WINDOW by_month AS (ORDER BY latest_batch NULLS LAST))
SELECT version, table_name, latest_batch, CASE WHEN table_name = 'arrivals' THEN arrivals ELSE n END AS rows,
       version = (SELECT max(version) FROM versions) AS is_current
FROM versions, ({LAKE_COUNTS_SQL})
"""
