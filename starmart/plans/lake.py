"""Loading and publishing the lake: the arrival fact, staged monthly extracts, incremental and
merge loads, the ten-table refresh, publication, validation and ad hoc SQL over views.

Jobs that write take output folders as arguments.  When a folder is not
given, a new folder below the session's shared work folder is used (see
:func:`starmart.session.work_root`), so a run never mixes with another run's
files.  Every written table is read back from storage, which also cuts the
lineage of later steps.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart import schemas
from starmart.functions.dates import batch_month_from_file, batch_year_from_file, extract_name_from_file
from starmart.operators.quality import column_contents
from starmart.operators.transforms import conform_schema, drop_columns
from starmart.plans import dimensions
from starmart.plans.audits import audit_load_counts_of
from starmart.plans.sqltext import FACT_SQL, FACT_WITH_FILE_SQL, batch_month_sql, carrier_dim_sql
from starmart.session import fresh_work_path, settings
from starmart.sources import files
from starmart.sources.sinks import SMALL_SPLITS, materialize, publish_table, write_parquet, write_partitions
from starmart.sources.tables import arrival_batches, read_table

log = logging.getLogger(__name__)

BATCH_KEYS = ["batch_year", "batch_month"]
FACT_BY_BATCH_SCHEMA = StructType(list(schemas.FACT_SCHEMA.fields)
                                  + [StructField(k, IntegerType(), True) for k in BATCH_KEYS])
LEDGER_SCHEMA = "extract_name string, rows bigint, content decimal(38,0)"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else fresh_work_path(spark, name)


# ---------------------------------------------------------------- June batch, fact

def conform_june_batch_of(batch: DataFrame, template: StructType = schemas.RECORD_SCHEMA) -> DataFrame:
    """The drifted batch with exactly the template's columns in template order (missing ones NULL)."""
    return conform_schema(batch, template)


def conform_june_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair the drifted June batch to the template's columns and write it as Parquet."""
    template = read_table(spark, root, "arrivals").schema
    wanted = StructType([f for f in template.fields if f.name != schemas.SOURCE_FILE])
    path = _out(spark, out, "conformed_june")
    write_parquet(conform_june_batch_of(read_table(spark, root, "arrivals_jun"), wanted), path)
    return spark.read.parquet(path)


CONFORM_JUNE_BATCH_SQL = "SELECT " + ", ".join(
    'NULL::VARCHAR AS "occup"' if c == "occup" else f'"{c}"' for c in schemas.RECORD_COLUMNS) + " FROM arrivals_jun"


def build_arrivals(batches: Iterable[DataFrame]) -> DataFrame:
    """The fact: every batch conformed by column name to the 25 fact columns and stacked, repeats kept."""
    out = None
    for batch in batches:
        part = conform_schema(drop_columns(batch, schemas.SPARSE_COLUMNS), schemas.FACT_SCHEMA)
        out = part if out is None else out.unionByName(part)
    return out


def load_arrivals_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the arrival fact from all monthly batches and write it as the lake's fact table.

    Rows per batch and the running total are logged from one aggregate over the input.
    """
    batches = arrival_batches(spark, root)
    path = _out(spark, out, "arrivals")
    write_parquet(build_arrivals(batches), path)
    with_file = None
    for b in batches:
        part = b.select(schemas.SOURCE_FILE)
        with_file = part if with_file is None else with_file.unionByName(part)
    for row in audit_load_counts_of(with_file).collect():
        log.info("loaded %s: %d rows, %d in total", row.source_file, row.rows, row.cumulative_rows)
    return spark.read.parquet(path)


LOAD_ARRIVALS_FACT_SQL = FACT_SQL


def dedupe_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish a copy of the fact with whole-row duplicates removed (NULL equals NULL, NaN equals NaN)."""
    path = _out(spark, out, "arrivals_distinct")
    with settings(spark, SMALL_SPLITS):
        write_parquet(build_arrivals(arrival_batches(spark, root)).dropDuplicates(), path)
    return spark.read.parquet(path)


DEDUPE_ARRIVALS_SQL = f"SELECT DISTINCT * FROM ({FACT_SQL})"


# ---------------------------------------------------------------- staged extracts

def stage_extracts(batches: Iterable[DataFrame], stage_root: str) -> None:
    """Write each delivered file's rows to its own staged folder named by the extract name.

    Each delivered table is written with its own columns, partitioned by extract
    name: re-staging replaces exactly the extracts present.  An extract spread
    over several tables is staged whole.  Files without a usable name share one
    extract without a name.  Rows go to their folders straight from the tasks
    that read them, without a shuffle.
    """
    batches = list(batches)
    staged: set[str | None] = set()
    for batch in batches:
        named = drop_columns(batch, schemas.SPARSE_COLUMNS).withColumn("extract_name", extract_name_from_file(schemas.SOURCE_FILE))
        # Only several tables can share an extract; a single one, which may be costly to work out, is not read for its names.
        names = {row[0] for row in named.select("extract_name").distinct().collect()} if len(batches) > 1 else set()
        more = in_extracts(names & staged)
        write_partitions(named.where(~more), stage_root, ["extract_name"])
        if names & staged:
            named.where(more).write.mode("append").partitionBy("extract_name").parquet(stage_root)
        staged |= names


def in_extracts(names: Iterable[str | None]) -> Column:
    """Whether a row belongs to one of the extracts; None is the extract without a name."""
    names = list(names)
    listed = F.coalesce(F.col("extract_name").isin([n for n in names if n is not None]), F.lit(False))
    return listed | F.col("extract_name").isNull() if None in names else listed


def read_staged_extracts(spark: SparkSession, stage_root: str) -> DataFrame:
    """All staged extracts over the 25 fact columns plus extract_name."""
    schema = StructType(list(schemas.FACT_SCHEMA.fields)
                        + [StructField("extract_name", schemas.S, True)])
    return spark.read.schema(schema).parquet(stage_root).select("extract_name", *schemas.FACT_COLUMNS)


def stage_monthly_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extract each monthly batch into its own staged Parquet folder, dropping the three sparse columns."""
    path = _out(spark, out, "stage")
    stage_extracts(arrival_batches(spark, root), path)
    return read_staged_extracts(spark, path)


STAGE_MONTHLY_EXTRACTS_SQL = (
    f"SELECT regexp_extract(source_file, '^([^.]+)', 1) AS extract_name, "
    f"{', '.join(chr(34) + c + chr(34) for c in schemas.FACT_COLUMNS)} FROM ({FACT_WITH_FILE_SQL})")


# ---------------------------------------------------------------- incremental load

STAGED_SCHEMA = StructType(list(schemas.FACT_SCHEMA.fields)
                           + [StructField(schemas.SOURCE_FILE, schemas.S, True),
                              StructField("extract_name", schemas.S, True)])


def staged_batches(spark: SparkSession, stage_root: str) -> DataFrame:
    """Staged extracts with the fact columns, the delivered file name and the extract name (the partition)."""
    return spark.read.schema(STAGED_SCHEMA).parquet(stage_root)


def staged_extract_names(staged: DataFrame) -> list[str]:
    """Extract names in batch-month order (one row per batch, small enough for the driver)."""
    rows = (staged.select("extract_name").distinct()
            .select("extract_name", batch_year_from_file("extract_name").alias("y"),
                    batch_month_from_file("extract_name").alias("m"))
            .orderBy(F.col("y").asc_nulls_last(), F.col("m").asc_nulls_last(), "extract_name").collect())
    return [r[0] for r in rows]


def with_batch_keys(batch: DataFrame) -> DataFrame:
    """A batch conformed to the fact columns, with batch year and month from its file name."""
    fields = schemas.FACT_FIELDS + [(schemas.SOURCE_FILE, schemas.S)]
    conformed = conform_schema(batch, schemas.struct(fields))
    return (conformed.withColumn("batch_year", batch_year_from_file(schemas.SOURCE_FILE))
            .withColumn("batch_month", batch_month_from_file(schemas.SOURCE_FILE)))


def batch_contents(records: DataFrame) -> DataFrame:
    """Per extract: its rows and a checksum of its content that does not depend on their order.

    The checksum adds one hash per row, so repeated rows count; which columns
    are NULL is part of the hash.
    """
    return records.groupBy("extract_name").agg(*content_sums())


def content_sums() -> list[Column]:
    """The aggregates of :func:`batch_contents`: ``rows`` and ``content``."""
    columns = [*schemas.FACT_COLUMNS, schemas.SOURCE_FILE]
    row_hash = F.xxhash64(F.array(*[F.col(c).isNull() for c in columns]), *columns)
    return [F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(28,0)")).alias("content")]


def committed_batches(spark: SparkSession, ledger_path: str) -> dict[str, object]:
    """Extract names committed to the fact, each with the checksum of the content loaded (one row per batch)."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return {}
        raise
    return {r["extract_name"]: r["content"] for r in ledger.collect()}


def write_batch(keyed: DataFrame, extract_name: str, fact_path: str) -> None:
    """Write one batch (with its batch keys) as its own partition of the fact, in place of any earlier copy of it."""
    write_partitions(keyed.withColumn("extract_name", F.lit(extract_name).cast("string")), fact_path, [*BATCH_KEYS, "extract_name"])


def load_batch(spark: SparkSession, batch: DataFrame, extract_name: str, fact_path: str, ledger_path: str) -> int:
    """Replace one batch's partition of the fact, then record the batch and its content as committed.

    The partition write replaces only that batch's partition, so a stop before
    the ledger entry simply reloads the same rows on restart.  The extract name
    is part of the partition, so several files of one month keep their rows.
    The checksum is taken while the rows are written, so they are read once.
    """
    written = Observation()
    write_batch(with_batch_keys(batch.observe(written, *content_sums())), extract_name, fact_path)
    rows, content = written.get["rows"], written.get["content"]
    if rows:
        write_partitions(spark.createDataFrame([(extract_name, rows, content)], LEDGER_SCHEMA), ledger_path, ["extract_name"])
    return rows


def load_changed(spark: SparkSession, stage_root: str, fact_path: str, ledger_path: str) -> list[str]:
    """Load every staged batch that is new or whose content has changed, one at a time in month order.

    Returns the extract names loaded.  Each batch is read through a filter on
    the extract-name partition, so only that batch's files are scanned.
    """
    staged = staged_batches(spark, stage_root)
    done = committed_batches(spark, ledger_path)
    # Only batches loaded before need a look at their content.
    again = staged.filter(in_extracts(done))
    same = {r["extract_name"] for r in batch_contents(again).collect() if r["content"] == done[r["extract_name"]]}
    loaded = [name for name in staged_extract_names(staged) if name not in same]
    for name in loaded:
        rows = load_batch(spark, staged.filter(in_extracts([name])), name, fact_path, ledger_path)
        log.info("committed batch %s with %d rows", name, rows)
    return loaded


def load_incremental(spark: SparkSession, stage_root: str, fact_path: str, ledger_path: str) -> DataFrame:
    """Load the new and the corrected staged batches, then read the fact."""
    load_changed(spark, stage_root, fact_path, ledger_path)
    return spark.read.schema(FACT_BY_BATCH_SCHEMA).parquet(fact_path).select(*FACT_BY_BATCH_SCHEMA.names)


def load_deliveries(spark: SparkSession, deliveries: Iterable[list[DataFrame]], out: str | None = None) -> DataFrame:
    """Load successive deliveries of monthly files, in which later ones may correct files sent before.

    One row per delivered file: its rows in the fact after the first delivery
    and at the end, and whether a later delivery had it loaded again.
    """
    path = _out(spark, out, "deliveries")
    stage_root, fact_path, ledger_path = (posixpath.join(path, part) for part in ("stage", "fact", "_committed"))
    held, reloaded = [], set()
    for batches in deliveries:
        stage_extracts(batches, stage_root)
        loaded = load_changed(spark, stage_root, fact_path, ledger_path)
        reloaded.update(loaded if held else [])
        loaded_files = spark.read.schema(f"{schemas.SOURCE_FILE} string").parquet(fact_path)
        held.append(materialize(loaded_files.groupBy(schemas.SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows")), "file_rows"))
    first = held[0].select(F.col(schemas.SOURCE_FILE).alias("first_file"), F.col("rows").alias("first_rows"))
    final = held[-1].withColumn("extract_name", extract_name_from_file(schemas.SOURCE_FILE))
    return final.join(first, F.col(schemas.SOURCE_FILE).eqNullSafe(F.col("first_file")), "left").select(
        schemas.SOURCE_FILE, F.coalesce("first_rows", F.lit(0)).alias("first_rows"), F.col("rows").alias("final_rows"),
        in_extracts(reloaded).alias("reloaded"))


def load_arrivals_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load monthly batches one at a time into a fact partitioned by batch year and month."""
    path = _out(spark, out, "arrivals_by_batch")
    stage_root = posixpath.join(path, "stage")
    stage_extracts(arrival_batches(spark, root), stage_root)
    return load_incremental(spark, stage_root, posixpath.join(path, "fact"), posixpath.join(path, "_committed"))


LOAD_ARRIVALS_INCREMENTAL_SQL = (
    f"SELECT {', '.join(chr(34) + c + chr(34) for c in schemas.FACT_COLUMNS)}, "
    "CAST(2000 + CAST(regexp_extract(source_file, '^([^_]*)_([A-Za-z]{3})([0-9]{2})', 3) AS INTEGER) AS INTEGER) "
    f"AS batch_year, CAST({batch_month_sql('source_file')} AS INTEGER) AS batch_month FROM ({FACT_WITH_FILE_SQL})")


# ---------------------------------------------------------------- merge into current state

def latest_per_id(records: DataFrame) -> DataFrame:
    """One row per non-NULL cicid from its latest batch (by year, then month).

    The pick is a maximum over (batch year, batch month, all fact columns),
    which is associative: merging batches one at a time or all at once gives
    the same row, re-merging a batch changes nothing, and partial aggregation
    in each task collapses a hot id before the shuffle.
    """
    payload = F.struct(*BATCH_KEYS, *schemas.FACT_COLUMNS)
    best = (records.filter(F.col("cicid").isNotNull())
            .groupBy(F.col("cicid").alias("__id")).agg(F.max(payload).alias("r")))
    return best.select(*[F.col("r")[c].alias(c) for c in [*schemas.FACT_COLUMNS, *BATCH_KEYS]])


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-state table: one row per client id, with the year and month of the batch it comes from."""
    return spark.read.schema(FACT_BY_BATCH_SCHEMA).parquet(table_path).filter(F.col("cicid").isNotNull())


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge one batch into the current-state table at ``table_path``, which is created if missing.

    The table is partitioned by the batch that each row comes from.  A merge
    rewrites the batch's own partition and those that hold one of its ids,
    mostly the month before, and leaves the others as they are.  If it stops
    half-way, merging the batch again completes it.
    """
    new = materialize(latest_per_id(with_batch_keys(batch)), "latest_of_batch")
    keys = new.select(*BATCH_KEYS)
    merged = new
    try:
        current = read_current(spark, table_path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        current = None
    if current is not None:
        returned = materialize(current.select("cicid", *BATCH_KEYS).join(new.select("cicid"), "cicid", "left_semi"), "returned_ids")
        keys = keys.unionByName(returned.select(*BATCH_KEYS))
    touched = keys.distinct().collect()
    if not touched:
        return
    if current is not None:
        held = reduce(lambda a, b: a | b, [F.col("batch_year").eqNullSafe(F.lit(year)) & F.col("batch_month").eqNullSafe(F.lit(month))
                                           for year, month in touched])
        # Only ids on both sides need comparing; all other rows stay as they are.
        rows, ids = current.filter(held).unionByName(new), returned.select("cicid")
        merged = rows.join(ids, "cicid", "left_anti").unionByName(latest_per_id(rows.join(ids, "cicid", "left_semi")))
    # A row without an id stands in every rewritten partition: one that loses all its ids is then replaced too.
    marks = spark.createDataFrame(touched, "batch_year int, batch_month int")
    write_partitions(merged.unionByName(marks, allowMissingColumns=True).hint("rebalance", *BATCH_KEYS), table_path, BATCH_KEYS)


def upsert_arrival_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the monthly deliveries, in month order, into a current-state table with one row per client id."""
    path = _out(spark, out, "current_state")
    stage_root, table = posixpath.join(path, "stage"), posixpath.join(path, "current")
    stage_extracts(arrival_batches(spark, root), stage_root)
    staged = staged_batches(spark, stage_root)
    for name in staged_extract_names(staged):
        merge_batch(spark, table, staged.filter(in_extracts([name])))
    return read_current(spark, table).select(*schemas.FACT_COLUMNS, "batch_month")


# ---------------------------------------------------------------- lake refresh, publication, validation

# The raw input table of each dimension.
RAW_TABLES = {"port": "ports", "country": "countries", "purpose": "visa_purposes", "carrier": "airlines",
              "entry_mode": "entry_modes", "addr_state": "addr_states", "city_demographics": "city_demographics",
              "airport": "airports", "weather": "weather_obs"}

def write_lake_tables(batches: Iterable[DataFrame], raw: dict[str, DataFrame], stage_root: str) -> dict[str, str]:
    """Build the ten lake tables from raw arrival batches and dimension lists and write them, replacing old copies.

    ``raw`` holds the delivered list of each dimension under its lake table's name.
    """
    paths = {name: posixpath.join(stage_root, name) for name in schemas.LAKE_TABLES}
    write_parquet(build_arrivals(batches), paths["arrivals"])
    for name, build in dimensions.BUILDS.items():
        write_parquet(build(raw[name]), paths[name])
    return paths


def build_lake_tables(spark: SparkSession, root: str, stage_root: str) -> dict[str, str]:
    """Write the ten lake tables from the raw input tables to ``stage_root``, replacing old copies."""
    raw = {name: read_table(spark, root, table) for name, table in RAW_TABLES.items()}
    return write_lake_tables(arrival_batches(spark, root), raw, stage_root)


def refresh_from_files(spark: SparkSession, delivered: str, stage_root: str | None = None,
                       published_root: str | None = None) -> DataFrame:
    """Take a folder of delivered files to the published lake, its views included, and report what each column holds.

    ``delivered`` holds ``arrivals`` (Parquet batches, drifted layouts allowed),
    the CSV lists ``carrier``, ``airport``, ``weather`` and ``city_demographics``,
    and the JSON lists ``port``, ``country``, ``purpose``, ``entry_mode`` and
    ``addr_state``; each is a file or a folder of files.
    """
    base = fresh_work_path(spark, "lake") if stage_root is None or published_root is None else None
    stage_root = stage_root or posixpath.join(base, "stage")
    published_root = published_root or posixpath.join(base, "published")
    raw = {name: read(spark, posixpath.join(delivered, name)) for name, read in dimensions.FILE_READERS.items()}
    write_lake_tables([files.read_monthly_batches(spark, posixpath.join(delivered, "arrivals"))], raw, stage_root)
    publish(spark, stage_root, published_root)
    register_views(spark, published_root)
    return column_contents({name: spark.table(name) for name in schemas.LAKE_TABLES})


def publish(spark: SparkSession, stage_root: str, published_root: str,
            tables: Iterable[str] | None = None) -> DataFrame:
    """Copy staged tables (all, or the named ones) to the published root, each replaced as a whole."""
    chosen = list(tables) if tables is not None else list(schemas.LAKE_TABLES)
    out = None
    for name in chosen:
        staged = spark.read.parquet(posixpath.join(stage_root, name))
        published = publish_table(spark, posixpath.join(stage_root, name), posixpath.join(published_root, name))
        counts = spark.createDataFrame([(name, staged.count(), published.count())],
                                       "table_name string, staged_rows bigint, published_rows bigint")
        out = counts if out is None else out.unionByName(counts)
    return out


def register_views(spark: SparkSession, lake_root: str, tables: Iterable[str] = schemas.LAKE_TABLES) -> list[str]:
    """Expose each published table to SQL under its own name; returns the names registered."""
    names = []
    for name in tables:
        try:
            spark.read.parquet(posixpath.join(lake_root, name)).createOrReplaceTempView(name)
            names.append(name)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
                raise
            log.warning("table %s not registered: %s", name, error)
    return names


def register_functions(spark: SparkSession) -> None:
    """Make the SAS day-number conversion callable from SQL as ``as_date(day_number)``."""
    from starmart.functions.dates import MAX_SAS_DAY, MIN_SAS_DAY
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION as_date(d DOUBLE) RETURNS DATE
        RETURN CASE WHEN NOT isnan(d) AND d >= {MIN_SAS_DAY} AND d < {MAX_SAS_DAY + 1}
                    THEN date_add(DATE'1960-01-01', CAST(floor(d) AS INT)) END""")


def validate(spark: SparkSession, lake_root: str, tables: Iterable[str] = schemas.LAKE_TABLES,
             samples: int = 5) -> DataFrame:
    """Per table: rows counted through the DataFrame and through its SQL view, and whether they agree.

    A table that cannot be read gives NULL counts and ok false; the others are
    still checked.  ``samples`` rows of each readable table are logged for a reader.
    """
    registered = set(register_views(spark, lake_root, tables))
    rows = []
    for name in tables:
        if name not in registered:
            rows.append((name, None, None, False))
            continue
        df = spark.read.parquet(posixpath.join(lake_root, name))
        df_rows = df.count()
        view_rows = spark.sql(f"SELECT count(*) AS n FROM `{name}`").first()[0]
        for sample in df.limit(samples).collect():
            log.info("%s sample: %s", name, sample)
        rows.append((name, df_rows, view_rows, df_rows == view_rows))
    return spark.createDataFrame(rows, "table_name string, df_rows bigint, view_rows bigint, ok boolean")


def sample_rows(spark: SparkSession, lake_root: str, tables: Iterable[str] = schemas.LAKE_TABLES,
                n: int = 5) -> DataFrame:
    """``n`` rows of each readable published table, as (table_name, row as JSON) for a reader."""
    out = None
    for name in register_views(spark, lake_root, tables):
        df = spark.read.parquet(posixpath.join(lake_root, name))
        part = df.limit(n).select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "table_name string, row string")
    return out


def build_lake(spark: SparkSession, root: str, stage_root: str | None = None,
               published_root: str | None = None) -> DataFrame:
    """Full refresh of the ten lake tables, publication, and the validation counts of the published copy."""
    base = fresh_work_path(spark, "lake") if stage_root is None or published_root is None else None
    stage_root = stage_root or posixpath.join(base, "stage")
    published_root = published_root or posixpath.join(base, "published")
    build_lake_tables(spark, root, stage_root)
    publish(spark, stage_root, published_root)
    return validate(spark, published_root)


def publish_tables(spark: SparkSession, root: str, table: str | None = None,
                   stage_root: str | None = None, published_root: str | None = None) -> DataFrame:
    """Build the staged lake (when no staged root is given) and publish all tables or the named one."""
    base = fresh_work_path(spark, "lake")
    if stage_root is None:
        stage_root = posixpath.join(base, "stage")
        build_lake_tables(spark, root, stage_root)
    published_root = published_root or posixpath.join(base, "published")
    return publish(spark, stage_root, published_root, [table] if table else None)


def validate_lake(spark: SparkSession, root: str, published_root: str | None = None) -> DataFrame:
    """Row counts of the ten published tables through the DataFrame and through SQL views."""
    if published_root is None:
        base = fresh_work_path(spark, "lake")
        stage_root, published_root = posixpath.join(base, "stage"), posixpath.join(base, "published")
        build_lake_tables(spark, root, stage_root)
        publish(spark, stage_root, published_root)
    return validate(spark, published_root)


# Example analyst query: departures per month of 2016 for business travellers,
# with a CTE, an IN subquery and the as_date function.
ADHOC_EXAMPLE_SQL = """
WITH dated AS (
  SELECT cicid, i94visa, as_date(arrdate) AS arrival, as_date(depdate) AS departure FROM arrivals
  WHERE depdate IS NOT NULL)
SELECT month(departure) AS month_num, date_format(departure, 'MMM') AS month_name, count(cicid) AS travelers
FROM dated
WHERE year(arrival) = :year AND year(departure) = :year
  AND i94visa IN (SELECT code FROM purpose WHERE purpose = :purpose)
GROUP BY 1, 2 ORDER BY 1
"""


# Analyst questions written as SQL over the published lake's views, in Spark's dialect.
ANALYST_SQL = {
    # Top destinations by distinct travellers, through the port list.
    "top_destinations": """
        SELECT p.city, p.state, count(DISTINCT a.cicid) AS travelers
        FROM arrivals a JOIN port p ON a.i94port = p.code
        GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 10""",
    # Arrival records per calendar month, all years together.
    "arrivals_by_month": """
        SELECT month(as_date(arrdate)) AS month_num, date_format(any_value(as_date(arrdate)), 'MMM') AS month_name,
               count(cicid) AS travelers
        FROM arrivals GROUP BY 1 ORDER BY 1 NULLS LAST""",
    # Posts issuing visas to most distinct travellers, among the ten most used visa types.
    "top_visa_posts": """
        SELECT visapost, count(DISTINCT cicid) AS travelers FROM arrivals
        WHERE visatype IN (SELECT visatype FROM arrivals GROUP BY visatype
                           ORDER BY count(cicid) DESC, visatype ASC NULLS LAST LIMIT 10)
          AND visapost IS NOT NULL AND visapost <> 'null'
        GROUP BY visapost ORDER BY 2 DESC, 1 LIMIT 10""",
    # Men and women records per purpose.
    "gender_by_purpose": """
        SELECT p.purpose, count(CASE WHEN a.gender = 'M' THEN a.cicid END) AS men,
               count(CASE WHEN a.gender = 'F' THEN a.cicid END) AS women
        FROM purpose p LEFT JOIN arrivals a ON a.i94visa = p.code GROUP BY p.purpose""",
}


def run_sql(spark: SparkSession, lake_root: str, text: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL over views of the published lake tables, with ``as_date`` available."""
    register_views(spark, lake_root)
    register_functions(spark)
    return spark.sql(text, args=args or {})


def adhoc_sql_over_lake(spark: SparkSession, root: str, text: str = ADHOC_EXAMPLE_SQL,
                        args: dict | None = None, published_root: str | None = None) -> DataFrame:
    """Run ad hoc SQL with CTEs, subqueries and the SAS-date function over views of the published lake."""
    if published_root is None:
        base = fresh_work_path(spark, "lake")
        stage_root, published_root = posixpath.join(base, "stage"), posixpath.join(base, "published")
        build_lake_tables(spark, root, stage_root)
        publish(spark, stage_root, published_root)
    return run_sql(spark, published_root, text, args or {"year": 2016, "purpose": "Business"})


# Row counts each lake table must have, from the raw inputs.
LAKE_COUNTS_SQL = f"""
SELECT 'arrivals' AS table_name, (SELECT count(*) FROM ({FACT_SQL})) AS n
UNION ALL SELECT 'port', (SELECT count(*) FROM ports)
UNION ALL SELECT 'country', (SELECT count(*) FROM countries)
UNION ALL SELECT 'purpose', (SELECT count(*) FROM visa_purposes)
UNION ALL SELECT 'carrier', (SELECT count(*) FROM ({carrier_dim_sql()}))
UNION ALL SELECT 'entry_mode', (SELECT count(*) FROM entry_modes)
UNION ALL SELECT 'addr_state', (SELECT count(*) FROM addr_states)
UNION ALL SELECT 'city_demographics', (SELECT count(*) FROM city_demographics)
UNION ALL SELECT 'airport', (SELECT count(*) FROM airports)
UNION ALL SELECT 'weather', (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_obs WHERE country = 'United States'))
"""

BUILD_LAKE_SQL = f"SELECT table_name, n AS df_rows, n AS view_rows, true AS ok FROM ({LAKE_COUNTS_SQL})"
VALIDATE_LAKE_SQL = BUILD_LAKE_SQL
PUBLISH_TABLES_SQL = f"SELECT table_name, n AS staged_rows, n AS published_rows FROM ({LAKE_COUNTS_SQL})"
