"""Laws of the loading jobs: re-runs are idempotent, resumes never duplicate, merges are order-free."""

import os
import posixpath
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import lake
from starmart.sources.tables import arrival_batches, fact
from tests.compare import plan_text, rows_of_spark
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_load_fact_twice_replaces(spark):
    out = os.path.join(scratch(), "arrivals")
    first = Counter(rows_of_spark(lake.load_arrivals_fact(spark, SMALL, out)))
    second = Counter(rows_of_spark(lake.load_arrivals_fact(spark, SMALL, out)))
    assert first == second
    assert sum(first.values()) == sum(b.count() for b in arrival_batches(spark, SMALL))


def test_incremental_resume_and_rerun(spark):
    base = scratch()
    stage, fact_path, ledger = (posixpath.join(base, p) for p in ("stage", "fact", "ledger"))
    lake.stage_extracts(arrival_batches(spark, SMALL), stage)
    staged = lake.staged_batches(spark, stage)
    names = lake.staged_extract_names(staged)
    # A stop after the first three batches: only those are committed.
    for name in names[:3]:
        lake.load_batch(spark, staged.filter(F.col("extract_name") == name), name, fact_path, ledger)
    # A batch written but not yet recorded when the stop came is simply written again.
    lake.write_batch(lake.with_batch_keys(staged.filter(F.col("extract_name") == names[3])), names[3], fact_path)
    resumed = lake.load_incremental(spark, stage, fact_path, ledger)
    again = lake.load_incremental(spark, stage, fact_path, ledger)
    expected = fact(spark, SMALL).count()
    assert resumed.count() == expected and again.count() == expected
    per_batch = {(r.batch_year, r.batch_month): r["count"] for r in resumed.groupBy(*lake.BATCH_KEYS).count().collect()}
    assert len(per_batch) == len(names)
    assert len(lake.committed_batches(spark, ledger)) == len(names)


def test_upsert_incremental_equals_all_at_once_and_is_idempotent(spark):
    base = scratch()
    stage = posixpath.join(base, "stage")
    lake.stage_extracts(arrival_batches(spark, SMALL), stage)
    staged = lake.staged_batches(spark, stage)
    names = lake.staged_extract_names(staged)
    table = posixpath.join(base, "current")

    def held():
        return Counter(rows_of_spark(lake.read_current(spark, table)))

    for name in names:
        lake.merge_batch(spark, table, staged.filter(F.col("extract_name") == name))
    incremental = held()
    assert incremental == Counter(rows_of_spark(lake.latest_per_id(lake.with_batch_keys(staged))))
    for name in (names[-1], names[0]):
        lake.merge_batch(spark, table, staged.filter(F.col("extract_name") == name))
        assert held() == incremental
    ids = lake.read_current(spark, table)
    assert ids.count() == ids.select("cicid").distinct().count()
    expected_ids = fact(spark, SMALL).filter(F.col("cicid").isNotNull()).select("cicid").distinct().count()
    assert ids.count() == expected_ids


def test_upsert_keeps_latest_batch(spark):
    # Made-up records of two client ids delivered in several monthly files, and one without an id.
    rows = [(1.0, "A", "i94_jan16_sub.sas7bdat"), (1.0, "B", "i94_mar16_sub.sas7bdat"),
            (2.0, "C", "i94_feb16_sub.sas7bdat"), (None, "D", "i94_feb16_sub.sas7bdat")]
    df = spark.createDataFrame(rows, "cicid double, i94port string, source_file string")
    got = sorted((r.cicid, r.i94port, r.batch_month) for r in lake.latest_per_id(lake.with_batch_keys(df)).collect())
    assert got == [(1.0, "B", 3), (2.0, "C", 2)]


def test_merge_replaces_over_the_turn_of_the_year_and_leaves_other_months(spark):
    # Made-up records: a client id of December that January delivers again, and one of November.
    table = posixpath.join(scratch(), "current")

    def merge(name, rows):
        df = spark.createDataFrame([(*r, f"{name}.sas7bdat") for r in rows], "cicid double, i94port string, source_file string")
        lake.merge_batch(spark, table, df)
        return sorted((r.cicid, r.i94port, r.batch_year, r.batch_month) for r in lake.read_current(spark, table).collect())

    merge("i94_nov16_sub", [(2.0, "N")])
    november = os.listdir(posixpath.join(table, "batch_year=2016", "batch_month=11"))
    merge("i94_dec16_sub", [(1.0, "D")])
    latest = [(1.0, "J", 2017, 1), (2.0, "N", 2016, 11)]
    assert merge("i94_jan17_sub", [(1.0, "J")]) == latest
    assert merge("i94_dec16_sub", [(1.0, "D")]) == latest
    assert merge("i94_jan17_late", [(3.0, "L")]) == [*latest, (3.0, "L", 2017, 1)]
    assert os.listdir(posixpath.join(table, "batch_year=2016", "batch_month=11")) == november


def test_corrected_file_is_loaded_again(spark):
    # Made-up deliveries: January loses a repeated row, February stays, March arrives later.
    def delivery(*rows):
        return [spark.createDataFrame([(i, f"i94_{m}16_sub.sas7bdat") for i, m in rows], "cicid double, source_file string")
                .select("source_file", *[F.col(c) if c == "cicid" else F.lit(None).cast(t).alias(c) for c, t in schemas.FACT_FIELDS])]

    first = delivery((1.0, "jan"), (1.0, "jan"), (2.0, "feb"))
    second = delivery((1.0, "jan"), (2.0, "feb"), (3.0, "mar"))
    got = {r.source_file[4:7]: tuple(r)[1:] for r in lake.load_deliveries(spark, [first, second]).collect()}
    assert got == {"jan": (2, 1, True), "feb": (1, 1, False), "mar": (0, 1, True)}
    got = lake.load_deliveries(spark, [second, second]).collect()
    assert len(got) == 3 and not any(r.reloaded for r in got)


def test_publish_twice_and_validate_missing_table(spark):
    base = scratch()
    stage, published = posixpath.join(base, "stage"), posixpath.join(base, "published")
    lake.build_lake_tables(spark, SMALL, stage)
    first = {r.table_name: r.published_rows for r in lake.publish(spark, stage, published).collect()}
    second = {r.table_name: (r.staged_rows, r.published_rows) for r in lake.publish(spark, stage, published).collect()}
    assert all(s == p == first[t] for t, (s, p) in second.items())
    only_port = lake.publish(spark, stage, posixpath.join(base, "other"), ["port"]).collect()
    assert [r.table_name for r in only_port] == ["port"]
    samples = lake.sample_rows(spark, published).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in samples} == {t: min(5, first[t]) for t in first}
    checks = {r.table_name: r for r in lake.validate(spark, posixpath.join(base, "other")).collect()}
    assert checks["port"].ok and checks["port"].df_rows == first["port"]
    assert checks["arrivals"].df_rows is None and checks["arrivals"].ok is False


def test_adhoc_sql_uses_views_and_date_function(spark):
    base = scratch()
    stage, published = posixpath.join(base, "stage"), posixpath.join(base, "published")
    lake.build_lake_tables(spark, SMALL, stage)
    lake.publish(spark, stage, published)
    got = lake.run_sql(spark, published, "SELECT as_date(20454.0) AS d, as_date(CAST('NaN' AS DOUBLE)) AS n, "
                                         "(SELECT count(*) FROM port) AS ports").first()
    assert str(got.d) == "2016-01-01" and got.n is None and got.ports > 0
    df = lake.run_sql(spark, published, lake.ADHOC_EXAMPLE_SQL, {"year": 2016, "purpose": "Business"})
    assert set(df.columns) == {"month_num", "month_name", "travelers"}
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_read_table_accepts_both_layouts(spark):
    from starmart.sources.tables import read_table
    folder = scratch()
    spark.createDataFrame([(1,)], "a int").write.parquet(os.path.join(folder, "plain"))
    assert read_table(spark, folder, "plain").count() == 1
    assert read_table(spark, SMALL, "ports").count() > 0


def test_command_line_writes_a_job_result(spark):
    from starmart import cli
    jobs = cli.available_jobs()
    assert "top_destinations" in jobs and "batch_files" not in jobs
    out = os.path.join(scratch(), "visa_types")
    assert cli.main(["top_visa_types", SMALL, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    out = os.path.join(scratch(), "pleasure")
    assert cli.main(["top_destinations_by_purpose", SMALL, "--param", "purpose=Pleasure", "--param", "k=3",
                     "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.purpose for r in rows} == {"Pleasure"} and len(rows) == 3


def test_restaging_replaces_only_present_extracts(spark):
    stage = os.path.join(scratch(), "stage")
    batches = arrival_batches(spark, SMALL)
    lake.stage_extracts(batches, stage)
    first = Counter(rows_of_spark(lake.read_staged_extracts(spark, stage)))
    lake.stage_extracts(batches, stage)
    assert Counter(rows_of_spark(lake.read_staged_extracts(spark, stage))) == first
    june = [b for b in batches if "chk_valid" in b.columns]
    lake.stage_extracts(june, stage)
    assert Counter(rows_of_spark(lake.read_staged_extracts(spark, stage))) == first
    assert sum(first.values()) == sum(b.count() for b in batches)


def test_analyst_sql_over_published_lake_matches_jobs(spark):
    from starmart.plans import reports
    base = scratch()
    stage, published = posixpath.join(base, "stage"), posixpath.join(base, "published")
    lake.build_lake_tables(spark, SMALL, stage)
    lake.publish(spark, stage, published)
    jobs = {"top_destinations": reports.top_destinations, "arrivals_by_month": reports.arrivals_by_month,
            "top_visa_posts": reports.top_visa_posts, "gender_by_purpose": reports.gender_by_purpose}
    ordered = {"top_destinations", "arrivals_by_month", "top_visa_posts"}
    for name, job in jobs.items():
        sql_rows = rows_of_spark(lake.run_sql(spark, published, lake.ANALYST_SQL[name]))
        job_rows = rows_of_spark(job(spark, SMALL))
        if name in ordered:
            assert sql_rows == job_rows, name
        else:
            assert Counter(sql_rows) == Counter(job_rows), name


def test_merge_compares_only_ids_on_both_sides(spark, monkeypatch):
    compared, latest = [], lake.latest_per_id
    monkeypatch.setattr(lake, "latest_per_id", lambda rows: compared.append(rows.count()) or latest(rows))
    table = posixpath.join(scratch(), "current")
    for month, ids in (("jan", range(1, 6)), ("feb", range(5, 9))):
        batch = spark.createDataFrame([(float(i), f"i94_{month}16_sub.sas7bdat") for i in ids], "cicid double, source_file string")
        lake.merge_batch(spark, table, batch)
    assert compared == [5, 4, 2]
    assert sorted((r.cicid, r.batch_month) for r in lake.read_current(spark, table).collect()) == [(float(i), 1 if i < 5 else 2) for i in range(1, 9)]


def test_checksum_is_taken_while_a_batch_is_written(spark, monkeypatch):
    base = scratch()
    stage, fact_path, ledger = (posixpath.join(base, p) for p in ("stage", "fact", "ledger"))
    lake.stage_extracts(arrival_batches(spark, SMALL), stage)
    staged = lake.staged_batches(spark, stage)
    name = lake.staged_extract_names(staged)[0]
    batch = staged.filter(F.col("extract_name") == name)
    wanted = lake.batch_contents(batch).first()
    monkeypatch.setattr(lake, "batch_contents", None)
    assert lake.load_batch(spark, batch, name, fact_path, ledger) == wanted["rows"]
    assert lake.committed_batches(spark, ledger) == {name: wanted["content"]}


def test_duplicate_removal_reads_little_at_once(spark, monkeypatch):
    """Whole rows take far more memory than disk, so a task must not compare all rows of a large input split."""
    read_at_once, write = [], lake.write_parquet

    def watched(df, path):
        read_at_once.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        write(df, path)

    monkeypatch.setattr(lake, "write_parquet", watched)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    lake.dedupe_arrivals(spark, data_dir("sf0.001"))
    assert read_at_once == ["16m"]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_staging_reads_a_single_table_once_without_a_shuffle(spark, monkeypatch):
    """Each row goes to its extract's folder from the task that read it."""
    plans, write = [], lake.write_partitions

    def watched(df, path, partition_by):
        plans.append(plan_text(df))
        write(df, path, partition_by)

    monkeypatch.setattr(lake, "write_partitions", watched)
    records, stage = fact(spark, SMALL, with_source_file=True), scratch()
    lake.stage_extracts([records], stage)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert Counter(r[1:] for r in rows_of_spark(lake.read_staged_extracts(spark, stage))) == Counter(rows_of_spark(fact(spark, SMALL)))
