"""Jobs over made-up rows where one port and one client id hold a third of all rows, against brute force."""

import math
import random
from collections import Counter, defaultdict

from starmart import schemas
from starmart.operators import quality
from starmart.plans import analytics, audits, lake, reports

MONTHS = ["jan", "feb", "mar", "apr"]


def made_up_fact(spark, n=3000, seed=7):
    # Invented arrival rows: a hot port, a hot client id, repeats, NULL and NaN values.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        port = "HOT" if hot else rnd.choice(["P1", "P2", "P3", None])
        cicid = 1.0 if (hot and i % 2 == 0) else float(rnd.randint(2, 400))
        if i % 97 == 0:
            cicid = None
        arr = rnd.choice([20454.0, 20480.5, 20520.0, float("nan"), None])
        month = rnd.choice(MONTHS)
        row = {c: None for c in schemas.FACT_COLUMNS}
        row.update(cicid=cicid, i94port=port, arrdate=arr, i94visa=rnd.choice([1.0, 2.0, 3.0, 9.0]),
                   gender=rnd.choice(["M", "F", None]), visatype=rnd.choice(["B1", "B2", "F1"]))
        rows.append(tuple(row[c] for c in schemas.FACT_COLUMNS) + (f"i94_{month}16_sub.sas7bdat",))
    rows += rows[:50]
    schema = schemas.struct(schemas.FACT_FIELDS + [(schemas.SOURCE_FILE, schemas.S)])
    return spark.createDataFrame(rows, schema), rows


def sas_month(d):
    if d is None or math.isnan(d):
        return None
    import datetime as dt
    return (dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(d))).month


def test_distinct_destinations_with_hot_port(spark):
    df, rows = made_up_fact(spark)
    ports = spark.createDataFrame([("HOT", "HOTCITY", "HS"), ("P1", "ONE", "S1"), ("P1", "ONE", "S1"),
                                   ("P2", "TWO", None)], "code string, city string, state string")
    got = {(r.city, r.state): r.travelers for r in reports.top_destinations_of(df, ports, 10).collect()}
    city = {"HOT": ("HOTCITY", "HS"), "P1": ("ONE", "S1"), "P2": ("TWO", None)}
    ids = defaultdict(set)
    for r in rows:
        port, cicid = r[schemas.FACT_COLUMNS.index("i94port")], r[0]
        if port in city and cicid is not None:
            ids[city[port]].add(cicid)
    assert got == {k: len(v) for k, v in ids.items()}


def test_monthly_port_traffic_with_hot_id(spark):
    df, rows = made_up_fact(spark)
    got = {(r.i94port, r.arrival_month): (r.travelers, r.records)
           for r in analytics.port_monthly_traffic_of(df.drop(schemas.SOURCE_FILE)).collect()}
    ids, recs = defaultdict(set), Counter()
    for r in rows:
        key = (r[schemas.FACT_COLUMNS.index("i94port")], sas_month(r[schemas.FACT_COLUMNS.index("arrdate")]))
        recs[key] += 0
        if r[0] is not None:
            ids[key].add(r[0])
            recs[key] += 1
    assert got == {k: (len(ids[k]), recs[k]) for k in recs}


def test_latest_row_and_redeliveries_with_hot_id(spark):
    df, rows = made_up_fact(spark)
    latest = {r.cicid: r.batch_month for r in lake.latest_per_id(lake.with_batch_keys(df)).collect()}
    files, months, counts = defaultdict(set), defaultdict(int), Counter()
    for r in rows:
        if r[0] is None:
            continue
        month = MONTHS.index(r[-1][4:7]) + 1
        files[r[0]].add(r[-1])
        months[r[0]] = max(months[r[0]], month)
        counts[r[0]] += 1
    assert latest == dict(months)
    redelivered = {r.cicid: (r.batches, r.last_batch_month, r.rows)
                   for r in audits.redelivered_records_of(df).collect()}
    assert redelivered == {c: (len(f), months[c], counts[c]) for c, f in files.items() if len(f) >= 2}


def test_duplicate_audit_with_hot_copies(spark):
    df, rows = made_up_fact(spark)
    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    audit = quality.audit_duplicate_rows(df).first()
    assert (audit.rows_before, audit.rows_after) == (len(rows), len({key(r) for r in rows}))
