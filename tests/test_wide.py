"""The wide table: every fact row once, and the same labels as SQL, also on irregular rows."""

from starmart import schemas
from starmart.plans.wide import ENRICHED_ARRIVALS_SQL, enriched_arrivals, enriched_arrivals_of
from tests.compare import assert_same_rows, plan_text, rows_of_duck, rows_of_spark


def test_matches_sql(spark, duck, root, odd_duck, odd_root):
    for con, folder in ((duck, root), (odd_duck, odd_root)):
        assert_same_rows(rows_of_spark(enriched_arrivals(spark, folder)), rows_of_duck(con, ENRICHED_ARRIVALS_SQL))


def test_shared_codes_never_multiply_rows(spark):
    # Made-up lists in which every code occurs twice.
    make = lambda rows, names: spark.createDataFrame(rows, names)
    fact = make([tuple({"cicid": float(i), "i94port": "NYC", "i94cit": 1.0, "i94addr": addr, "airline": "XX"}.get(c)
                       for c in schemas.FACT_COLUMNS) for i, addr in enumerate(["NY", "zz", None])], schemas.FACT_SCHEMA)
    wide = enriched_arrivals_of(
        fact, make([("NYC", "NEW YORK", "NY"), ("NYC", "NEWARK", "NJ")], "code string, city string, state string"),
        make([(1, "B"), (1, "A")], "code long, country string"), make([("NY", "New York"), ("NY", "New York"), ("99", "Other")],
                                                                      "statecode string, statename string"),
        make([], "code long, purpose string"), make([], "mode long, modetype string"),
        make([("XX", "Two"), ("XX", "One"), ("XX", "Two")], "code string, carrier string"))
    rows = sorted(wide.collect(), key=lambda r: r["cicid"])
    assert [(r["port_city"], r["port_state"], r["origin_country"], r["stay_state"], r["purpose"], r["carriers"]) for r in rows] == [
        ("NEW YORK", "NY", "A", state, None, ["One", "Two"]) for state in ("New York", "Other", None)]
    assert "SortMergeJoin" not in plan_text(wide)
