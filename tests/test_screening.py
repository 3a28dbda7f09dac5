"""Screening splits the records in two and loses none."""

from starmart import schemas
from starmart.plans import screening
from starmart.sources.tables import fact
from tests.compare import rows_of_spark


def test_accepted_and_quarantined_records_are_all_records(spark, odd_root, tmp_path):
    screening.screen_arrivals(spark, odd_root, str(tmp_path))
    parts = [spark.read.parquet(str(tmp_path / name)).select(*schemas.FACT_COLUMNS) for name in ("accepted", "quarantine")]
    assert all(part.count() > 0 for part in parts)
    assert sorted(map(repr, rows_of_spark(parts[0].unionByName(parts[1])))) == sorted(map(repr, rows_of_spark(fact(spark, odd_root))))
