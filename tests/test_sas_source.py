"""The SAS data source reads transport files written by the test, one task per file.

Only the XPORT format can be written here; reading ``.sas7bdat`` goes through
the same code path in pandas but is not exercised by a file of our own.
"""

import os
import tempfile

import pandas as pd

from starmart import schemas
from starmart.sources.sas import read_sas_batches
from tests.xport import write_xport

COLUMNS = [("CICID", "num", 8), ("I94PORT", "char", 3), ("ARRDATE", "num", 8), ("DEPDATE", "num", 8),
           ("GENDER", "char", 1), ("ADMNUM", "num", 8)]


def test_xport_rows_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up arrival records: a missing departure, a blank gender and an id above 32 bits.
    jan = [(1.0, "NYC", 20454.0, 20460.0, "M", 55000000001.0), (2.0, "LAX", 20455.0, None, " ", 55000000002.0)]
    feb = [(3.0, "SFO", 20490.5, 20500.0, "F", 55000000003.0)]
    write_xport(os.path.join(folder, "i94_jan16_sub.xpt"), COLUMNS, jan)
    write_xport(os.path.join(folder, "i94_feb16_sub.xpt"), COLUMNS, feb)
    check = pd.read_sas(os.path.join(folder, "i94_jan16_sub.xpt"), format="xport")
    assert list(check["CICID"]) == [1.0, 2.0]
    df = read_sas_batches(spark, os.path.join(folder, "*.xpt"))
    assert df.rdd.getNumPartitions() == 2
    rows = sorted((r.cicid, r.i94port, r.arrdate, r.depdate, r.gender, r.admnum, r.occup, r.source_file)
                  for r in df.collect())
    assert rows == [(1.0, "NYC", 20454.0, 20460.0, "M", 55000000001.0, None, "i94_jan16_sub.xpt"),
                    (2.0, "LAX", 20455.0, None, None, 55000000002.0, None, "i94_jan16_sub.xpt"),
                    (3.0, "SFO", 20490.5, 20500.0, "F", 55000000003.0, None, "i94_feb16_sub.xpt")]
    assert df.schema == schemas.BATCH_SCHEMA


def test_sas_files_through_binary_reader(spark):
    from starmart.sources.sas import read_sas_files
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up arrival records, as in the test above.
    write_xport(os.path.join(folder, "i94_mar16_sub.xpt"), COLUMNS,
                [(7.0, "BOS", 20520.0, None, "F", 55000000007.0), (8.0, "   ", 20521.0, 20530.0, None, 1.0)])
    df = read_sas_files(spark, folder)
    rows = sorted((r.cicid, r.i94port, r.depdate, r.gender, r.admnum, r.source_file) for r in df.collect())
    assert rows == [(7.0, "BOS", None, "F", 55000000007.0, "i94_mar16_sub.xpt"),
                    (8.0, None, 20530.0, None, 1.0, "i94_mar16_sub.xpt")]
    assert df.schema == schemas.BATCH_SCHEMA


def test_drifted_sas_batch_conforms_by_name(spark):
    from starmart.sources.sas import read_sas_files
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up June-style batch: columns reordered, an extra check column, names in lower case.
    drifted = [("admnum", "num", 8), ("chk_valid", "num", 8), ("i94port", "char", 3), ("cicid", "num", 8)]
    write_xport(os.path.join(folder, "i94_jun16_sub.xpt"), drifted, [(55000000009.0, 1.0, "MIA", 9.0)])
    for df in (read_sas_batches(spark, os.path.join(folder, "*.xpt")), read_sas_files(spark, folder)):
        row = df.first()
        assert (row.cicid, row.i94port, row.admnum, row.occup, row.source_file) == (
            9.0, "MIA", 55000000009.0, None, "i94_jun16_sub.xpt")
        assert "chk_valid" not in df.columns
