"""Monthly arrival batches delivered as SAS files (``.sas7bdat`` or XPORT), read in parallel.

A Python data source: the driver lists the files, each file becomes one input
partition, and every task decodes its file with ``pandas.read_sas`` in chunks,
yielding Arrow batches.  Columns are matched to the declared schema by name,
ignoring case; a column the file lacks is NULL.  SAS missing numbers (NaN in
pandas) and blank text become NULL.  The delivered file name is added as
``source_file`` when the schema asks for it.

Register once per session with :func:`register`, then read with
``spark.read.format("sas").schema(schema).load(path_or_glob)``.  Paths must be
readable by the Python workers (a local or mounted shared folder).
"""

from __future__ import annotations

import glob
import os
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from starmart import schemas

# Rows decoded per chunk: bounds the memory of one task whatever the file size.
CHUNK_ROWS = 100_000


class SasFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def list_sas_files(pattern: str) -> list[str]:
    """SAS files named by a path, a folder or a glob pattern, in name order."""
    if os.path.isdir(pattern):
        pattern = os.path.join(pattern, "*")
    found = [p for p in glob.glob(pattern) if p.lower().endswith((".sas7bdat", ".xpt", ".xport"))]
    return sorted(found)


class SasReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options.get("path", "")
        self.encoding = options.get("encoding", "latin-1")
        self.chunk_rows = int(options.get("chunkRows", CHUNK_ROWS))

    def partitions(self) -> list[InputPartition]:
        return [SasFile(p) for p in list_sas_files(self.path)]

    def read(self, partition: SasFile) -> Iterator:
        import pandas as pd
        import pyarrow as pa

        fmt = "xport" if partition.path.lower().endswith((".xpt", ".xport")) else "sas7bdat"
        arrow_schema = _arrow_schema(self.schema)
        name = os.path.basename(partition.path)
        with pd.read_sas(partition.path, format=fmt, chunksize=self.chunk_rows, encoding=self.encoding) as chunks:
            for chunk in chunks:
                by_lower = {str(c).lower(): c for c in chunk.columns}
                arrays = []
                for field in self.schema.fields:
                    if field.name == schemas.SOURCE_FILE and field.name not in by_lower:
                        values = pd.Series([name] * len(chunk), dtype=object)
                    elif field.name.lower() in by_lower:
                        values = chunk[by_lower[field.name.lower()]]
                        if values.dtype == object:
                            values = values.map(lambda v: v.decode(self.encoding) if isinstance(v, bytes) else v)
                            values = values.where(values.map(lambda v: isinstance(v, str) and v.strip() != ""))
                    else:
                        values = pd.Series([None] * len(chunk), dtype=object)
                    arrays.append(pa.array(values, type=arrow_schema.field(field.name).type, from_pandas=True))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _arrow_schema(schema: StructType):
    import pyarrow as pa
    kinds = {"double": pa.float64(), "float": pa.float32(), "bigint": pa.int64(), "int": pa.int32(),
             "string": pa.string(), "date": pa.date32()}
    return pa.schema([pa.field(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])


class SasDataSource(DataSource):
    """``format("sas")``: SAS batch files, one task per file."""

    @classmethod
    def name(cls) -> str:
        return "sas"

    def schema(self) -> StructType:
        return schemas.BATCH_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return SasReader(schema, self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("sas")`` available in this session."""
    spark.dataSource.register(SasDataSource)


def read_sas_batches(spark: SparkSession, path: str, schema: StructType = schemas.BATCH_SCHEMA):
    """Every SAS batch file named by ``path`` (file, folder or glob), conformed by name to ``schema``."""
    register(spark)
    return spark.read.format("sas").schema(schema).load(path)


def _decode_files(schema: StructType, encoding: str, chunk_rows: int):
    """A mapInPandas function: each input row holds one SAS file's bytes; yields its rows in chunks."""
    def decode(batches):
        import io

        import pandas as pd
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                name = path.rsplit("/", 1)[-1]
                fmt = "xport" if name.lower().endswith((".xpt", ".xport")) else "sas7bdat"
                with pd.read_sas(io.BytesIO(content), format=fmt, chunksize=chunk_rows, encoding=encoding) as chunks:
                    for chunk in chunks:
                        by_lower = {str(c).lower(): c for c in chunk.columns}
                        out = {}
                        for field in schema.fields:
                            if field.name == schemas.SOURCE_FILE and field.name not in by_lower:
                                out[field.name] = [name] * len(chunk)
                            elif field.name.lower() in by_lower:
                                values = chunk[by_lower[field.name.lower()]]
                                if values.dtype == object:
                                    values = values.map(lambda v: v.decode(encoding) if isinstance(v, bytes) else v)
                                    values = values.where(values.map(lambda v: isinstance(v, str) and v.strip() != ""),
                                                          None)
                                else:
                                    values = values.astype(object).where(values.notna(), None)
                                out[field.name] = values.reset_index(drop=True)
                            else:
                                out[field.name] = [None] * len(chunk)
                        yield pd.DataFrame(out)
    return decode


def read_sas_files(spark: SparkSession, path: str, schema: StructType = schemas.BATCH_SCHEMA,
                   encoding: str = "latin-1", chunk_rows: int = CHUNK_ROWS):
    """SAS batch files from any Hadoop filesystem (HDFS, object stores), one task per file.

    Spark reads each file's bytes (``binaryFile``), and a pandas function
    decodes them in chunks on the executors, conformed by name to ``schema``.
    A whole file is held in one task's memory, so files must stay below 2 GB.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{sas7bdat,xpt,xport,SAS7BDAT,XPT}")
             .load(path).select("path", "content"))
    return files.mapInPandas(_decode_files(schema, encoding, chunk_rows), schema)
