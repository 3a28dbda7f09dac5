"""Readers for the delivered file formats: CSV variants, JSON arrays, label text and batch folders.

Every reader takes a declared schema where the format allows one, so a scan
never infers types from the data and never depends on column order in a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart import schemas
from starmart.functions.text import blank_to_null


def _csv(spark: SparkSession, schema: StructType | None = None):
    """Comma files with quoted fields: a quote inside one is doubled, and line breaks inside one belong to it.

    A file with such line breaks cannot be split, so a long list should arrive as a folder of several files.
    """
    reader = spark.read.option("quote", '"').option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
    return reader.schema(schema) if schema is not None else reader


def read_csv_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """A delimited file with a header line; columns bound by position to ``schema``."""
    return _csv(spark, schema).option("header", True).option("sep", sep).option("enforceSchema", True).csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A comma file with a header, quoted fields that may hold commas, and missing fields."""
    return _csv(spark, schema).option("header", True).csv(path)


def read_csv_headerless(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A comma file without a header; columns bound by position to ``schema``.

    Empty fields and the marker \\N become NULL in text columns.
    """
    df = _csv(spark, schema).option("header", False).csv(path)
    return df.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in schema.fields])


def read_csv_untyped(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """A first look at a separated text file: every column as text."""
    return _csv(spark).option("header", header).option("sep", sep).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """A comma file with a header parsed to the declared types (dates, floats)."""
    return _csv(spark, schema).option("header", True).option("dateFormat", date_format).csv(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A JSON array of flat objects spread over many lines.

    With a schema, a field declared as text keeps numbers as their text (99
    reads as '99'); without one, types are inferred.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_code_list_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A code list delivered as a JSON array, read with a declared schema in that schema's column order."""
    return read_json_array(spark, path, schema).select(*[f.name for f in schema.fields])


def read_label_text(spark: SparkSession, path: str) -> DataFrame:
    """A label description file as (line_no, line) rows, line numbers from 1 in file order.

    Rows are numbered with ``zipWithIndex`` so that the file is never gathered
    into one task.
    """
    lines = spark.read.text(path)
    numbered = lines.rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, pair[0][0]))
    return spark.createDataFrame(numbered, "line_no bigint, line string")


def read_monthly_batches(spark: SparkSession, path: str, schema: StructType = schemas.BATCH_SCHEMA,
                         file_format: str = "parquet") -> DataFrame:
    """Every batch file below ``path`` read with one declared schema, matched by column name.

    Columns a batch lacks read as NULL and extra columns are ignored, so drifted
    layouts conform on read.  The delivered file name is kept in ``source_file``
    when the data does not carry it already.
    """
    fields = [f for f in schema.fields if f.name != schemas.SOURCE_FILE]
    read_schema = StructType(fields + [StructField(schemas.SOURCE_FILE, StringType(), True)])
    df = (spark.read.format(file_format).schema(read_schema).option("recursiveFileLookup", True).load(path))
    return df.withColumn(schemas.SOURCE_FILE,
                         F.coalesce(F.col(schemas.SOURCE_FILE), F.col("_metadata.file_name")))
