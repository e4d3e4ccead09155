"""File formats: Parquet, CSV with and without a schema, JSON lines, plain text and tagged directories.

Text formats are read with a declared schema by default: inference needs an extra pass over the data and
can change types between runs. Writers never trim white space, so strings round-trip as stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"

# Options shared by the CSV writer and reader so that every string survives a round trip: no trimming,
# embedded quotes doubled, line breaks inside quoted fields allowed.
_CSV_ROUND_TRIP = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file, or a directory of part files read as one table."""
    return spark.read.parquet(path)


def _with_schema(schema: StructType | str, corrupt_column: str | None) -> StructType | str:
    if corrupt_column is None:
        return schema
    if isinstance(schema, str):
        return f"{schema}, {corrupt_column} STRING"
    return StructType(list(schema.fields) + [StructField(corrupt_column, StringType(), True)])


def read_csv_schema(spark: SparkSession, path: str, ddl: StructType | str, *, sep: str = ",",
                    header: bool = False, multi_line: bool = True,
                    corrupt_column: str | None = None) -> DataFrame:
    """CSV with a declared schema, applied by position.

    With ``corrupt_column`` set, a row that does not fit the schema keeps its raw text in that column
    instead of being coerced silently; :func:`split_parsed_rows` then separates good and bad rows.
    ``multi_line`` allows line breaks inside quoted values (each file is then read by one task, so large
    inputs should be written as many part files).
    """
    reader = spark.read.options(**_CSV_ROUND_TRIP).option("sep", sep).option("header", str(header).lower())
    reader = reader.option("multiLine", str(multi_line).lower()).option("mode", "PERMISSIVE")
    if corrupt_column is not None:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(_with_schema(ddl, corrupt_column)).csv(path)


def read_csv_header(spark: SparkSession, path: str, ddl: StructType | str, **kwargs) -> DataFrame:
    """CSV whose first line is a header: the header is skipped and the schema applied by position."""
    return read_csv_schema(spark, path, ddl, header=True, **kwargs)


def read_csv_untyped(spark: SparkSession, path: str, *, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Headerless CSV without a schema or inference: string columns ``_c0``, ``_c1``, ... as written."""
    reader = spark.read.options(**_CSV_ROUND_TRIP).option("sep", sep).option("header", "false")
    return reader.option("inferSchema", "false").option("multiLine", str(multi_line).lower()).csv(path)


def split_parsed_rows(df: DataFrame, corrupt_column: str = CORRUPT_COLUMN) -> tuple[DataFrame, DataFrame]:
    """(rows that parsed, rows that did not). The parsed side loses the raw-text column; the rejected side
    keeps it next to whatever fields could be read, so each rejected row can be traced to its input.
    Spark refuses a query on the rejected side that reads nothing but the raw-text column (a bare
    ``count()``); write or collect the rejected rows instead, or persist the parsed input first."""
    good = df.where(F.col(corrupt_column).isNull()).drop(corrupt_column)
    bad = df.where(F.col(corrupt_column).isNotNull())
    return good, bad


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One JSON object per line. Without a schema Spark infers one: whole numbers become BIGINT,
    fractions DOUBLE, and text (dates included) stays STRING exactly as written."""
    reader = spark.read.option("multiLine", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in a single STRING column ``value``."""
    return spark.read.text(path)


def read_tagged_files(spark: SparkSession, path: str, tags: Mapping[str, str],
                      schema: StructType | str, *, sep: str = ",", tag_column: str = "source_file") -> DataFrame:
    """Reads a directory of CSV files whose rows belong to different tables, told apart by file name.

    ``tags`` maps a file name to a table tag. Only the file name counts, never the rest of the path, and a
    file whose name is not in ``tags`` makes the job fail rather than be silently dropped or misfiled.
    """
    df = read_csv_schema(spark, path, schema, sep=sep, multi_line=False)
    name = F.col("_metadata.file_name")
    return df.withColumn(tag_column, tag_by_name(name, tags))


def tag_by_name(name: Column, tags: Mapping[str, str]) -> Column:
    """Maps a file name to its tag; an unknown name raises an error when the row is processed."""
    expr = None
    for file_name, tag in tags.items():
        expr = (F.when(name == file_name, F.lit(tag)) if expr is None
                else expr.when(name == file_name, F.lit(tag)))
    unknown = F.raise_error(F.concat(F.lit("unknown input file: "), F.coalesce(name, F.lit("<null>"))))
    return expr.otherwise(unknown.cast("string")) if expr is not None else unknown.cast("string")


def write_parquet(df: DataFrame, path: str, *, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Parquet sink. ``mode="overwrite"`` replaces the target; the default refuses to touch an existing path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str, *, sep: str = "\t", mode: str = "errorifexists",
                    header: bool = False, single_file: bool = False) -> None:
    """Delimited text (tab-separated by default), one part file per partition.

    ``single_file`` funnels the output through one task and is meant for small results only.
    Strings are written untrimmed and quoted when needed, so :func:`read_delimited` gives them back.
    """
    if single_file:
        df = df.coalesce(1)
    (df.write.mode(mode).options(**_CSV_ROUND_TRIP).option("sep", sep)
     .option("header", str(header).lower()).csv(path))


def read_delimited(spark: SparkSession, path: str, ddl: StructType | str, *, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Reads what :func:`write_delimited` wrote, with the declared schema."""
    return read_csv_schema(spark, path, ddl, sep=sep, header=header)
