"""Query-friendly file layouts.

* sorted: range-partitioned and sorted files, so Parquet min/max statistics let a filter skip row groups;
* interleaved: rows close in several columns lie close in the files, so a filter on any of them skips row groups;
* repartitioned: a chosen number of files, rows of one key value together;
* partitioned: one directory per key value, pruned on read;
* bucketed: tables hashed into the same number of buckets on a join key, so joins between them need no
  shuffle (the Spark counterpart of an index on that key). Bloom filters let lookups of single ids skip files.
"""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_sorted(df: DataFrame, path: str, columns: list[str], *, n_files: int | None = None,
                 mode: str = "errorifexists") -> None:
    """Files cover non-overlapping ranges of ``columns`` and are sorted inside (nulls sort together first).

    ``repartitionByRange`` samples the keys to pick boundaries, so each output file holds one contiguous
    key range and its row-group statistics are tight.
    """
    keyed = df.repartitionByRange(n_files, *columns) if n_files else df.repartitionByRange(*columns)
    keyed.sortWithinPartitions(*columns).write.mode(mode).parquet(path)


def _rank(column: str, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most the column's value, by halving; nulls count as smallest."""
    if not bounds:
        return F.lit(0)
    middle = len(bounds) // 2
    left, right = _rank(column, bounds[:middle]), _rank(column, bounds[middle + 1:])
    return F.when(F.col(column) >= F.lit(bounds[middle]), right + (middle + 1)).otherwise(left)


def write_interleaved(df: DataFrame, path: str, columns: list[str], *, n_files: int | None = None, bits: int = 6,
                      sample_rows: int = 100_000, mode: str = "errorifexists") -> None:
    """Files and rows ordered along a Z-curve through ``columns``.

    Each value is replaced by its rank among ``2**bits`` equally full ranges, taken from about ``sample_rows`` rows, and
    the bits of all ranks are interleaved into one sort key. Unlike a sorted copy, which serves filters on its first
    column, every file and row group then covers a narrow range of each column.
    """
    rows = df.select(*columns)
    share = min(1.0, sample_rows / max(1, rows.count()))
    sample = rows.sample(share, seed=0).toPandas()
    key = F.lit(0).cast("long")
    for i, column in enumerate(columns):
        values = sample[column].dropna().sort_values().tolist()
        bounds = sorted({values[len(values) * k // 2**bits] for k in range(1, 2**bits)}) if values else []
        rank = _rank(column, bounds).cast("long")
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
    names = "_z" + "_" * max(map(len, df.columns))
    keyed = df.withColumn(names, key)
    keyed = keyed.repartitionByRange(n_files, names) if n_files else keyed.repartitionByRange(names)
    keyed.sortWithinPartitions(names, *columns).drop(names).write.mode(mode).parquet(path)


def write_repartitioned(df: DataFrame, path: str, n_files: int, column: str, *,
                        mode: str = "errorifexists") -> None:
    """At most ``n_files`` files; all rows with one value of ``column`` (null included) share a file."""
    df.repartition(n_files, column).write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: list[str], *, rows_per_file: int = 1_000_000,
                      mode: str = "errorifexists") -> None:
    """One directory per value of ``columns``; Spark escapes characters such as '/' in directory names and
    stores nulls in its default partition directory. Empty strings would go there too, so they are written as a
    backslash, and a value that begins with one gets another; :func:`read_partitioned` takes it away again.

    Rows are shuffled by the partition values before writing, so a directory gets one file per
    ``rows_per_file`` rows rather than one file per writing task. A value with more rows is spread over
    proportionally many tasks by a hash salt, so a very frequent value never funnels into a single task.
    The per-value counts have one row per directory to be written.
    """
    keys = [f"_key{i}" for i in range(len(columns))]
    counts = df.groupBy(*[F.col(c).alias(k) for c, k in zip(columns, keys)]).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("long").alias("_files"))
    cond = None
    for c, k in zip(columns, keys):
        eq = F.col(c).eqNullSafe(F.col(k))
        cond = eq if cond is None else cond & eq
    salted = df.join(counts, cond, "inner").select(*df.columns, "_files")
    for c in columns:
        if df.schema[c].dataType == StringType():
            salted = salted.withColumn(c, F.when((F.col(c) == "") | F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files"))
    # An explicit partition count keeps the writers parallel: adaptive execution would otherwise merge the
    # small shuffle partitions of a small table into one task that writes every directory alone.
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (salted.repartition(n_tasks, *[F.col(c) for c in columns], salt).drop("_files")
     .write.mode(mode).partitionBy(*columns).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads a partitioned copy with its declared schema, so partition values keep their type (a digit
    string stays a string) and the columns come back in the declared order."""
    names = schema.fieldNames() if isinstance(schema, StructType) else [
        part.strip().split()[0] for part in schema.split(",")]
    df = spark.read.schema(schema).parquet(path)
    folders = {part.split("=")[0] for file in df.inputFiles()[:1] for part in file.split("/") if "=" in part}
    # A filter on such a column still reads only the matching directories: Spark applies it to their names.
    return df.select(*[F.regexp_replace(c, r"^\\", "").alias(c)
                       if c in folders and df.schema[c].dataType == StringType() else c for c in names])


def write_bucketed(df: DataFrame, table: str, key: str, n_buckets: int, path: str, *, lookups: tuple[str, ...] = (),
                   mode: str = "errorifexists") -> None:
    """Saves ``df`` as an external catalog table at ``path``, hashed into ``n_buckets`` buckets by ``key``
    and sorted by it inside each bucket, one file for each. Tables bucketed the same way join on ``key`` without an exchange.

    Each row group gets a Bloom filter for each of the columns ``lookups``: a filter for one value then reads only the
    row groups that may have it, also where the values are in no order."""
    writer = df.repartition(n_buckets, key).write.mode(mode).bucketBy(n_buckets, key).sortBy(key).option("path", path)
    if lookups:
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in lookups:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.saveAsTable(table)


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as text, as ``DataFrame.explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def rows_read(df: DataFrame) -> int:
    """Runs the query and counts the rows that its scans read. Rows of skipped row groups are not among them."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def count_exchanges(df: DataFrame, include_broadcast: bool = True) -> int:
    """Number of exchanges (data movement between tasks) in the planned query."""
    plan = physical_plan(df, "simple")
    return sum(1 for line in plan.splitlines()
               if "Exchange " in line and (include_broadcast or "BroadcastExchange" not in line))


@contextlib.contextmanager
def sql_conf(spark: SparkSession, key: str, value: str):
    """Sets a session SQL option for the duration of a block, then restores it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def join_moves_data(left: DataFrame, right: DataFrame, on: str) -> bool:
    """Whether a join of the two tables on ``on`` needs any exchange when broadcasts are ruled out, that is
    whether the tables are not already co-partitioned on the key."""
    with sql_conf(left.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return count_exchanges(left.join(right, on)) > 0

