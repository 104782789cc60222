"""Writers for job outputs: append, CSV exports and archive tables.

Each writer returns what it wrote (read back from storage) or a count, so
callers report exactly what landed. Paths are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table is readable at ``path``."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(hconf)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``.

    Reading back cuts the lineage: later stages start from stored files and a
    lost executor never recomputes the whole job. By default an existing
    ``path`` is an error, never silently replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType | None = None
                ) -> tuple[DataFrame, int]:
    """Append rows to a table, creating it (with the rows' schema) when absent.

    Returns the target after the append and the number of rows appended; empty
    input appends 0 rows and still succeeds.
    """
    if not table_exists(spark, path):
        spark.createDataFrame([], schema or rows.schema).write.mode("errorifexists").parquet(path)
    observed, appended = counted(rows, "appended")
    observed.write.mode("append").parquet(path)
    return spark.read.parquet(path), appended.get["rows"]


def counted(rows: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in while the rows are written (no extra pass)."""
    obs = Observation(name)
    return rows.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def export_csv_per_series(rows: DataFrame, path: str, columns: list[str], key: str = "series_id",
                          order: str = "date") -> None:
    """One headed CSV per series (``{path}/{key}=<value>/part-*.csv``), rows in ``order``.

    Rows are hash-partitioned on the key so each series lands in one task and
    one file, then sorted within the partition; no global sort.
    """
    (
        rows.select(key, *columns)
        .repartition(key)
        .sortWithinPartitions(key, order)
        .write.mode("errorifexists")
        .partitionBy(key)
        .option("header", True)
        .csv(path)
    )


def read_csv_exports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back per-series CSV exports written by ``export_csv_per_series``."""
    return spark.read.option("header", True).schema(schema).csv(path)


def archive_with_timestamp(rows: DataFrame, run_timestamp=None) -> DataFrame:
    ts = F.current_timestamp() if run_timestamp is None else F.lit(run_timestamp).cast("timestamp")
    return rows.withColumn("run_timestamp", ts)
