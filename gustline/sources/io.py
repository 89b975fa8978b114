"""Connectors: warehouse queries, document collections, CSV and JSON files, and published tables.

Readers take explicit schemas and push filters and column lists into the source; writers match
columns by name. External systems are reached only through Spark's own data sources (JDBC, or a
connector format name when one is installed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.sources.documents import aggregate
from gustline.operators.versions import newest


def read_sql(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
             partition_column: str | None = None, lower=None, upper=None, num_partitions: int | None = None,
             is_query: bool = False) -> DataFrame:
    """A warehouse table or query through JDBC.

    With ``partition_column`` (a time or numeric column) and bounds, Spark reads
    ``num_partitions`` ranges in parallel instead of one connection; aggregates written into
    ``table_or_query`` with ``is_query`` run in the warehouse.
    """
    r = spark.read.format("jdbc").option("url", url)
    # Spark reads a query in parts only where it stands as a derived table.
    r = r.option("dbtable", f"({table_or_query}) q" if is_query else table_or_query)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
             .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 8)))
    return r.load()


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json",
                   where: Column | None = None, columns: Sequence[str] | None = None,
                   options: dict | None = None, stages: Sequence[dict] = ()) -> DataFrame:
    """A document collection (JSON lines by default, or a connector ``fmt``) with an explicit
    schema, a filter, a projection and aggregation stages (see :mod:`gustline.sources.documents`)."""
    df = spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return aggregate(df, stages)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, timestamp_format: str | None = None,
             options: dict | None = None) -> DataFrame:
    """CSV files with a header row, read with an explicit schema and typed timestamps."""
    r = spark.read.option("header", "true").schema(schema)
    if timestamp_format:
        r = r.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    return r.options(**(options or {})).csv(path)


def write_files(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV (with header) or JSON lines, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", "true").csv(path)
    elif fmt == "json":
        w.option("ignoreNullFields", "false").json(path)
    else:
        w.format(fmt).save(path)


def append_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append rows to a table or collection: a catalog table (columns matched by name, table
    columns the rows lack become NULL, extra columns fail), a path, or a connector ``fmt`` such
    as ``jdbc`` with its options."""
    spark = df.sparkSession
    if fmt == "table":
        schema = spark.table(target).schema
        missing = [c for c in df.columns if c not in schema.fieldNames()]
        if missing:
            raise ValueError(f"columns not in {target}: {missing}")
        df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in schema.fields]).write.insertInto(target)
    elif fmt == "parquet":
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").format(fmt).options(**(options or {})).save(target)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_forecast_table(df: DataFrame, name: str, key: Sequence[str], order: Sequence[str],
                         partition_col: str = "date_time", exist_ok: bool = True) -> DataFrame:
    """Publish ``df`` as a new catalog table with one row per ``key`` (the first by ``order``),
    partitioned by the date of ``partition_col``. An existing table is left as it is and
    returned when ``exist_ok``; otherwise it fails the call."""
    spark = df.sparkSession
    if table_exists(spark, name):
        if not exist_ok:
            raise ValueError(f"table {name} exists")
        return spark.table(name)
    one = newest(df, key, order).withColumn("day", F.to_date(partition_col))
    one.hint("rebalance", F.col("day")).write.partitionBy("day").saveAsTable(name)
    return spark.table(name)
