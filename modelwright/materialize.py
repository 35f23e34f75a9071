"""Storing model results: table replacement, views, empty results and row counts.

A table is replaced by writing the new data to a uniquely named staging table first and only then
swapping it in by renames. A model that fails while its data is computed (Spark is lazy, so that
happens during the write) therefore never touches the table already stored under its name.
"""

from __future__ import annotations

import logging
import uuid

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("modelwright")

DUMMY_COLUMN = "_dummy"


def quote(name: str) -> str:
    """Quote each part of a dotted relation name separately."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in split_name(name))


def split_name(name: str) -> list[str]:
    parts, current, quoted = [], [], False
    i = 0
    while i < len(name):
        ch = name[i]
        if ch == "`":
            if quoted and i + 1 < len(name) and name[i + 1] == "`":
                current.append("`")
                i += 2
                continue
            quoted = not quoted
        elif ch == "." and not quoted:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    parts.append("".join(current))
    return parts


def relation_kind(spark: SparkSession, name: str) -> str | None:
    """'table', 'view' or None when nothing is stored under ``name``."""
    parts = split_name(name)
    database, table = ".".join(parts[:-1]), parts[-1]
    if not spark.catalog.tableExists(quote(name)):
        return None
    for t in spark.catalog.listTables(database or None, pattern=table):
        if t.name == table and not t.isTemporary:
            return "view" if t.tableType == "VIEW" else "table"
    return None


def drop_relation(spark: SparkSession, name: str) -> None:
    kind = relation_kind(spark, name)
    if kind == "view":
        spark.sql(f"DROP VIEW {quote(name)}")
    elif kind == "table":
        spark.sql(f"DROP TABLE {quote(name)}")


def replace_view(spark: SparkSession, name: str, sql: str, args: dict | None = None) -> None:
    """Store ``sql`` as a view named ``name``, replacing a table of that name if there is one.

    The view keeps following its inputs; schema evolution lets it pick up changed input types.
    A table in its place is renamed aside first and comes back if the view cannot be created.
    """
    create = f"CREATE OR REPLACE VIEW {quote(name)} WITH SCHEMA EVOLUTION AS {sql}"
    if relation_kind(spark, name) != "table":
        spark.sql(create, args or None)
        return
    parts = split_name(name)
    backup = ".".join([*parts[:-1], f"{parts[-1]}__previous_{uuid.uuid4().hex[:12]}"])
    spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(backup)}")
    try:
        spark.sql(create, args or None)
    except BaseException:
        spark.sql(f"ALTER TABLE {quote(backup)} RENAME TO {quote(name)}")
        raise
    spark.sql(f"DROP TABLE {quote(backup)}")


def replace_table(
    df: DataFrame, name: str, *, fmt: str = "parquet", partition_by: list[str] | None = None,
    bucket_by: tuple[int, list[str]] | None = None, measures: dict[str, str] | None = None,
    written: Observation | None = None,
) -> int:
    """Replace all data and the schema of table ``name`` with ``df``; return the rows written.

    The write goes to a staging table in the same database. If it fails, the staging table is
    dropped and the old relation stays as it was. On success the old relation is renamed aside,
    the staging table renamed in, and the old one dropped; a failure between the renames moves
    the old relation back.

    ``partition_by`` stores one folder per value of those columns, so readers filtering on them
    skip the other folders; ``bucket_by`` = (n, columns) hash-buckets the files so that joins and
    aggregations on those columns in later models need no shuffle of this table.

    ``measures`` names SQL aggregates of the rows; they are computed during the write, and ``written``
    holds them afterwards.
    """
    spark = df.sparkSession
    parts = split_name(name)
    database = ".".join(parts[:-1])
    suffix = uuid.uuid4().hex[:12]
    staging = ".".join([*parts[:-1], f"{parts[-1]}__staging_{suffix}"])
    backup = ".".join([*parts[:-1], f"{parts[-1]}__previous_{suffix}"])

    written = written or Observation(f"written_{suffix}")
    aggregates = [F.expr(aggregate).alias(measure) for measure, aggregate in (measures or {}).items()]
    observed = df.observe(written, F.count(F.lit(1)).alias("__rows_written"), *aggregates)
    try:
        writer = observed.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            buckets, columns = bucket_by
            writer = writer.bucketBy(buckets, *columns).sortBy(*columns)
        writer.saveAsTable(quote(staging))
    except BaseException:
        drop_relation(spark, staging)
        raise

    previous = relation_kind(spark, name)
    try:
        if previous == "view":
            spark.sql(f"ALTER VIEW {quote(name)} RENAME TO {quote(backup)}")
        elif previous == "table":
            spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(backup)}")
        spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(name)}")
    except BaseException:
        if previous and relation_kind(spark, backup) == previous and relation_kind(spark, name) is None:
            spark.sql(f"ALTER {previous.upper()} {quote(backup)} RENAME TO {quote(name)}")
        drop_relation(spark, staging)
        raise
    if previous:
        drop_relation(spark, backup)
    if partition_by:
        # the rename moved the partition folders; point the catalog's partitions at them
        spark.sql(f"MSCK REPAIR TABLE {quote(name)} SYNC PARTITIONS")
    if database:
        spark.catalog.refreshTable(quote(name))
    rows = int(written.get["__rows_written"])
    log.info("Written %d rows to %s", rows, name)
    return rows


def numbered_rows(df: DataFrame) -> DataFrame:
    """A frame with no columns becomes one ``_dummy`` column numbering its rows 0, 1, …, n-1.

    Counting is a distributed job that returns one number; the numbers are generated in parallel.
    """
    spark = df.sparkSession
    return spark.range(df.count()).toDF(DUMMY_COLUMN)


def pandas_to_spark(spark: SparkSession, pdf: pd.DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Turn a small frame a model built in memory into a Spark DataFrame.

    A frame with no columns keeps its index as ``_dummy`` (bigint). Columns whose type cannot be
    inferred (object columns with no values) become strings. NaN becomes null.
    """
    if schema is not None:
        return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), schema=schema)
    if len(pdf.columns) == 0:
        index = pd.Series(pdf.index, dtype="int64") if len(pdf.index) else pd.Series([], dtype="int64")
        pdf = pd.DataFrame({DUMMY_COLUMN: index.to_numpy()})
    fields = []
    for col in pdf.columns:
        series = pdf[col]
        if series.dtype == object and series.dropna().empty:
            fields.append(T.StructField(str(col), T.StringType(), True))
        else:
            fields.append(None)
    if all(f is not None for f in fields) or len(pdf) == 0:
        inferred = []
        for col, field in zip(pdf.columns, fields):
            if field is not None:
                inferred.append(field)
            else:
                inferred.append(T.StructField(str(col), _spark_type(pdf[col].dtype), True))
        rows = pdf.astype(object).where(pdf.notna(), None).values.tolist()
        return spark.createDataFrame(rows, schema=T.StructType(inferred))
    clean = pdf.astype(object).where(pdf.notna(), None)
    out = spark.createDataFrame(clean)
    for col, field in zip(pdf.columns, fields):
        if field is not None:
            out = out.withColumn(str(col), F.col(str(col)).cast("string"))
    return out


def _spark_type(dtype) -> T.DataType:
    if pd.api.types.is_bool_dtype(dtype):
        return T.BooleanType()
    if pd.api.types.is_integer_dtype(dtype):
        return T.LongType()
    if pd.api.types.is_float_dtype(dtype):
        return T.DoubleType()
    if pd.api.types.is_datetime64_any_dtype(dtype):
        return T.TimestampNTZType()
    return T.StringType()
