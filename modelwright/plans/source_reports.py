"""Jobs over the source rows (``test_table``, ``peer_table``): checks, cleaning, arithmetic,
row alignment, and pandas code per batch and per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.materialize import quote
from modelwright.operators.align import align_by_key, align_by_position
from modelwright.operators.pandas_models import cap_values, map_batches, running_count
from modelwright.operators.quality import key_checks, quarantine_reasons
from modelwright.plans.project_models import new_project
from modelwright.project import PythonModel
from modelwright.session import reliable_checkpoint
from modelwright.sources.tables import read_table

# Cap applied by the batch model, in cents.
VALUE_CAP = 20_000_000


def column_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column plus constant, column plus column, column times constant (exact 64-bit)."""
    v, i = F.col("value"), F.col("id")
    return read_table(spark, data_dir, "test_table").select(
        "id", (v + 20).alias("shifted"), (v + i).alias("summed"), (v * 2).alias("scaled")
    )


COLUMN_ARITHMETIC_SQL = "SELECT id, value + 20 AS shifted, value + id AS summed, value * 2 AS scaled FROM test_table"


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name column lower-cased in place; other columns and the column order unchanged."""
    return read_table(spark, data_dir, "test_table").withColumn("name", F.lower("name"))


REPLACE_COLUMN_SQL = "SELECT id, lower(name) AS name, value FROM test_table"


def pandas_batch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-independent code on Arrow batches: each value capped at 20,000,000, exact int64."""
    df = read_table(spark, data_dir, "test_table").select("id", "name", "value")
    return map_batches(df, cap_values("value", VALUE_CAP))


PANDAS_BATCH_MODEL_SQL = "SELECT id, name, CASE WHEN value IS NOT NULL THEN least(value, 20000000) END AS value FROM test_table"


def pandas_group_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each name's rows in (id, value) order, computed with pandas code."""
    df = read_table(spark, data_dir, "test_table").select("id", "name", "value")
    return running_count(df, "name", [F.col("id").asc(), F.col("value").asc_nulls_first()], name="nth")


PANDAS_GROUP_MODEL_SQL = """
SELECT id, name, value, row_number() OVER (PARTITION BY name ORDER BY id, value NULLS FIRST) AS nth FROM test_table"""


def align_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nth source row (by id, value, name) plus the nth peer row (by id)."""
    test = read_table(spark, data_dir, "test_table").select("id", "name", "value")
    peer = read_table(spark, data_dir, "peer_table").select("id", "value")
    return align_by_position(
        test, [F.col("id"), F.col("value").asc_nulls_first(), F.col("name").asc_nulls_first()],
        peer, [F.col("id")],
        {"value": F.col("value") + F.col("other_value")},
        keep=["id", "value"],
    )


ALIGN_BY_POSITION_SQL = """
SELECT a.id, a.value + b.value AS value
FROM (SELECT *, row_number() OVER (ORDER BY id, value NULLS FIRST, name NULLS FIRST) AS pos FROM test_table) a
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY id) AS pos FROM peer_table) b ON a.pos = b.pos"""


def align_by_key_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source row plus the value of the peer row with the same id (unique on the peer side)."""
    test = read_table(spark, data_dir, "test_table").select("id", "name", "value")
    peer = read_table(spark, data_dir, "peer_table").select("id", "value")
    return align_by_key(test, peer, ["id"], {"value": F.col("value") + F.col("other_value")})


ALIGN_BY_KEY_SQL = """
SELECT t.id, t.name, t.value + p.value AS value FROM test_table t LEFT JOIN peer_table p ON t.id = p.id"""


def source_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness of id and not-null of id, name, value: failures per check."""
    return key_checks(read_table(spark, data_dir, "test_table"), unique=["id"], not_null=["id", "name", "value"])


SOURCE_KEY_CHECKS_SQL = """
SELECT 'unique' AS check_name, 'id' AS column_name,
       (SELECT count(*) FROM (SELECT id FROM test_table GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM test_table
UNION ALL SELECT 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM test_table
UNION ALL SELECT 'not_null', 'value', count(*) FILTER (WHERE value IS NULL) FROM test_table"""


def dedupe_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct source row once (nulls equal nulls, strings byte for byte), stored as a table."""
    project = new_project(spark, data_dir)
    project.run(PythonModel("dedupe_source_rows", lambda ctx, s: ctx.source("raw", "test_table").dropDuplicates()))
    return spark.table(quote(project.model_relation("dedupe_source_rows")))


DEDUPE_SOURCE_ROWS_SQL = "SELECT DISTINCT id, name, value FROM test_table"


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into a clean table and a quarantine table with one reason per row.

    The flagged rows are checkpointed once and both tables are written from the checkpoint, so
    the source is read and the conflict check computed once. The result reads both tables back.
    """
    project = new_project(spark, data_dir)
    flagged = reliable_checkpoint(quarantine_reasons(spark.table(quote(project.source_relation("raw", "test_table")))))
    project.run(PythonModel("clean_rows", lambda ctx, s: flagged.filter(F.col("reason").isNull()).drop("reason")))
    project.run(PythonModel("quarantined_rows", lambda ctx, s: flagged.filter(F.col("reason").isNotNull())))
    clean = spark.table(quote(project.model_relation("clean_rows"))).withColumn("reason", F.lit(None).cast("string"))
    quarantined = spark.table(quote(project.model_relation("quarantined_rows")))
    return clean.unionByName(quarantined)


QUARANTINE_BAD_ROWS_SQL = """
SELECT t.id, t.name, t.value,
       CASE WHEN t.value IS NULL THEN 'null value'
            WHEN t.name IS NULL OR trim(t.name, ' \t\n\r\x0b\x0c') = '' THEN 'missing name'
            WHEN c.variants > 1 THEN 'conflicting id' END AS reason
FROM test_table t JOIN (SELECT id, count(DISTINCT (name, value)) AS variants FROM test_table GROUP BY id) c
  ON t.id = c.id"""
