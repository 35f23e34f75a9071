"""Jobs that build whole projects: per environment, side by side, and tables brought up to date."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.materialize import quote
from modelwright.operators.differences import row_differences
from modelwright.operators.merge import merge_rows
from modelwright.plans.project_models import TARGET, new_project, read_model
from modelwright.project import Project, PythonModel, SqlModel, Target
from modelwright.sources.tables import register_table

SCALES = os.path.join(os.path.dirname(__file__), "sample_scales")

PRODUCTION = {"WAREHOUSE_DB": TARGET.database}
DEVELOPMENT = {**PRODUCTION, "RAW_SCHEMA": "raw_dev", "DEST_DATASET": "dest_dev"}


def _labelled(relations: dict[str, DataFrame]) -> DataFrame:
    """The rows of several relations, with the relation's name first."""
    parts = [df.select(F.lit(name).alias("relation"), "*") for name, df in relations.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def environment_project(spark: SparkSession, env: dict[str, str], storage_prefix: str) -> tuple[Project, SqlModel]:
    """A project whose source and target are chosen by environment variables, and its one model."""
    database = "{{ env_var('WAREHOUSE_DB') }}"
    project = Project(spark, target=Target(database, "{{ env_var('DEST_DATASET', 'dest') }}"),
                      storage_prefix=storage_prefix, env=env)
    project.declare_source("raw", "test_table", database=database, schema="{{ env_var('RAW_SCHEMA', 'raw') }}")
    return project, SqlModel("m", "SELECT id, name, value + 30 AS value FROM {source}", "table",
                             sources={"source": ("raw", "test_table")})


def build_per_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One project built for production and for development, each with its own source and target."""
    prefix = f"mw_{uuid.uuid4().hex[:12]}"
    warehouse = Project(spark, target=TARGET, storage_prefix=prefix)
    for schema, table in (("raw", "test_table"), ("raw_dev", "peer_table")):
        register_table(spark, warehouse.physical_name(schema, "test_table"), f"{data_dir.rstrip('/')}/{table}.parquet")
    stored = {}
    for env in (PRODUCTION, DEVELOPMENT):
        project, model = environment_project(spark, env, prefix)
        result = project.run(model)
        stored[result.relation] = read_model(project, result.model)
    return _labelled(stored)


BUILD_PER_ENVIRONMENT_SQL = """
SELECT 'kestrel-warehouse.dest.m' AS relation, id, name, value + 30 AS value FROM test_table
UNION ALL SELECT 'kestrel-warehouse.dest_dev.m', id, name, value + 30 FROM peer_table"""


def scaled_values(ctx, session) -> DataFrame:
    """Values scaled by the project's own helper, which is first imported on the executors."""
    def scaled(batches):
        import pandas as pd
        import pyarrow as pa
        from helpers import scale

        for batch in batches:
            # a nullable type keeps 64-bit values exact beside nulls
            values = pd.Series(pd.array(batch["value"].to_pylist(), "Int64"))
            column = batch.schema.get_field_index("value")
            yield batch.set_column(column, "value", pa.array(scale(values), pa.int64()))

    source = ctx.source("raw", "test_table").select("id", "name", "value")
    return source.mapInArrow(scaled, source.schema)


def build_two_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two projects with alike schemas, model names and helper modules share a warehouse and stay apart;
    one model of the first is stored in a database of its own."""
    prefix = f"mw_{uuid.uuid4().hex[:12]}"
    archived = SqlModel("archived", "SELECT id, name, value + 30 AS value FROM {source}", "table",
                        sources={"source": ("raw", "test_table")}, database="kestrel-archive", alias="scaled")
    stored = {}
    for schema, helpers, further in (("ops-prod", "doubled", [archived]), ("ops_prod", "fivefold", [])):
        project = Project(spark, target=Target(TARGET.database, schema), storage_prefix=prefix,
                          project_root=os.path.join(SCALES, helpers))
        project.add_source("raw", "test_table", f"{data_dir.rstrip('/')}/test_table.parquet")
        for result in project.build([PythonModel("scaled", scaled_values), *further]):
            stored[result.relation] = project.model_relation(result.model)
    return _labelled({name: spark.table(quote(relation)) for name, relation in stored.items()})


BUILD_TWO_PROJECTS_SQL = """
SELECT 'kestrel-warehouse.ops-prod.scaled' AS relation, id, name, value * 2 AS value FROM test_table
UNION ALL SELECT 'kestrel-warehouse.ops_prod.scaled', id, name, value * 5 FROM test_table
UNION ALL SELECT 'kestrel-archive.ops-prod.scaled', id, name, value + 30 FROM test_table"""


def merge_into_own_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of all source rows takes over the peer table's changes and new rows, from its own stored result."""
    project = new_project(spark, data_dir, tables=("test_table", "peer_table"))
    project.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table")))
    project.run(PythonModel("m", lambda ctx, s: merge_rows(ctx.this(), ctx.source("raw", "peer_table"), ["id"])))
    return read_model(project, "m")


MERGE_INTO_OWN_TABLE_SQL = """
SELECT t.id, CASE WHEN p.id IS NULL THEN t.name ELSE p.name END AS name,
       CASE WHEN p.id IS NULL THEN t.value ELSE p.value END AS value
FROM test_table t LEFT JOIN peer_table p ON p.id = t.id
UNION ALL SELECT id, name, value FROM peer_table WHERE id NOT IN (SELECT id FROM test_table)"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A changed model is built beside the released table; every row whose number of copies would differ."""
    project = new_project(spark, data_dir)
    project.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table")))
    project.run(PythonModel("m_changed", lambda ctx, s: ctx.source("raw", "test_table").withColumn(
        "name", F.lower("name")).distinct()))
    return row_differences(read_model(project, "m"), read_model(project, "m_changed"))


COMPARE_MODEL_VERSIONS_SQL = """
WITH changed AS (SELECT DISTINCT id, lower(name) AS name, value FROM test_table),
both_versions AS (SELECT id, name, value, 1 AS released FROM test_table
                  UNION ALL SELECT id, name, value, 0 FROM changed)
SELECT id, name, value, CAST(sum(released) AS BIGINT) AS released_n, CAST(sum(1 - released) AS BIGINT) AS changed_n
FROM both_versions GROUP BY id, name, value HAVING sum(released) <> sum(1 - released)"""
