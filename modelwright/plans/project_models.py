"""Jobs that build models of the sample project and read back what they stored.

The sample project (``sample_project/``) has one source, ``raw.test_table`` (id, name, value in
cents), and seven models: a plus-10 SQL view, a plus-30 SQL table, a Python model combining the
source with the view row for row, two Python models using project helpers (one imported at module
level, one inside the model function), and two models with empty results. Each job takes the
folder of input Parquet files and returns a DataFrame over the relation it stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.materialize import quote, relation_kind
from modelwright.operators.align import align_by_key
from modelwright.project import ModelResult, Project, PythonModel, SqlModel, Target

SAMPLE_ROOT = os.path.join(os.path.dirname(__file__), "sample_project")
MODELS_DIR = os.path.join(SAMPLE_ROOT, "models")

# Target of the sample project: warehouse database and output schema.
TARGET = Target(database="kestrel-warehouse", schema="dest")
SETTINGS = {"python_model": {"multiplier": 3}, "config_parameter": {"multiplier": 3}}


def new_project(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("test_table",), **kw) -> Project:
    """A project with fresh storage, the given Parquet tables declared as ``raw.<table>``."""
    project = Project(spark, target=TARGET, settings=SETTINGS, project_root=SAMPLE_ROOT, **kw)
    for table in tables:
        project.add_source("raw", table, f"{data_dir.rstrip('/')}/{table}.parquet")
    return project


def _sql(name: str) -> str:
    with open(os.path.join(MODELS_DIR, f"{name}.sql")) as fh:
        return fh.read().strip()


def view_model(name: str = "sql_model_view") -> SqlModel:
    return SqlModel(name, _sql("sql_model_view"), "view", sources={"source": ("raw", "test_table")})


def table_model(name: str = "sql_model_table") -> SqlModel:
    return SqlModel(name, _sql("sql_model_table"), "table", sources={"source": ("raw", "test_table")})


def sample_models(project: Project) -> list[SqlModel | PythonModel]:
    """The project's seven models, in no particular order (``Project.build`` orders them)."""
    def load(name, **kw):
        return project.load_python_model(os.path.join(MODELS_DIR, f"{name}.py"), name, **kw)

    return [
        load("python_model", depends_on=["sql_model_view"]),
        view_model(),
        table_model(),
        load("python_model_with_import"),
        load("python_model_function_import"),
        load("python_model_empty_df"),
        load("python_model_zero_rows"),
    ]


def read_model(project: Project, name: str) -> DataFrame:
    return project.spark.table(quote(project.model_relation(name)))


def results_frame(spark: SparkSession, results: list[ModelResult]) -> DataFrame:
    rows = [(r.model, r.materialized, r.relation, r.rows_written, r.status) for r in results]
    return spark.createDataFrame(
        rows, "model string, materialized string, relation string, rows_written bigint, status string"
    )


# Jobs -------------------------------------------------------------------------------------------


def build_view_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the plus-10 SQL model as a view and read it back by name."""
    project = new_project(spark, data_dir)
    project.run(view_model())
    return read_model(project, "sql_model_view")


def build_table_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the plus-30 SQL model as a table and read it back by name."""
    project = new_project(spark, data_dir)
    project.run(table_model())
    return read_model(project, "sql_model_table")


def build_python_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view, then the Python model combining it with the source (multiplier 3)."""
    project = new_project(spark, data_dir)
    models = {m.name: m for m in sample_models(project)}
    project.build([models["sql_model_view"], models["python_model"]])
    return read_model(project, "python_model")


def build_python_model_with_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Python model doubling every value through a project helper imported at module level."""
    project = new_project(spark, data_dir)
    model = project.load_python_model(os.path.join(MODELS_DIR, "python_model_with_import.py"))
    project.run(model)
    return read_model(project, model.name)


def build_python_model_function_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Python model adding 20 to every value through a helper imported inside the model function."""
    project = new_project(spark, data_dir)
    model = project.load_python_model(os.path.join(MODELS_DIR, "python_model_function_import.py"))
    project.run(model)
    return read_model(project, model.name)


def run_model_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models in dependency order; one row per model with rows written."""
    project = new_project(spark, data_dir, count_inputs=True)
    results = project.build(sample_models(project), threads=4)
    return results_frame(spark, results)


def read_ref_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Python model reading the view and the table models by name: table minus view, per row."""
    project = new_project(spark, data_dir)

    def difference(ctx, session):
        from modelwright.operators.align import align_by_position

        v = ctx.ref("v")
        t = ctx.ref("t")
        order = [F.col("id"), F.col("value").asc_nulls_first(), F.col("name").asc_nulls_first()]
        return align_by_position(t, order, v, order, {"value": F.col("value") - F.col("other_value")},
                                 keep=["id", "name", "value"])

    project.build([view_model("v"), table_model("t"), PythonModel("d", difference, depends_on=["v", "t"])])
    return read_model(project, "d")


def switch_table_to_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model m: table (+30), then view (+10), then table (+30); one relation named m each time."""
    project = new_project(spark, data_dir)
    for model in (table_model("m"), view_model("m"), table_model("m")):
        project.run(model)
        kind = relation_kind(spark, project.model_relation("m"))
        if kind != model.materialized:
            raise RuntimeError(f"expected a {model.materialized} named m, found {kind}")
        _no_leftovers(project, "m")
    return read_model(project, "m")


def failed_rebuild_keeps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build m (+30), rebuild it with a version dividing by value (fails on zeros); m survives."""
    project = new_project(spark, data_dir)
    project.run(table_model("m"))
    failing = SqlModel(
        "m", "SELECT id, name, CASE WHEN value = 0 THEN raise_error('division by zero') "
             "ELSE 1000000000000 DIV value END AS value FROM {source}", "table",
        sources={"source": ("raw", "test_table")},
    )
    try:
        project.run(failing)
    except Exception:
        pass
    else:
        raise RuntimeError("the failing rebuild of m did not fail")
    _no_leftovers(project, "m")
    return read_model(project, "m")


def none_result_keeps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Python model stores +30, then returns nothing on rerun: no write, success, table kept."""
    project = new_project(spark, data_dir)
    first = PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table").withColumn("value", F.col("value") + 30))
    project.run(first)
    result = project.run(PythonModel("m", lambda ctx, s: None))
    if result.status != "success" or result.rows_written is not None:
        raise RuntimeError("a model returning nothing must succeed without writing")
    return read_model(project, "m")


def overwrite_with_fewer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all of the source, then rebuild with ids divisible by 3 and columns id, value."""
    project = new_project(spark, data_dir)
    project.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table")))
    project.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table")
                            .filter(F.col("id") % 3 == 0).select("id", "value")))
    return read_model(project, "m")


def row_count_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and written, as reported by the run of a model keeping even ids."""
    project = new_project(spark, data_dir, count_inputs=True)
    result = project.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table").filter(F.col("id") % 2 == 0)))
    stored = read_model(project, "m").count()
    if stored != result.rows_written:
        raise RuntimeError(f"reported {result.rows_written} rows written, table holds {stored}")
    return spark.createDataFrame(
        [(result.rows_read["raw.test_table"], result.rows_written)], "rows_read bigint, rows_written bigint"
    )


def zero_column_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model dropping every column of the source: stored as ``_dummy`` = 0 … n-1."""
    project = new_project(spark, data_dir)
    project.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table").select()))
    return read_model(project, "m")


def config_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply values by the multiplier from the model's settings (a SQL parameter)."""
    project = new_project(spark, data_dir)
    model = SqlModel("config_parameter", "SELECT id, name, value * :multiplier AS value FROM {source}", "table",
                     sources={"source": ("raw", "test_table")})
    project.run(model)
    return read_model(project, "config_parameter")


def manifest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model manifest as a table, replacing the previous snapshot, and read it back."""
    project = new_project(spark, data_dir, tables=("model_nodes",))
    project.run(PythonModel("manifest_snapshot", lambda ctx, s: ctx.source("raw", "model_nodes")))
    return read_model(project, "manifest_snapshot")


def pandas_style_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """pandas syntax on the peer table keyed by id: (value + (value + 10)) × 3, stored as a table."""
    project = new_project(spark, data_dir, tables=("peer_table",))

    def model(ctx, session):
        source = ctx.source_pandas("raw", "peer_table", index="id")
        image = ctx.source_pandas("raw", "peer_table", index="id")
        image["value"] = image["value"] + 10
        image["value"] = (source["value"] + image["value"]) * 3
        return image

    project.run(PythonModel("pandas_style_model", model))
    return read_model(project, "pandas_style_model")


def align_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source row plus the peer row of the same id (null without one); unique peer ids."""
    project = new_project(spark, data_dir, tables=("test_table", "peer_table"))

    def model(ctx, session):
        test = ctx.source("raw", "test_table")
        peer = ctx.source("raw", "peer_table").select("id", "value")
        return align_by_key(test, peer, ["id"], {"value": F.col("value") + F.col("other_value")})

    project.run(PythonModel("align_by_key", model))
    return read_model(project, "align_by_key")


def _no_leftovers(project: Project, name: str) -> None:
    database = project.model_relation(name).rsplit(".", 1)[0]
    for t in project.spark.catalog.listTables(database):
        if t.name.startswith(f"{name}__"):
            raise RuntimeError(f"staging relation left behind: {t.name}")


# DuckDB statements of what the jobs above store, over the raw tables (used by the tests).
BUILD_VIEW_MODEL_SQL = "SELECT id, name, value + 10 AS value FROM test_table"
BUILD_TABLE_MODEL_SQL = "SELECT id, name, value + 30 AS value FROM test_table"
BUILD_PYTHON_MODEL_SQL = "SELECT id, name, (value + (value + 10)) * 3 AS value FROM test_table"
BUILD_PYTHON_MODEL_WITH_IMPORT_SQL = "SELECT id, name, value * 2 AS value FROM test_table"
BUILD_PYTHON_MODEL_FUNCTION_IMPORT_SQL = "SELECT id, name, value + 20 AS value FROM test_table"
CONFIG_PARAMETER_SQL = "SELECT id, name, value * 3 AS value FROM test_table"
OVERWRITE_WITH_FEWER_COLUMNS_SQL = "SELECT id, value FROM test_table WHERE id % 3 = 0"
ROW_COUNT_METRICS_SQL = "SELECT count(*) AS rows_read, count(*) FILTER (WHERE id % 2 = 0) AS rows_written FROM test_table"
ZERO_COLUMN_RESULT_SQL = "SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS _dummy FROM test_table"
MANIFEST_SNAPSHOT_SQL = "SELECT * FROM model_nodes"
PANDAS_STYLE_MODEL_SQL = "SELECT id, name, (value + (value + 10)) * 3 AS value FROM peer_table"
READ_REF_CHAIN_SQL = "SELECT id, name, CASE WHEN value IS NOT NULL THEN 20 END AS value FROM test_table"


def scan_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and columns of a registered table, read by its qualified catalog name."""
    project = new_project(spark, data_dir)
    return spark.table(quote(project.source_relation("raw", "test_table")))


def read_source(spark: SparkSession, data_dir: str, env: dict[str, str] | None = None) -> DataFrame:
    """Resolve the declared source ``raw.test_table`` to its relation name (filling environment
    templates), register the table found under that name, and read it through a model context."""
    from modelwright.plans.manifest_reports import resolve_sources

    declared = resolve_sources(spark, data_dir, env).filter(
        (F.col("source_name") == "raw") & (F.col("table_name") == "test_table") & (F.col("status") == "ok")
    ).select("relation").first()
    if declared is None:
        raise KeyError("source raw.test_table is not declared or cannot be resolved")
    database, schema, identifier = declared.relation.split(".", 2)
    project = Project(spark, target=Target(database, "dest"), settings=SETTINGS)
    project.add_source("raw", "test_table", f"{data_dir.rstrip('/')}/{identifier}.parquet", schema=schema)
    model = PythonModel("read_source", lambda ctx, s: ctx.source("raw", "test_table"))
    project.run(model)
    return read_model(project, "read_source")


def aliased_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model with an alias is stored, and read back, under the alias instead of its name."""
    project = new_project(spark, data_dir)
    model = SqlModel("staging_copy", "SELECT * FROM {source}", "table", sources={"source": ("raw", "test_table")},
                     alias="test_table_copy")
    result = project.run(model)
    if not result.relation.endswith(".test_table_copy"):
        raise RuntimeError(f"model written to {result.relation}, not its alias")
    return spark.table(quote(project.physical_name(TARGET.schema, "test_table_copy")))


def zero_row_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a full table with a frame that has a column but no rows; report what is stored."""
    import pandas as pd

    project = new_project(spark, data_dir)
    project.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table")))
    project.run(PythonModel("m", lambda ctx, s: pd.DataFrame(columns=["col"])))
    stored = read_model(project, "m")
    return stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(",".join(stored.columns)).alias("column_names"), "n_rows"
    )


def sql_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL model selecting columns and an expression aliased to an input column's name."""
    project = new_project(spark, data_dir)
    project.run(SqlModel("sql_projection", "SELECT id, value + 10 AS value FROM {source}", "view",
                         sources={"source": ("raw", "test_table")}))
    return read_model(project, "sql_projection")


SCAN_RELATION_SQL = "SELECT * FROM test_table"
ZERO_ROW_RESULT_SQL = "SELECT 'col' AS column_names, CAST(0 AS BIGINT) AS n_rows"
SQL_PROJECTION_SQL = "SELECT id, value + 10 AS value FROM test_table"
RUN_MODEL_PROJECT_SQL = """
SELECT m.model, m.materialized, 'kestrel-warehouse.dest.' || m.model AS relation,
       CAST(CASE m.kind WHEN 'data' THEN (SELECT count(*) FROM test_table) WHEN 'empty' THEN 0 END AS BIGINT)
         AS rows_written,
       'success' AS status
FROM (VALUES ('sql_model_view', 'view', 'view'), ('sql_model_table', 'table', 'data'),
             ('python_model', 'table', 'data'), ('python_model_with_import', 'table', 'data'),
             ('python_model_function_import', 'table', 'data'), ('python_model_empty_df', 'table', 'empty'),
             ('python_model_zero_rows', 'table', 'empty')) AS m(model, materialized, kind)"""
