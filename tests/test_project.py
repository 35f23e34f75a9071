"""Building models: the sample project's golden results, and how tables and views are replaced."""

import os
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelwright import Project, PythonModel, SqlModel, Target
from modelwright.materialize import quote, relation_kind
from modelwright.plans import project_models

# Made-up two-row source: the shape of the sample project's input.
GOLDEN_ROWS = [(1, "alice", 100), (2, "bob", 200)]


@pytest.fixture()
def golden(spark, tmp_path):
    path = str(tmp_path / "test_table")
    spark.createDataFrame(GOLDEN_ROWS, "id bigint, name string, value bigint").write.parquet(path)
    project = Project(spark, target=Target("kestrel-warehouse", "dest"), settings=project_models.SETTINGS,
                      project_root=project_models.SAMPLE_ROOT, count_inputs=True)
    project.add_source("raw", "test_table", path)
    return project


def values(project, name):
    rows = project.spark.table(quote(project.model_relation(name))).orderBy("id").collect()
    return [tuple(r) for r in rows]


def test_sample_project_golden_results(golden):
    results = {r.model: r for r in golden.build(project_models.sample_models(golden))}
    assert values(golden, "sql_model_view") == [(1, "alice", 110), (2, "bob", 210)]
    assert values(golden, "sql_model_table") == [(1, "alice", 130), (2, "bob", 230)]
    assert values(golden, "python_model") == [(1, "alice", 630), (2, "bob", 1230)]
    assert values(golden, "python_model_with_import") == [(1, "alice", 200), (2, "bob", 400)]
    assert values(golden, "python_model_function_import") == [(1, "alice", 120), (2, "bob", 220)]
    empty = golden.spark.table(quote(golden.model_relation("python_model_empty_df")))
    assert empty.schema.simpleString() == "struct<_dummy:bigint>" and empty.count() == 0
    zero = golden.spark.table(quote(golden.model_relation("python_model_zero_rows")))
    assert zero.schema.simpleString() == "struct<col:string>" and zero.count() == 0
    assert results["sql_model_view"].materialized == "view" and results["sql_model_view"].rows_written is None
    assert results["python_model"].rows_written == 2
    assert results["python_model"].relation == "kestrel-warehouse.dest.python_model"
    assert results["python_model"].rows_read == {"raw.test_table": 2, "sql_model_view": 2}


def test_view_built_before_python_model_whatever_the_order(golden):
    models = {m.name: m for m in project_models.sample_models(golden)}
    results = golden.build([models["python_model"], models["sql_model_view"]])
    assert [r.model for r in results] == ["sql_model_view", "python_model"]


def test_failed_rebuild_keeps_previous_table(golden, spark):
    golden.run(project_models.table_model("m"))
    database = golden.model_relation("m").rsplit(".", 1)[0]
    before = sorted(t.name for t in spark.catalog.listTables(database))
    broken = SqlModel("m", "SELECT id, name, 1 DIV (value - value) AS value FROM {source}", "table",
                      sources={"source": ("raw", "test_table")})
    with pytest.raises(Exception):
        golden.run(broken)
    assert values(golden, "m") == [(1, "alice", 130), (2, "bob", 230)]
    # no staging table of the failed build is left beside the kept one
    assert "m" in before
    assert sorted(t.name for t in spark.catalog.listTables(database)) == before


def test_model_raising_before_the_write_keeps_table(golden):
    golden.run(project_models.table_model("m"))

    def broken(ctx, session):
        raise ValueError("model code failed")

    with pytest.raises(ValueError):
        golden.run(PythonModel("m", broken))
    assert values(golden, "m") == [(1, "alice", 130), (2, "bob", 230)]


def test_rerun_replaces_rows_and_columns(golden):
    golden.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table")))
    golden.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table").filter("id = 2").select("value")))
    stored = golden.spark.table(quote(golden.model_relation("m")))
    assert stored.columns == ["value"] and [r.value for r in stored.collect()] == [200]


def test_model_may_read_its_own_previous_table(golden):
    golden.run(PythonModel("m", lambda ctx, s: ctx.source("raw", "test_table")))
    golden.run(PythonModel("m", lambda ctx, s: ctx.ref("m").withColumn("value", F.col("value") + 1)))
    assert values(golden, "m") == [(1, "alice", 101), (2, "bob", 201)]


def test_none_result_writes_nothing(golden, spark):
    result = golden.run(PythonModel("never_written", lambda ctx, s: None))
    assert result.status == "success" and result.rows_written is None
    assert relation_kind(spark, golden.model_relation("never_written")) is None


def test_switching_materialization_replaces_the_other_kind(golden, spark):
    golden.run(project_models.table_model("m"))
    name = golden.model_relation("m")
    assert relation_kind(spark, name) == "table"
    golden.run(project_models.view_model("m"))
    assert relation_kind(spark, name) == "view"
    golden.run(project_models.table_model("m"))
    assert relation_kind(spark, name) == "table"
    assert values(golden, "m") == [(1, "alice", 130), (2, "bob", 230)]


def test_view_follows_source_and_table_does_not(golden, spark, tmp_path):
    path = str(tmp_path / "changing")
    spark.createDataFrame(GOLDEN_ROWS, "id bigint, name string, value bigint").write.parquet(path)
    golden.add_source("raw", "changing", path)
    golden.run(SqlModel("v", "SELECT id, value + 10 AS value FROM {s}", "view", sources={"s": ("raw", "changing")}))
    golden.run(SqlModel("t", "SELECT id, value + 30 AS value FROM {s}", "table", sources={"s": ("raw", "changing")}))
    spark.createDataFrame([(2, "bob", 200)], "id bigint, name string, value bigint").write.mode(
        "overwrite").parquet(path)
    spark.catalog.refreshTable(quote(golden.source_relation("raw", "changing")))
    assert values(golden, "v") == [(2, 210)]
    assert values(golden, "t") == [(1, 130), (2, 230)]


def test_invalid_materializations_and_unknown_names_fail(golden):
    with pytest.raises(ValueError):
        golden.run(PythonModel("p", lambda ctx, s: ctx.source("raw", "test_table"), materialized="view"))
    with pytest.raises(ValueError):
        golden.run(SqlModel("e", "SELECT 1", "incremental"))
    with pytest.raises(KeyError):
        golden.run(PythonModel("u", lambda ctx, s: ctx.source("raw", "missing")))
    with pytest.raises(KeyError):
        golden.run(PythonModel("r", lambda ctx, s: ctx.ref("no_such_model")))


def test_zero_column_frame_numbers_rows(golden):
    golden.run(PythonModel("z", lambda ctx, s: pd.DataFrame(index=range(3))))
    stored = golden.spark.table(quote(golden.model_relation("z")))
    assert sorted(r._dummy for r in stored.collect()) == [0, 1, 2]


def test_exact_64_bit_values_and_other_types_round_trip(golden, spark):
    # Made-up rows covering 2^53 + 1, null, decimal, timestamp, binary, array, struct and map.
    df = spark.sql("""
        SELECT * FROM VALUES
          (9007199254740993L, CAST(NULL AS BIGINT), 12345678901234567890.123BD, TIMESTAMP_NTZ'2026-01-02 03:04:05.678901',
           X'00ff', array('a', 'a', NULL), named_struct('x', 1, 'y', 'z'), map('k', 1.5D)),
          (-9007199254740993L, 7L, NULL, NULL, NULL, array(), NULL, NULL)
        AS t(big, maybe, dec, ts, bin, arr, st, mp)""")
    golden.run(PythonModel("types", lambda ctx, s: df))
    stored = spark.table(quote(golden.model_relation("types")))
    assert stored.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(str, stored.collect())) == sorted(map(str, df.collect()))


def test_config_parameter_changes_without_code_change(golden):
    model = SqlModel("cfg", "SELECT id, value * :multiplier AS value FROM {s}", "table",
                     sources={"s": ("raw", "test_table")}, config={"multiplier": 7})
    golden.run(model)
    assert values(golden, "cfg") == [(1, 700), (2, 1400)]


def test_project_root_restored_after_model(golden):
    golden.run(golden.load_python_model(os.path.join(project_models.MODELS_DIR, "python_model_function_import.py")))
    assert golden.project_root not in sys.path


def test_helper_without_init_imports_on_executors(golden, spark):
    def use_helper(batches):
        from helpers.arith import multiply

        for pdf in batches:
            yield pdf.assign(value=multiply(pdf["value"], 3))

    with golden.helpers_importable():
        df = spark.table(quote(golden.source_relation("raw", "test_table"))).mapInPandas(
            use_helper, "id bigint, name string, value bigint")
        assert sorted(r.value for r in df.collect()) == [300, 600]


def test_pandas_syntax_pairs_by_key_and_refuses_unkeyed_pairing(golden, spark):
    def keyed(ctx, session):
        a = ctx.source_pandas("raw", "test_table", index="id")
        b = ctx.source_pandas("raw", "test_table", index="id")
        b["value"] = (a["value"] + b["value"]) * 3
        return b

    golden.run(PythonModel("keyed", keyed))
    assert values(golden, "keyed") == [(1, "alice", 600), (2, "bob", 1200)]

    def unkeyed(ctx, session):
        a = ctx.source_pandas("raw", "test_table")
        b = ctx.source_pandas("raw", "test_table")
        b["value"] = a["value"] + b["value"]
        return b

    with pytest.raises(ValueError):
        golden.run(PythonModel("unkeyed", unkeyed))


def test_partitioned_and_bucketed_tables(golden, spark):
    golden.run(PythonModel("parts", lambda ctx, s: ctx.source("raw", "test_table"), partition_by=["name"]))
    golden.run(SqlModel("buckets", "SELECT * FROM {s}", "table", sources={"s": ("raw", "test_table")},
                        bucket_by=(4, ["id"])))
    parts = spark.table(quote(golden.model_relation("parts")))
    assert sorted(map(tuple, parts.select("id", "name", "value").collect())) == GOLDEN_ROWS
    plan = parts.filter("name = 'bob'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bob" in plan
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(golden.model_relation('buckets'))}").collect()
    assert any(r.col_name == "Num Buckets" and r.data_type == "4" for r in detail)


def test_concurrent_build_matches_sequential(golden):
    results = golden.build(project_models.sample_models(golden), threads=4)
    assert {r.model for r in results} == {
        "sql_model_view", "sql_model_table", "python_model", "python_model_with_import",
        "python_model_function_import", "python_model_empty_df", "python_model_zero_rows"}
    names = [r.model for r in results]
    assert names.index("sql_model_view") < names.index("python_model")
    assert values(golden, "python_model") == [(1, "alice", 630), (2, "bob", 1230)]
    assert values(golden, "python_model_function_import") == [(1, "alice", 120), (2, "bob", 220)]
    assert golden.project_root not in sys.path


def test_view_follows_changed_input_types(golden, spark, tmp_path):
    path = str(tmp_path / "typed")
    spark.createDataFrame([(1, 100)], "id bigint, value bigint").write.parquet(path)
    golden.add_source("raw", "typed", path)
    golden.run(SqlModel("tv", "SELECT id, value FROM {s}", "view", sources={"s": ("raw", "typed")}))
    spark.createDataFrame([(1, 0.5)], "id bigint, value double").write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE {quote(golden.source_relation('raw', 'typed'))}")
    golden.add_source("raw", "typed", path)
    assert values(golden, "tv") == [(1, 0.5)]


def test_failed_switch_between_table_and_view_keeps_the_old_relation(spark):
    from modelwright.materialize import relation_kind, replace_table, replace_view

    spark.sql("CREATE DATABASE IF NOT EXISTS switch_test")
    replace_table(spark.range(3).toDF("n"), "switch_test.kept")
    with pytest.raises(Exception, match="missing_column"):
        replace_view(spark, "switch_test.kept", "SELECT missing_column FROM range(2)")
    assert spark.table("switch_test.kept").count() == 3
    replace_view(spark, "switch_test.kept", "SELECT id AS n FROM range(2)")
    assert relation_kind(spark, "switch_test.kept") == "view" and spark.table("switch_test.kept").count() == 2
    replace_table(spark.range(4).toDF("n"), "switch_test.kept")
    assert relation_kind(spark, "switch_test.kept") == "table" and spark.table("switch_test.kept").count() == 4
    assert spark.sql("SHOW TABLES IN switch_test").count() == 1


def test_projects_use_their_own_helpers_of_one_name(spark, tmp_path):
    for answer in (1, 2):
        root = tmp_path / str(answer)
        root.mkdir()
        (root / "same_named_helper.py").write_text(f"ANSWER = {answer}\n")
        project = Project(spark, project_root=str(root))
        with project.helpers_importable():
            import same_named_helper

            assert same_named_helper.ANSWER == answer
