"""Builds that fail and are carried on, projects side by side, and tables brought up to date."""

import os
import sys

import pytest
from compare import assert_same_rows
from conftest import ODD

from modelwright import Project, PythonModel, SqlModel, Target
from modelwright.materialize import quote
from modelwright.operators.differences import row_differences
from modelwright.operators.merge import merge_rows
from modelwright.plans import project_builds
from modelwright.plans.project_models import read_model


def test_comparison_of_odd_rows(spark):
    assert_same_rows(project_builds.compare_model_versions(spark, ODD), project_builds.COMPARE_MODEL_VERSIONS_SQL, ODD)


def sql_model(name, value, **refs):
    return SqlModel(name, f"SELECT {value} AS v" + "".join(f" FROM {{{r}}}" for r in refs), "table", refs=refs)


def test_build_goes_on_and_a_later_session_builds_the_rest(spark):
    project = Project(spark)
    models = [sql_model("top", "v + 1", low="broken"), sql_model("apex", "v + 1", low="top"), sql_model("base", "1"),
              sql_model("broken", "CAST(raise_error('no') AS INT)", low="base"), sql_model("beside", "v + 9", low="base")]
    ended = {r.model: r for r in project.build(models, threads=2, keep_going=True)}
    assert {name: r.status for name, r in ended.items()} == {
        "base": "success", "beside": "success", "broken": "error", "top": "skipped", "apex": "skipped"}
    assert "no" in ended["broken"].error and ended["top"].rows_written is None
    assert not spark.catalog.tableExists(quote(project.model_relation("top")))

    later = Project(spark.newSession(), storage_prefix=project.storage_prefix)
    models[3] = sql_model("broken", "v + 100", low="base")
    assert [r.model for r in later.build(models, only_unbuilt=True)] == ["broken", "top", "apex"]
    assert read_model(later, "apex").first().v == 103
    assert later.build(models, only_unbuilt=True) == []


def test_measures_are_taken_while_rows_are_written(spark):
    project = Project(spark)
    total = {"total": "sum(CAST(v AS DECIMAL(28,0)))", "most": "max(v)"}
    # Made-up values: their sum is beyond 64 bits, and one is missing.
    rows = "SELECT * FROM VALUES (9223372036854775807), (9223372036854775807), (CAST(NULL AS BIGINT)) AS t(v)"
    models = [SqlModel("big", rows, "table", measures=total),
              SqlModel("none", "SELECT v FROM {big} WHERE v < 0", "table", refs={"big": "big"}, measures=total),
              SqlModel("broken", "SELECT CAST(raise_error('no') AS BIGINT) AS v", "table", measures=total),
              PythonModel("copy", lambda ctx, s: ctx.ref("big"), depends_on=["big"], measures={"rows": "count(v)"})]
    ended = {r.model: r for r in project.build(models, keep_going=True)}
    assert ended["big"].rows_written == 3 and ended["big"].measures == {"total": 2 * (2**63 - 1), "most": 2**63 - 1}
    assert ended["none"].rows_written == 0 and ended["none"].measures == {"total": None, "most": None}
    assert ended["broken"].status == "error" and ended["broken"].measures == {}
    assert ended["copy"].measures == {"rows": 2}


def test_models_of_a_build_that_was_lost_count_as_unbuilt(spark):
    project, model = Project(spark), sql_model("m", "1")
    project.build([model], keep_going=True)
    project.history.record("lost", [project._result(model, "planned")])
    assert [r.status for r in project.build([model], only_unbuilt=True)] == ["success"]


def test_first_error_ends_an_ordinary_build(spark):
    project = Project(spark)
    with pytest.raises(Exception, match="no"):
        project.build([sql_model("broken", "CAST(raise_error('no') AS INT)"), sql_model("next", "1")])
    assert not spark.catalog.tableExists(quote(project.model_relation("next")))


def test_a_build_without_its_variable_fails_and_writes_nothing(spark):
    env = {}
    project, model = project_builds.environment_project(spark, env, "mw_no_variable")
    with pytest.raises(KeyError, match="WAREHOUSE_DB"):
        project.run(model)
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith("mw_no_variable")]


def test_databases_schemas_and_names_that_look_alike_stay_apart(spark):
    places = [("a_b", "c"), ("a", "b_c"), ("a-b", "c"), ("a__b", "c"), ("a", "b__c"), ("A", "b_c")]
    project = Project(spark, target=Target("a", "x"))
    stored = [project.storage_database(schema, database) for database, schema in places]
    assert stored[1] == stored[5] and len(set(stored)) == 5


def test_projects_keep_helpers_of_one_name_apart_on_executors(spark, tmp_path):
    def answers(batches):
        import same_helper

        for batch in batches:
            yield batch.assign(id=same_helper.ANSWER)

    projects = []
    for answer in (7, 8):
        root = tmp_path / str(answer)
        root.mkdir()
        (root / "same_helper.py").write_text(f"ANSWER = {answer}\n")
        projects.append(Project(spark, project_root=str(root)))
    includes = list(spark.sparkContext._python_includes)
    for project, answer in zip(projects * 2, (7, 8, 7, 8)):
        project.run(PythonModel("m", lambda ctx, s: s.range(20).mapInPandas(answers, "id long")))
        assert {r.id for r in read_model(project, "m").collect()} == {answer}
    assert spark.sparkContext._python_includes == includes and str(tmp_path) not in os.pathsep.join(sys.path)


def test_merge_takes_over_changes_and_new_rows(spark):
    columns = "id long, name string, value long"
    stored = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, "c", 3), (None, "d", 4)], columns)
    incoming = spark.createDataFrame([(1, None, 10), (3, "new", None), (None, "e", 5)], columns)
    merged = merge_rows(stored, incoming, ["id"])
    expected = [(1, None, 10)] * 3 + [(2, "c", 3), (3, "new", None), (None, "e", 5)]
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(expected, key=repr)
    again = merge_rows(merged, incoming, ["id"])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(expected, key=repr)
    some = merge_rows(stored, incoming.select("id", "value"), ["id"]).filter("id = 1 OR id = 3")
    assert sorted(map(tuple, some.collect()), key=repr) == [(1, "a", 10), (1, "a", 10), (1, "b", 10), (3, None, None)]


def test_a_failed_merge_leaves_the_table(spark):
    project = Project(spark)
    project.run(PythonModel("m", lambda ctx, s: s.range(3).selectExpr("id", "id AS value")))
    twice = spark.createDataFrame([(7, 1), (7, 1)], "id long, value long")
    with pytest.raises(Exception, match="not unique"):
        project.run(PythonModel("m", lambda ctx, s: merge_rows(ctx.this(), twice, ["id"])))
    assert read_model(project, "m").count() == 3


def test_differences_count_copies(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "id long, name string")
    new = spark.createDataFrame([(None, 1), ("x", 2), ("Y", 3)], "name string, id long")
    found = row_differences(old, new)
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, None, 2, 1), (3, "Y", 0, 1), (3, "y", 1, 0)]
    assert row_differences(old, old).count() == 0
    with pytest.raises(ValueError, match="different columns"):
        row_differences(old, new.drop("name"))
