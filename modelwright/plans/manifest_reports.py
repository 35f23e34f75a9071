"""Jobs over the project manifest: models (``model_nodes``), their settings (``model_settings``),
declared sources (``source_decls``) and connection targets (``targets``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.functions.text import clean_lower, strip_space
from modelwright.operators import graph
from modelwright.sources.declarations import resolve_declarations
from modelwright.sources.tables import read_table

# Target default database for models that do not name one.
DEFAULT_DATABASE = "kestrel-warehouse"
# Environment visible to source declarations: variable name -> value.
DEFAULT_ENVIRONMENT = {"WAREHOUSE_DB": "kestrel-warehouse", "OPS_SCHEMA": "ops_prod"}

# Import lines in model code: 'import M' or 'from M import ', after optional spaces or tabs.
IMPORT_LINE = r"^([ \t]*)(?:import ([A-Za-z0-9_.]+)|from ([A-Za-z0-9_.]+) import )"


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_nodes")


def model_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build level of every model; null on or behind a dependency cycle."""
    nodes = _nodes(spark, data_dir).select("node_id", "unique_id", "depends_on")
    return graph.build_levels(nodes, graph.model_edges(nodes))


def _successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs").filter(clean_lower(F.col("status")) == "success")


def build_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """What bounds a build with unlimited threads: when each model can be ready at the earliest, in
    microseconds from the start, and the dependency it waits for. A model takes as long as its latest
    finished successful run did, or no time without one; null on or behind a cycle."""
    nodes = _nodes(spark, data_dir).select("node_id", "unique_id", "depends_on")
    took = F.unix_micros(F.col("completed_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    runs = _successful_runs(spark, data_dir).filter("completed_at IS NOT NULL").groupBy("node_id").agg(
        F.max_by(took, F.struct("started_at", "run_id")).alias("took"))
    weighted = nodes.join(runs, "node_id", "left").select("node_id", F.coalesce("took", F.lit(0)).alias("weight"))
    return graph.longest_paths(weighted, graph.model_edges(nodes)).select(
        "node_id", F.col("total").alias("ready_us"), F.col("via").alias("waits_for"))


def changed_models_to_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models that changed since their last successful run started, or never had one, and all models that
    depend on them, with the fewest steps to a changed one."""
    nodes = _nodes(spark, data_dir).select("node_id", "unique_id", "depends_on", "updated_at")
    built = _successful_runs(spark, data_dir).groupBy("node_id").agg(F.max("started_at").alias("built_at"))
    changed = nodes.join(built, "node_id", "left").filter(F.col("built_at").isNull() | (F.col("updated_at") > F.col("built_at")))
    steps = graph.nearest_steps(graph.model_edges(nodes), changed)
    return nodes.join(steps, "node_id").select("node_id", "unique_id", "steps")


def model_dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models on a dependency cycle, with the size of their cycle group."""
    nodes = _nodes(spark, data_dir).select("node_id", "unique_id", "depends_on")
    groups = graph.cycle_groups(graph.reachability(graph.model_edges(nodes)))
    return groups.join(nodes.select("node_id", "unique_id"), "node_id").select("node_id", "unique_id", "group_size")


def model_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (model, upstream model) pair with the shortest number of dependency steps."""
    nodes = _nodes(spark, data_dir).select("node_id", "unique_id", "depends_on")
    reach = graph.reachability(graph.model_edges(nodes))
    return reach.select(F.col("src").alias("node_id"), F.col("dst").alias("ancestor_id"),
                        F.col("steps").cast("int"))


def downstream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: direct dependents and all models depending on it directly or indirectly."""
    nodes = _nodes(spark, data_dir).select("node_id", "unique_id", "depends_on")
    edges = graph.model_edges(nodes)
    return graph.downstream(nodes, edges, graph.reachability(edges))


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referenced source table: models reading it directly, and through other models."""
    nodes = _nodes(spark, data_dir).select("node_id", "unique_id", "depends_on")
    edges = graph.model_edges(nodes)
    return graph.source_usage(graph.source_references(nodes), graph.reachability(edges))


def python_helper_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modules imported by Python models, at module level or inside the model function."""
    nodes = _nodes(spark, data_dir).filter(clean_lower(F.col("language")) == "python")
    lines = nodes.select("node_id", F.explode(F.split("raw_code", "\r\n|\r|\n")).alias("line"))
    found = lines.filter(F.col("line").rlike(IMPORT_LINE)).select(
        "node_id",
        F.coalesce(
            F.nullif(F.regexp_extract("line", IMPORT_LINE, 2), F.lit("")),
            F.regexp_extract("line", IMPORT_LINE, 3),
        ).alias("module"),
        F.when(F.regexp_extract("line", IMPORT_LINE, 1) == "", F.lit("module")).otherwise(F.lit("function")).alias(
            "placement"
        ),
    )
    return found.distinct()


def models_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models per tag, tags compared trimmed and lower-cased."""
    tags = _nodes(spark, data_dir).select("node_id", F.explode("tags").alias("tag"))
    tags = tags.select("node_id", clean_lower(F.col("tag")).alias("tag")).filter(F.col("tag") != "").distinct()
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("models"))


def resolve_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per (model, setting), with integer settings read as numbers."""
    settings = read_table(spark, data_dir, "model_settings").dropDuplicates(["node_id", "setting"])
    trimmed = strip_space(F.col("setting_value"))
    as_int = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
    return settings.select("node_id", "setting", "setting_value", as_int.alias("as_integer"))


RESOLVE_MODEL_SETTINGS_SQL = """
SELECT DISTINCT node_id, setting, setting_value,
       CASE WHEN regexp_full_match(trim(setting_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(setting_value) AS BIGINT)
       END AS as_integer
FROM model_settings"""


def invalid_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings whose value the build cannot use, one row per (model, setting): a missing value,
    an integer setting (``multiplier``, ``batch_size``, ``timeout_s``) that is not a whole number,
    ``enabled`` that is not true/false in any case, or a blank ``owner``. Surrounding space is
    allowed everywhere. A single scan with a de-duplication on (model, setting).
    """
    settings = resolve_model_settings(spark, data_dir)
    value = clean_lower(F.col("setting_value"))
    reason = (
        F.when(F.col("setting_value").isNull(), F.lit("missing value"))
        .when(F.col("setting").isin("multiplier", "batch_size", "timeout_s") & F.col("as_integer").isNull(),
              F.lit("not an integer"))
        .when((F.col("setting") == "enabled") & ~value.isin("true", "false"), F.lit("not a boolean"))
        .when((F.col("setting") == "owner") & (value == ""), F.lit("blank owner"))
    )
    return settings.select("node_id", "setting", "setting_value", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


INVALID_MODEL_SETTINGS_SQL = """
WITH s AS (SELECT DISTINCT node_id, setting, setting_value FROM model_settings)
SELECT * FROM (
  SELECT node_id, setting, setting_value,
         CASE WHEN setting_value IS NULL THEN 'missing value'
              WHEN setting IN ('multiplier', 'batch_size', 'timeout_s')
                   AND NOT coalesce(regexp_full_match(trim(setting_value), '[+-]?[0-9]+')
                                    AND TRY_CAST(trim(setting_value) AS BIGINT) IS NOT NULL, false)
                THEN 'not an integer'
              WHEN setting = 'enabled' AND lower(trim(setting_value)) NOT IN ('true', 'false') THEN 'not a boolean'
              WHEN setting = 'owner' AND trim(setting_value) = '' THEN 'blank owner'
         END AS reason
  FROM s) WHERE reason IS NOT NULL"""


def validate_model_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models that cannot be built: unsupported language/materialization, or unknown model refs."""
    nodes = _nodes(spark, data_dir)
    language = clean_lower(F.col("language"))
    materialized = F.coalesce(
        clean_lower(F.col("materialized")),
        F.when(language == "sql", F.lit("view")).when(language == "python", F.lit("table")),
    )
    checked = nodes.select("node_id", "unique_id", language.alias("lang"), materialized.alias("mat"))
    allowed = ((F.col("lang") == "sql") & F.col("mat").isin("table", "view")) | (
        (F.col("lang") == "python") & (F.col("mat") == "table")
    )
    bad_config = checked.filter(~F.coalesce(allowed, F.lit(False))).select(
        "node_id", "unique_id", F.lit("unsupported materialization").alias("reason"),
        F.concat_ws("/", F.col("lang"), F.coalesce(F.col("mat"), F.lit(""))).alias("detail"),
    )
    refs = nodes.select("node_id", "unique_id", F.explode("depends_on").alias("detail")).filter(
        F.col("detail").startswith("model.")
    ).distinct()
    known = nodes.select(F.col("unique_id").alias("detail"))
    unknown = refs.join(known, "detail", "left_anti").select(
        "node_id", "unique_id", F.lit("unknown ref").alias("reason"), "detail"
    )
    return bad_config.unionByName(unknown)


def resolve_model_targets(spark: SparkSession, data_dir: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """The relation each model writes to, and whether another model writes the same one."""
    nodes = _nodes(spark, data_dir)
    relation = F.concat_ws(".", F.coalesce("database", F.lit(default_database)), F.col("schema"),
                           F.coalesce("alias", "name"))
    named = nodes.select("node_id", "unique_id", relation.alias("relation"))
    counts = named.groupBy("relation").agg((F.count(F.lit(1)) > 1).alias("collides"))
    return named.join(counts, "relation").select("node_id", "unique_id", "relation", "collides")


RESOLVE_MODEL_TARGETS_SQL = """
SELECT node_id, unique_id, relation, count(*) OVER (PARTITION BY relation) > 1 AS collides FROM (
  SELECT node_id, unique_id, coalesce(database, 'kestrel-warehouse') || '.' || schema || '.' || coalesce(alias, name)
         AS relation FROM model_nodes)"""


def resolve_sources(
    spark: SparkSession, data_dir: str, env: dict[str, str] | None = None, default_database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Relation name of each declared source table, filling environment-variable templates."""
    env = DEFAULT_ENVIRONMENT if env is None else env
    return resolve_declarations(read_table(spark, data_dir, "source_decls"), env, default_database)


def resolve_connection_targets(spark: SparkSession, data_dir: str, platform: str = "bigquery") -> DataFrame:
    """For each target using this engine, the warehouse target it delegates to and its status."""
    targets = read_table(spark, data_dir, "targets").dropDuplicates(["profile", "target"])
    engine = targets.filter(clean_lower(F.col("adapter_type")) == "models").select("profile", "target", "db_profile")
    other = targets.select(
        F.col("profile").alias("o_profile"), F.col("target").alias("o_target"),
        clean_lower(F.col("adapter_type")).alias("o_type"), "project", "dataset", "location",
    )
    joined = engine.join(
        other, (engine["profile"] == other["o_profile"]) & (engine["db_profile"] == other["o_target"]), "left"
    )
    status = (
        F.when(F.col("db_profile").isNull() | (F.col("db_profile") == ""), F.lit("missing db_profile"))
        .when(F.col("o_target").isNull(), F.lit("unknown target"))
        .when(F.col("o_type") != platform, F.lit("unsupported platform"))
        .otherwise(F.lit("ok"))
    )
    out = joined.withColumn("status", status)
    ok = F.col("status") == "ok"
    return out.select(
        "profile", "target", "db_profile", "status",
        F.when(ok, F.col("project")).alias("project"),
        F.when(ok, F.col("dataset")).alias("dataset"),
        F.when(ok, F.col("location")).alias("location"),
    )


MODELS_BY_TAG_SQL = """
SELECT tag, count(DISTINCT node_id) AS models FROM (
  SELECT node_id, lower(trim(unnest(tags))) AS tag FROM model_nodes) WHERE tag <> '' GROUP BY tag"""
