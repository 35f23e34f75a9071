"""A project of models: sources, settings, targets, and running SQL and Python models.

A project maps logical relation names (``database.schema.relation``, as users and logs see them)
to catalog tables of the Spark session. Each schema of each logical database is stored in a catalog
database of its own, named from a storage prefix, so names that the catalog rejects (such as databases
with hyphens) never reach it and every build can use a fresh, isolated set of databases.
"""

from __future__ import annotations

import logging
import os
import re
import tempfile
import threading
import uuid
import zlib
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession

from modelwright.builds import BuildHistory, new_build_name
from modelwright.materialize import (
    numbered_rows,
    pandas_to_spark,
    quote,
    replace_table,
    replace_view,
)
from modelwright.helpers import HelperScope, write_helper_zip
from modelwright.sources.declarations import fill_environment
from modelwright.sources.tables import register_table

log = logging.getLogger("modelwright")

SUPPORTED = {"sql": {"table", "view"}, "python": {"table"}}


@dataclass(frozen=True)
class Target:
    """Where models are written: a logical database and schema.

    Each may be ``{{ env_var('NAME') }}`` or ``{{ env_var('NAME', 'default') }}``, filled in whenever a
    model is built, so that one project can write to another place in each environment.
    """

    database: str = "warehouse"
    schema: str = "dest"


@dataclass
class SqlModel:
    """One Spark SQL ``SELECT`` stored as a view (the default) or a table.

    ``sql`` may name inputs with ``{placeholder}`` fields; ``sources`` maps placeholders to
    (source, table) pairs and ``refs`` to model names. Settings are passed to Spark as named
    parameters (``:multiplier``), so they stay values, never SQL text.

    ``measures`` names SQL aggregates of a table's rows, such as ``{"total": "sum(value)"}``. They are
    computed while the rows are written, so that nobody has to read the table again for them.
    """

    name: str
    sql: str
    materialized: str = "view"
    sources: dict[str, tuple[str, str]] = field(default_factory=dict)
    refs: dict[str, str] = field(default_factory=dict)
    config: dict[str, Any] = field(default_factory=dict)
    alias: str | None = None
    schema: str | None = None
    database: str | None = None
    language: str = "sql"
    partition_by: list[str] | None = None
    bucket_by: tuple[int, list[str]] | None = None
    measures: dict[str, str] = field(default_factory=dict)

    @property
    def depends_on(self) -> list[str]:
        return list(self.refs.values())


@dataclass
class PythonModel:
    """A function ``model(ctx, session)`` returning a DataFrame, a pandas frame, or None.

    It reads inputs through the context, so nothing is read until the returned plan is written.
    Python models are always stored as tables. ``measures`` are as in ``SqlModel``.
    """

    name: str
    fn: Callable[..., Any]
    materialized: str = "table"
    config: dict[str, Any] = field(default_factory=dict)
    depends_on: list[str] = field(default_factory=list)
    alias: str | None = None
    schema: str | None = None
    database: str | None = None
    language: str = "python"
    partition_by: list[str] | None = None
    bucket_by: tuple[int, list[str]] | None = None
    measures: dict[str, str] = field(default_factory=dict)


@dataclass
class ModelResult:
    """What one model run did."""

    model: str
    materialized: str
    relation: str
    status: str
    rows_written: int | None = None
    rows_read: dict[str, int] = field(default_factory=dict)
    error: str | None = None
    measures: dict[str, Any] = field(default_factory=dict)


class ModelConfig:
    """Per-model settings, read with ``config.get(key)`` as in the model code."""

    def __init__(self, values: dict[str, Any]):
        self._values = dict(values)

    def get(self, key: str, default: Any = None) -> Any:
        return self._values.get(key, default)

    def __contains__(self, key: str) -> bool:
        return key in self._values


class ModelContext:
    """What a model sees: the session, its settings, and its inputs by source or model name."""

    def __init__(self, project: Project, model: SqlModel | PythonModel):
        self.project = project
        self.model = model
        self.session = project.spark
        self.config = ModelConfig({**project.settings.get(model.name, {}), **model.config})
        self.inputs: dict[str, DataFrame] = {}
        self._pandas_options = None

    def source(self, source_name: str, table_name: str) -> DataFrame:
        relation = self.project.source_relation(source_name, table_name)
        df = self.session.table(quote(relation))
        self.inputs[f"{source_name}.{table_name}"] = df
        return df

    def ref(self, model_name: str) -> DataFrame:
        relation = self.project.model_relation(model_name)
        df = self.session.table(quote(relation))
        self.inputs[model_name] = df
        return df

    def this(self) -> DataFrame:
        """The model's own table as it is stored now, for models that bring their earlier result up to date."""
        return self.ref(self.model.name)

    def source_pandas(self, source_name: str, table_name: str, index: str | list[str] | None = None):
        """The source in pandas syntax, indexed by the declared key so rows pair by key.

        Arithmetic between two such frames pairs rows by their keys. Once a frame without a key
        is read, arithmetic across frames is refused for the rest of the model, because rows
        would otherwise pair by arrival order, which Spark does not keep.
        """
        return self._pandas(self.source(source_name, table_name), index)

    def ref_pandas(self, model_name: str, index: str | list[str] | None = None):
        return self._pandas(self.ref(model_name), index)

    def _pandas(self, df: DataFrame, index):
        os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")
        import pyspark.pandas as ps

        from modelwright.operators.pandas_models import keyed_pandas

        if self._pandas_options is None:
            self.project.pandas_lock.acquire()
            self._pandas_options = ps.option_context("compute.ops_on_diff_frames", True)
            self._pandas_options.__enter__()
        if index is None:
            ps.set_option("compute.ops_on_diff_frames", False)
        return keyed_pandas(df, index)

    def close(self) -> None:
        if self._pandas_options is not None:
            self._pandas_options.__exit__(None, None, None)
            self._pandas_options = None
            self.project.pandas_lock.release()


class Project:
    """Sources, settings and a target for building models with one Spark session.

    ``storage_prefix`` names the catalog databases that hold the project's relations: schema ``s`` of
    database ``d`` is stored in ``<prefix>_<d>__<s>``. Projects with the same prefix share them.
    ``project_root`` is a folder of helper modules that models may import, on the driver and on
    executors. ``env`` holds the variables that targets and source declarations may name; by default
    those of the process.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        target: Target | None = None,
        storage_prefix: str | None = None,
        settings: dict[str, dict[str, Any]] | None = None,
        project_root: str | None = None,
        count_inputs: bool = False,
        env: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.target = target or Target()
        self.storage_prefix = storage_prefix or f"mw_{uuid.uuid4().hex[:12]}"
        self.settings = settings or {}
        self.project_root = project_root
        self.count_inputs = count_inputs
        self.env = os.environ if env is None else env
        self._sources: dict[tuple[str, str], str] = {}
        self._declared: dict[tuple[str, str], tuple[str | None, str | None, str | None]] = {}
        self._models: dict[str, SqlModel | PythonModel] = {}
        self.history = BuildHistory(self)
        self._archive: str | None = None
        # pandas-syntax options are session-wide, so models using them run one at a time
        self.pandas_lock = threading.Lock()

    # Naming ---------------------------------------------------------------------------------

    @property
    def target_database(self) -> str:
        return fill_environment(self.target.database, self.env)

    @property
    def target_schema(self) -> str:
        return fill_environment(self.target.schema, self.env)

    def storage_database(self, schema: str, database: str | None = None) -> str:
        names = [(database or self.target_database).lower(), schema.lower()]
        cleaned = "__".join(re.sub(r"[^0-9a-z_]", "_", name) for name in names)
        if not all(re.fullmatch(r"[0-9a-z]+(_[0-9a-z]+)*", name) for name in names):
            # names that differ only in such characters keep databases of their own
            cleaned += f"_{zlib.crc32(chr(0).join(names).encode()):08x}"
        storage = f"{self.storage_prefix}_{cleaned}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(storage)}")
        return storage

    def physical_name(self, schema: str, relation: str, database: str | None = None) -> str:
        return f"{self.storage_database(schema, database)}.{relation}"

    def logical_name(self, model: SqlModel | PythonModel) -> str:
        database, schema = model.database or self.target_database, model.schema or self.target_schema
        return f"{database}.{schema}.{model.alias or model.name}"

    def model_relation(self, model_name: str) -> str:
        if model_name not in self._models:
            raise KeyError(f"unknown model: {model_name}")
        model = self._models[model_name]
        return self.physical_name(model.schema or self.target_schema, model.alias or model.name, model.database)

    def source_relation(self, source_name: str, table_name: str) -> str:
        key = (source_name, table_name)
        if key in self._declared:
            database, schema, identifier = (
                None if value is None else fill_environment(value, self.env) for value in self._declared[key])
            return self.physical_name(schema or source_name, identifier or table_name, database)
        if key not in self._sources:
            raise KeyError(f"unknown source: {source_name}.{table_name}")
        return self._sources[key]

    # Declarations ---------------------------------------------------------------------------

    def add_source(self, source_name: str, table_name: str, path: str | None = None, *, fmt: str = "parquet",
                   relation: str | None = None, schema: str | None = None) -> str:
        """Declare a source table. With ``path`` the files are registered as an external table
        in the schema named ``schema`` (default: the source name); with ``relation`` an existing
        catalog table or view is used as it is."""
        if relation is None:
            relation = self.physical_name(schema or source_name, table_name)
            if path is None:
                raise ValueError("a source needs a path or an existing relation")
            register_table(self.spark, relation, path, fmt)
        self._sources[(source_name, table_name)] = relation
        return relation

    def declare_source(self, source_name: str, table_name: str, *, database: str | None = None,
                       schema: str | None = None, identifier: str | None = None) -> None:
        """Declare a table that others store as ``database.schema.identifier``.

        Each part may read an environment variable, as in ``Target``, and is filled in at each build. By
        default they are the target's database, the source name and the table name.
        """
        self._declared[(source_name, table_name)] = (database, schema, identifier)

    def add_model(self, model: SqlModel | PythonModel) -> None:
        self._models[model.name] = model

    def models(self) -> list[SqlModel | PythonModel]:
        return list(self._models.values())

    # Running --------------------------------------------------------------------------------

    def run(self, model: SqlModel | PythonModel) -> ModelResult:
        """Build one model and store its result; errors propagate after cleanup."""
        self.add_model(model)
        language = model.language.strip().lower()
        materialized = model.materialized.strip().lower()
        if materialized not in SUPPORTED.get(language, set()):
            raise ValueError(f"{language} models cannot be materialized as {materialized!r}")
        if language == "sql":
            return self._run_sql(model, materialized)
        return self._run_python(model)

    def build(self, models: Iterable[SqlModel | PythonModel], threads: int = 1, *, keep_going: bool = False,
              only_unbuilt: bool = False) -> list[ModelResult]:
        """Build models so that every model runs after the models it depends on.

        Models are grouped in levels (a model's level is one more than its deepest dependency);
        with ``threads`` > 1 the models of one level run concurrently as separate Spark jobs,
        which keeps the cluster busy while small models are planned and written.

        The first error ends the build, unless ``keep_going`` is set: then the result of a model that
        fails has status ``error``, models that need it are ``skipped``, and all others are built.
        Results are stored for such builds (see ``history``). ``only_unbuilt`` leaves out the models
        whose last stored result is a success, also from an earlier session, and reads what these
        stored; the rest is built as with ``keep_going``.
        """
        models = list(models)
        for model in models:
            self.add_model(model)
        if only_unbuilt:
            keep_going, built = True, self.history.built()
            models = [m for m in models if m.name not in built]
        levels = _levels(models)
        results: list[ModelResult] = []
        if keep_going and models:
            build, failed = new_build_name(), set()
            self.history.record(build, [self._result(m, "planned") for m in models])
        for batch in levels:
            if keep_going:
                ready = [m for m in batch if failed.isdisjoint(m.depends_on)]
                ended = [self._result(m, "skipped") for m in batch if m not in ready]
            else:
                ready, ended = batch, []
            run = self._run_or_report if keep_going else self.run
            if threads > 1 and len(ready) > 1:
                with ThreadPoolExecutor(max_workers=threads) as pool:
                    ended.extend(pool.map(run, ready))
            else:
                ended.extend(run(m) for m in ready)
            if keep_going:
                failed.update(r.model for r in ended if r.status != "success")
                self.history.record(build, ended)
            results.extend(ended)
        return results

    def _result(self, model: SqlModel | PythonModel, status: str, error: str | None = None) -> ModelResult:
        return ModelResult(model.name, model.materialized, self.logical_name(model), status, error=error)

    def _run_or_report(self, model: SqlModel | PythonModel) -> ModelResult:
        try:
            return self.run(model)
        except Exception as error:
            log.warning("Model %s failed: %s", model.name, error)
            return self._result(model, "error", f"{type(error).__name__}: {error}")

    def _run_sql(self, model: SqlModel, materialized: str) -> ModelResult:
        ctx = ModelContext(self, model)
        names = {k: quote(self.source_relation(*v)) for k, v in model.sources.items()}
        names.update({k: quote(self.model_relation(v)) for k, v in model.refs.items()})
        # Only declared inputs are filled in; other braces, as in patterns, belong to the SQL.
        sql = re.sub(r"\{(\w+)\}", lambda m: names.get(m[1], m[0]), model.sql)
        args = {k: v for k, v in ctx.config._values.items() if f":{k}" in sql}
        logical = self.logical_name(model)
        if materialized == "view":
            replace_view(self.spark, self.model_relation(model.name), sql, args)
            log.info("Stored view %s", logical)
            return ModelResult(model.name, "view", logical, "success")
        rows, measures = self._store(model, self.spark.sql(sql, args or None))
        return ModelResult(model.name, "table", logical, "success", rows_written=rows, measures=measures)

    def _run_python(self, model: PythonModel) -> ModelResult:
        ctx = ModelContext(self, model)
        logical = self.logical_name(model)
        with self.helpers_importable():
            try:
                result = model.fn(ctx, self.spark)
                if result is None:
                    log.info("Model %s returned nothing; %s left unchanged", model.name, logical)
                    return ModelResult(model.name, "table", logical, "success", rows_written=None)
                df = self._as_spark(result)
            finally:
                ctx.close()
            # Inputs are counted before the write: a model replacing a table it reads would
            # otherwise count the files that the replacement removed.
            rows_read = {}
            if self.count_inputs:
                for name, frame in ctx.inputs.items():
                    rows_read[name] = frame.count()
                    log.info("Read %d rows from %s", rows_read[name], name)
            rows, measures = self._store(model, df)
        return ModelResult(model.name, "table", logical, "success", rows_written=rows, rows_read=rows_read, measures=measures)

    def _store(self, model: SqlModel | PythonModel, df: DataFrame) -> tuple[int, dict[str, Any]]:
        """Replace the model's table by ``df``; return the rows written and what the model measures of them."""
        written = Observation()
        rows = replace_table(df, self.model_relation(model.name), partition_by=model.partition_by, bucket_by=model.bucket_by,
                             measures=model.measures, written=written)
        return rows, {name: written.get[name] for name in model.measures}

    def _as_spark(self, result: Any) -> DataFrame:
        if isinstance(result, DataFrame):
            return numbered_rows(result) if len(result.columns) == 0 else result
        if isinstance(result, pd.DataFrame):
            return pandas_to_spark(self.spark, result)
        to_spark = getattr(result, "to_spark", None)
        if to_spark is not None:
            return to_spark()
        raise TypeError(f"a model must return a DataFrame or None, not {type(result).__name__}")

    def load_python_model(self, path: str, name: str | None = None, **options: Any) -> PythonModel:
        """Load ``model(ctx, session)`` from a file of the project.

        The file is imported with the project root first on the import path, so its module-level
        imports of project helpers resolve; imports inside ``model`` resolve when it runs.
        """
        import importlib.util

        name = name or os.path.splitext(os.path.basename(path))[0]
        spec = importlib.util.spec_from_file_location(f"modelwright_model_{name}_{uuid.uuid4().hex[:6]}", path)
        module = importlib.util.module_from_spec(spec)
        with self.helpers_importable():
            spec.loader.exec_module(module)
        return PythonModel(name=name, fn=module.model, **options)

    # Helper modules -------------------------------------------------------------------------

    def helpers_importable(self):
        """Context manager: the project's helper modules can be imported by its models, on the driver and
        on executors, until it ends."""
        return HelperScope(self)

    def helper_archive(self) -> str:
        """The project's helper modules as a zip that executors fetch, made once; returns its file name."""
        if self._archive is None:
            folder = tempfile.mkdtemp(prefix="modelwright-helpers-")
            name = f"helpers_{uuid.uuid4().hex[:12]}.zip"
            write_helper_zip(self.project_root, os.path.join(folder, name))
            self.spark.sparkContext.addFile(os.path.join(folder, name))
            self._archive = name
        return self._archive


def _levels(models: list[SqlModel | PythonModel]) -> list[list[SqlModel | PythonModel]]:
    """The models in groups that can run one after the other."""
    by_name = {m.name: m for m in models}
    level: dict[str, int] = {}
    active: set[str] = set()

    def depth(m) -> int:
        if m.name in level:
            return level[m.name]
        if m.name in active:
            raise ValueError(f"dependency cycle through {m.name}")
        active.add(m.name)
        deps = [depth(by_name[d]) for d in m.depends_on if d in by_name]
        active.discard(m.name)
        level[m.name] = 1 + max(deps) if deps else 0
        return level[m.name]

    for m in models:
        depth(m)
    return [[m for m in models if level[m.name] == number] for number in sorted(set(level.values()))]
