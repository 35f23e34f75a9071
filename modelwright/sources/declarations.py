"""Source declarations: logical (source, table) names resolved to relation names.

A declaration gives database, schema and identifier; each may be a literal or read an
environment variable, with an optional default. Resolution runs as column expressions, so it
works the same over a handful of declarations or a large generated catalogue.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A declaration field that reads an environment variable, with an optional default:
# {{ env_var('NAME') }} or {{ env_var('NAME', 'default') }}, spaces inside the braces optional.
ENV_TEMPLATE = r"^\{\{\s*env_var\(\s*'([^']*)'\s*(,\s*'([^']*)'\s*)?\)\s*\}\}$"


def fill_environment(value: str, env: Mapping[str, str]) -> str:
    """``value``, or what the variable it names holds, or the default it gives for an unset variable."""
    template = re.match(ENV_TEMPLATE, value)
    if template is None:
        return value
    name, has_default, default = template.groups()
    if name not in env and not has_default:
        raise KeyError(f"environment variable {name} is not set")
    return env.get(name, default)


def resolve_field(col: Column, env: dict[str, str]) -> tuple[Column, Column]:
    """(value, resolved?) of one declaration field: a literal, or an env_var template.

    A set variable gives its value, an unset one its default; unset without a default leaves
    the field unresolved. Null stays null (the caller supplies its default).
    """
    is_template = col.rlike(ENV_TEMPLATE)
    var = F.regexp_extract(col, ENV_TEMPLATE, 1)
    has_default = F.regexp_extract(col, ENV_TEMPLATE, 2) != ""
    default = F.regexp_extract(col, ENV_TEMPLATE, 3)
    env_map = F.create_map(*[F.lit(x) for kv in sorted(env.items()) for x in kv]) if env else None
    looked_up = F.try_element_at(env_map, var) if env_map is not None else F.lit(None).cast("string")
    templated = F.coalesce(looked_up, F.when(has_default, default))
    value = F.when(col.isNull(), F.lit(None).cast("string")).when(is_template, templated).otherwise(col)
    resolved = col.isNull() | ~is_template | templated.isNotNull()
    return value, resolved


def resolve_declarations(decls: DataFrame, env: dict[str, str], default_database: str) -> DataFrame:
    """One row per distinct (source_name, table_name): ``relation`` = database.schema.identifier
    (null database means ``default_database``, null identifier means the table name) and
    ``status`` 'ok' or 'unresolved' (relation null)."""
    decls = decls.dropDuplicates(["source_name", "table_name"])
    db, db_ok = resolve_field(F.col("database"), env)
    schema, schema_ok = resolve_field(F.col("schema"), env)
    ident, ident_ok = resolve_field(F.col("identifier"), env)
    ok = db_ok & schema_ok & ident_ok
    relation = F.concat_ws(
        ".", F.coalesce(db, F.lit(default_database)), schema, F.coalesce(ident, F.col("table_name"))
    )
    return decls.select(
        "source_name", "table_name",
        F.when(ok, relation).alias("relation"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("unresolved")).alias("status"),
    )
