"""Manifest checks and name resolution, checked against plain-Python rules."""

import re

import pyarrow.parquet as pq
import pytest
from conftest import ODD, SMALL

from modelwright.plans import manifest_reports

TEMPLATE = re.compile(r"^\{\{\s*env_var\(\s*'([^']*)'\s*(,\s*'([^']*)'\s*)?\)\s*\}\}$")


def resolve(field, env):
    if field is None:
        return None, True
    m = TEMPLATE.match(field)
    if not m:
        return field, True
    if m.group(1) in env:
        return env[m.group(1)], True
    if m.group(2):
        return m.group(3), True
    return None, False


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_resolve_sources(spark, data_dir):
    env = manifest_reports.DEFAULT_ENVIRONMENT
    expected = {}
    for d in pq.read_table(f"{data_dir}/source_decls.parquet").to_pylist():
        db, ok1 = resolve(d["database"], env)
        schema, ok2 = resolve(d["schema"], env)
        ident, ok3 = resolve(d["identifier"], env)
        ok = ok1 and ok2 and ok3
        relation = f"{db or 'kestrel-warehouse'}.{schema}.{ident or d['table_name']}" if ok else None
        expected[(d["source_name"], d["table_name"])] = (relation, "ok" if ok else "unresolved")
    got = {(r.source_name, r.table_name): (r.relation, r.status)
           for r in manifest_reports.resolve_sources(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_resolve_connection_targets(spark, data_dir):
    targets = {(t["profile"], t["target"]): t for t in pq.read_table(f"{data_dir}/targets.parquet").to_pylist()}
    expected = {}
    for (profile, target), t in targets.items():
        if t["adapter_type"].strip().lower() != "models":
            continue
        ref = t["db_profile"]
        other = targets.get((profile, ref)) if ref else None
        if not ref:
            status = "missing db_profile"
        elif other is None:
            status = "unknown target"
        elif other["adapter_type"].strip().lower() != "bigquery":
            status = "unsupported platform"
        else:
            status = "ok"
        loc = (other["project"], other["dataset"], other["location"]) if status == "ok" else (None, None, None)
        expected[(profile, target)] = (ref, status, *loc)
    got = {(r.profile, r.target): (r.db_profile, r.status, r.project, r.dataset, r.location)
           for r in manifest_reports.resolve_connection_targets(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_validate_model_configs(spark, data_dir):
    nodes = pq.read_table(f"{data_dir}/model_nodes.parquet").to_pylist()
    uids = {n["unique_id"] for n in nodes}
    expected = set()
    for n in nodes:
        lang = n["language"].strip().lower()
        mat = n["materialized"].strip().lower() if n["materialized"] is not None else (
            {"sql": "view", "python": "table"}.get(lang))
        if not ((lang == "sql" and mat in ("table", "view")) or (lang == "python" and mat == "table")):
            expected.add((n["node_id"], n["unique_id"], "unsupported materialization", f"{lang}/{mat or ''}"))
        for d in set(n["depends_on"]):
            if d.startswith("model.") and d not in uids:
                expected.add((n["node_id"], n["unique_id"], "unknown ref", d))
    got = {tuple(r) for r in manifest_reports.validate_model_configs(spark, data_dir).collect()}
    assert got == expected
