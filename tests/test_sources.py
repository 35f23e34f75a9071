"""Source declarations resolve environment templates with defaults, literals exactly as written."""

from modelwright.sources.declarations import resolve_declarations


def test_templates_defaults_and_literals(spark):
    # Made-up declarations: templates with and without spaces, defaults, an unset variable,
    # a literal with a trailing space, a null database, a repeated declaration.
    rows = [
        ("a", "t1", "{{ env_var('DB') }}", "{{env_var('SCHEMA','raw')}}", None),
        ("a", "t2", None, "{{ env_var( 'MISSING' , 'fallback' ) }}", "physical"),
        ("a", "t3", "{{ env_var('MISSING') }}", "raw", None),
        ("a", "t4", "lake ", "raw", None),
        ("a", "t4", "lake ", "raw", None),
        ("b", "t1", "{{ env_var('DB', 'other') }}", "{{ env_var('EMPTY') }}", None),
    ]
    decls = spark.createDataFrame(rows, "source_name string, table_name string, database string, schema string, "
                                        "identifier string")
    env = {"DB": "prod-db", "SCHEMA": "bronze", "EMPTY": ""}
    got = {(r.source_name, r.table_name): (r.relation, r.status)
           for r in resolve_declarations(decls, env, "default-db").collect()}
    assert got == {
        ("a", "t1"): ("prod-db.bronze.t1", "ok"),
        ("a", "t2"): ("default-db.fallback.physical", "ok"),
        ("a", "t3"): (None, "unresolved"),
        ("a", "t4"): ("lake .raw.t4", "ok"),
        ("b", "t1"): ("prod-db..t1", "ok"),
    }
