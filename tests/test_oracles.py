"""Jobs whose result plain SQL can state, compared with that SQL in DuckDB."""

import os

import duckdb
import pytest

from triplane.plans import docs, exports, geo, landing

CASES = [
    ("source_routing", landing.source_routing, landing.SOURCE_ROUTING_SQL),
    ("docs_property_fields", docs.docs_property_fields, docs.DOCS_PROPERTY_FIELDS_SQL),
    ("filter_context", docs.filter_context, docs.FILTER_CONTEXT_SQL),
    ("docs_clear_contexts", docs.docs_clear_contexts, docs.DOCS_CLEAR_CONTEXTS_SQL),
    ("fn_field_names", exports.fn_field_names, exports.FN_FIELD_NAMES_SQL),
    ("fn_document_id", exports.fn_document_id, exports.FN_DOCUMENT_ID_SQL),
    ("fn_distance_units", geo.fn_distance_units, geo.FN_DISTANCE_UNITS_SQL),
]


def _normal(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def _rows(rows):
    return sorted((tuple(_normal(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_tables, name, job, sql):
    con = duckdb.connect()
    for file in os.listdir(small_tables):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small_tables, file)}')")
    expected = con.execute(sql).fetchall()
    got = job(spark, small_tables)
    assert _rows(map(tuple, got.collect())) == _rows(expected)
