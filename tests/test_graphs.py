"""Graph stores, patterns over them, real files, and indexes kept current."""

import gzip
import os
import threading

import pytest

from tests.conftest import lines_frame
from triplane.operators import documents as doc_ops
from triplane.operators import geo, indexes, quads, search
from triplane.plans import docs
from triplane.plans import geo as geo_plans
from triplane.sources.lines import UnparseableFileError
from triplane.sources.tables import read_input

# Invented statements: two graphs, a triple stated in both, and several node kinds.
GRAPH = """<x:a> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <x:Person> .
<x:a> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <x:Author> <x:g1> .
<x:a> <x:knows> <x:b> .
<x:a> <x:knows> <x:b> <x:g1> .
<x:b> <x:knows> <x:b> <x:g2> .
<x:b> <x:knows> _:n <x:g2> .
<x:b> <x:name> "Bea"@EN <x:g2> .
<x:b> <x:name> "tab\\there" <x:g1> .
<x:a> <x:name> "plain" ."""


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_audit_finds_planted_faults_only(spark):
    literals = quads.filter_literals(quads.line_set(lines_frame(spark, GRAPH)))
    statements = quads.statement_documents(literals)
    fresh = doc_ops.merge_batches(doc_ops.empty_documents(spark), doc_ops.statement_batches(statements))
    assert doc_ops.audit(fresh, doc_ops.repair_list(fresh, statements)).isEmpty()
    # Deliberately damaged documents, made up for this test.
    damaged = spark.createDataFrame([
        ("x:a", "x:a", None, ["plain"], {"x:name": ["plain", None, "odd", "odd"]}, 1),
        ("x:b", "x:b", None, [], {"x:name": ["Bea"]}, 1),
        ("x:b x:g1", "x:b", "x:g1", None, {"x:name": None}, 1),
    ], doc_ops.DOC_SCHEMA)
    found = {row["doc_id"]: tuple(row)[1:] for row in doc_ops.audit(
        damaged, doc_ops.repair_list(damaged, statements)).collect()}
    assert found == {"x:a": (True, 0, 1, 1), "x:b": (True, 0, 0, 1), "x:b x:g1": (True, 1, 0, 0),
                     "x:b x:g2": (False, 1, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_points_equal_new_ones(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    refreshed = geo_plans.geo_points_refresh(spark, folder)
    changed, _ = docs.replay_log(spark, read_input(spark, folder, "place_docs"), read_input(spark, folder, "place_ops"))
    assert rows(refreshed) == rows(geo.document_points(changed, geo_plans.PLACE_PROPERTIES))
