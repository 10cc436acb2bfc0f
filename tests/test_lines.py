"""Line readers, the quad set, term keys and statistics on a hand-written file."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_frame
from triplane.functions.terms import nquads_line
from triplane.operators import encoding, quads, stats
from triplane.sources import lines as line_reader

# A small N-Quads file: a comment, a blank line, a repeated statement, plain,
# tagged and typed literals, blank nodes, escapes and a graph.
TINY = "\n".join([
    "# a comment, then a blank line",
    "",
    '<http://e.org/a> <http://e.org/name> "Red Fox" .',
    '<http://e.org/a> <http://e.org/name> "Red Fox" .',
    '<http://e.org/a> <http://e.org/name> "Red Fox"@en .',
    '<http://e.org/a> <http://e.org/note> "Red Fox" .',
    '<http://e.org/a> <http://e.org/name> "Renard"@fr <http://e.org/g1> .',
    "<http://e.org/a> <http://e.org/knows> _:b .",
    '_:b <http://e.org/age> "042"^^<http://www.w3.org/2001/XMLSchema#integer> <http://e.org/g1> .',
    '_:b <http://e.org/note> "say \\"hi\\"\\ncaf\u00e9 \\\\n # ." _:g2 .',
    "<http://e.org/c> <http://e.org/knows> <http://e.org/a> .",
])


@pytest.fixture(scope="module")
def tiny(spark):
    return lines_frame(spark, TINY)


def test_counts(spark, tiny):
    stmts = line_reader.read_nquads(tiny, scope_bnodes=False)
    qs = quads.line_set(tiny)
    assert stmts.count() == 9
    assert qs.count() == 8
    assert quads.filter_named_graphs(qs).count() == 3
    assert quads.filter_literals(qs).count() == 6


def test_statistics(spark, tiny):
    qs = line_reader.read_nquads(tiny, scope_bnodes=False).select(*quads.QUAD_COLUMNS).distinct()
    by_graph = {r["g"]: r["n"] for r in stats.card_context(qs).collect()}
    assert by_graph == {None: 5, "http://e.org/g1": 2, "_:g2": 1}
    by_pred = {r["p"].rsplit("/", 1)[1]: r["n"] for r in stats.card_predicate(qs).collect()}
    assert by_pred == {"name": 3, "note": 2, "knows": 2, "age": 1}
    assert all(r["n"] == 1 for r in stats.card_predicate_object(qs).collect())


def test_literal_forms(spark, tiny):
    rows = line_reader.read_nquads(tiny, scope_bnodes=False).collect()
    age = [r for r in rows if r["p"].endswith("age")][0]
    assert age["o"] == "042" and age["o_datatype"].endswith("#integer")
    note = [r for r in rows if r["p"].endswith("note") and r["s"] == "_:b"][0]
    assert note["o"] == 'say "hi"\ncaf\u00e9 \\n # .'
    assert note["g"] == "_:g2"
    tagged = [r for r in rows if r["o_lang"] == "en"][0]
    assert tagged["o_datatype"].endswith("#langString")


def test_terms_and_round_trip(spark, tiny):
    qs = quads.line_set(tiny)
    terms = encoding.term_dictionary(qs)
    assert terms.count() == 14
    assert terms.select(F.length("id").alias("n")).distinct().collect()[0]["n"] == 16
    decoded = encoding.decode_quads(encoding.encode_quads(qs), terms)
    assert decoded.count() == 8
    exported = qs.select(nquads_line(*[F.col(c) for c in quads.QUAD_COLUMNS]).alias("value"))
    again = lines_frame(spark, "\n".join(r["value"] for r in exported.collect()), "/x/export.nq")
    back = line_reader.read_nquads(again, scope_bnodes=False).select(*quads.QUAD_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, qs.collect()), key=str)


def test_blank_nodes_scoped_per_file(spark):
    a = lines_frame(spark, "_:x <http://e.org/p> <http://e.org/o> .", "/d/a.nt")
    b = lines_frame(spark, "_:x <http://e.org/p> <http://e.org/o> .", "/d/b.nt")
    subjects = {r["s"] for r in quads.line_set(a.unionByName(b)).collect()}
    assert len(subjects) == 2


def test_escapes_and_crlf(spark):
    # Every string escape, both Unicode escape lengths, an empty literal and CRLF ends.
    text = "\n".join([
        '<http://e.org/s> <http://e.org/p> "t\\tb\\bn\\nr\\rf\\fq\\"a\\\'s\\\\" .\r',
        '<http://e.org/s> <http://e.org/p> "\\u00e9\\U0001F600" .\r',
        '<http://e.org/s> <http://e.org/p> "" .\r',
    ])
    values = sorted(r["o"] for r in line_reader.read_ntriples(lines_frame(spark, text, "/d/e.nt")).collect())
    assert values == ["", "t\tb\bn\nr\rf\fq\"a's\\", "\u00e9\U0001F600"]


def test_long_literal(spark):
    body = ("word \\n " * 20000)[:150000]
    line = f'<http://e.org/s> <http://e.org/p> "{body}" .'
    rows = line_reader.read_ntriples(lines_frame(spark, line, "/d/long.nt")).collect()
    assert len(rows) == 1 and rows[0]["o"].count("\n") == body.count("\\n")


def test_bad_file_strict_and_lenient(spark):
    # Made-up bad input: a missing final dot and a literal subject.
    text = "\n".join([
        "<http://e.org/s> <http://e.org/p> <http://e.org/o> .",
        "<http://e.org/s> <http://e.org/p> <http://e.org/o>",
        '"lit" <http://e.org/p> <http://e.org/o> .',
    ])
    frame = lines_frame(spark, text, "/d/bad.nt")
    with pytest.raises(line_reader.UnparseableFileError) as err:
        line_reader.read_ntriples(frame, strict=True)
    assert err.value.path == "/d/bad.nt" and err.value.line_no == 2
    assert line_reader.read_ntriples(frame, strict=False).count() == 0


def test_relative_iri_is_an_error(spark):
    frame = lines_frame(spark, "<item/1> <http://e.org/p> <http://e.org/o> .", "/d/rel.nt")
    assert line_reader.read_ntriples(frame, strict=False).count() == 0


def test_graph_term_in_ntriples_file_is_dropped(spark):
    frame = lines_frame(spark, "<http://e.org/s> <http://e.org/p> <http://e.org/o> <http://e.org/g> .", "/d/x.nt")
    rows = line_reader.read_ntriples(frame).collect()
    assert len(rows) == 1 and rows[0]["g"] is None


def test_cardinalities_one_pass(spark, tiny):
    qs = quads.line_set(tiny)
    cards = stats.cardinalities(encoding.encode_quads(qs))
    totals = {r["kind"]: r["n"] for r in cards.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"C": 8, "P": 8, "PO": 8}
    encoded = spark.createDataFrame(encoding.encode_quads(qs).collect(), encoding.encode_quads(qs).schema)
    plan = stats.cardinalities(encoded)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" in plan


def test_parse_is_jvm_side(spark, tiny):
    plan = quads.line_set(tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
