"""Properties: exports read back exactly, and results do not depend on how
the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import lines_frame
from triplane.functions.terms import nquads_line
from triplane.operators import quads, stats
from triplane.sources import lines as line_reader

# Any text without surrogates: quotes, backslashes, line breaks, tabs,
# control characters and characters outside the basic plane included.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=25, unique=True))
def test_literals_survive_export_and_reparse(spark, values):
    rows = [(f"http://e.org/s{i}", "http://e.org/p", v, "literal", "http://www.w3.org/2001/XMLSchema#string",
             None, None) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "s string, p string, o string, o_kind string, o_datatype string, "
                                        "o_lang string, g string")
    text = "\n".join(r["v"] for r in frame.select(
        nquads_line(*[F.col(c) for c in quads.QUAD_COLUMNS]).alias("v")).collect())
    back = line_reader.read_nquads(lines_frame(spark, text, "/p/export.nq"), scope_bnodes=False)
    assert sorted(r["o"] for r in back.collect()) == sorted(values)


def test_statistics_do_not_depend_on_partitioning(spark, small_tables):
    from triplane.sources.tables import read_input

    lines = read_input(spark, small_tables, "nt_lines")
    results = []
    for parts in (1, 7):
        qs = quads.line_set(lines.repartition(parts))
        results.append(sorted(map(tuple, stats.card_predicate(qs).collect())))
    assert results[0] == results[1]
