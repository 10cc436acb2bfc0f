"""Routing, source globs, the Turtle reader and the batched writer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import lines_frame
from triplane.operators import quads, sinks
from triplane.sources import lines as line_reader
from triplane.sources import routing

LISTING_SCHEMA = "path string, size_bytes bigint, is_dir boolean, modified_at timestamp, landed_at timestamp"


def listing(spark, *entries):
    now = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, 1, d, now, now) for p, d in entries], LISTING_SCHEMA)


def test_routing(spark):
    frame = listing(spark, ("/l/a.nt", False), ("/l/b.NQ.gz", False), ("/l/c.ttl", False),
                    ("/l/d.n3", False), ("/l/e.xyz", False), ("/l/sub.nt", True), ("/l/noext", False))
    got = {r["path"]: (r["format"], r["branch"], r["compressed"]) for r in routing.source_routing(frame).collect()}
    assert got["/l/a.nt"] == ("ntriples", "line", False)
    assert got["/l/b.NQ.gz"] == ("nquads", "line", True)
    assert got["/l/c.ttl"] == ("turtle", "file", False) and got["/l/d.n3"][0] == "n3"
    assert got["/l/e.xyz"] == ("unknown", "skip", False) and got["/l/sub.nt"][0] == "directory"
    assert got["/l/noext"][0] == "unknown"


def test_manifest(spark):
    frame = listing(spark, ("/l/x/a.nt", False), ("/l/x/b.nq", False), ("/l/y/c.nt", False), ("/l/x/s", True))
    runs = spark.createDataFrame(
        [(1, " /l/*/*.{nt,nq} ,, /l/x/a.nt ,"), (2, "/l/none/*, /l/missing.nt")], "run_id bigint, source string")
    rows = routing.source_manifest(runs, frame).collect()
    got = sorted((r["run_id"], r["pattern"], r["path"]) for r in rows)
    assert got == [
        (1, "/l/*/*.{nt,nq}", "/l/x/a.nt"), (1, "/l/*/*.{nt,nq}", "/l/x/b.nq"), (1, "/l/*/*.{nt,nq}", "/l/y/c.nt"),
        (1, "/l/x/a.nt", "/l/x/a.nt"), (2, "/l/missing.nt", None),
    ]


PEOPLE_TTL = """@prefix ex: <http://e.org/> .
@base <http://e.org/base/> .
PREFIX xsd: <http://www.w3.org/2001/XMLSchema#>
<alice> a ex:Person ; ex:name "Alice"@EN , 'Al' ;
    ex:age 42 ; ex:height 1.7 ; ex:mass 6.5e1 ; ex:ok true ;
    ex:knows [ ex:name "Bob" ] ;
    ex:likes ( ex:a ex:b ) ;
    ex:bio \"\"\"line one
line "two\"\"\" ;
    ex:code "x"^^xsd:string .
"""


def test_write_batched_sizes(spark):
    def writer(table):
        return table.num_rows > 0

    receipts = sinks.write_batched(spark.range(25).coalesce(1), writer, 10).collect()
    seen = sorted((r["batch_no"], r["n_rows"]) for r in receipts)
    assert seen == [(0, 10), (1, 10), (2, 5)]


def test_write_batched_failure_fails_job(spark):
    with pytest.raises(Exception):
        sinks.write_batched(spark.range(5).coalesce(1), lambda table: False, 2).collect()


def test_unparseable_line_number(spark):
    frame = lines_frame(spark, "<http://e.org/s> <http://e.org/p> .", "/d/bad.nq")
    bad = line_reader.bad_files(line_reader.parse_lines(frame)).collect()
    assert bad[0]["path"] == "/d/bad.nq" and bad[0]["line_no"] == 1


def test_read_text_lines_numbers_lines(spark, tmp_path):
    first = tmp_path / "a.nt"
    second = tmp_path / "b.nq"
    first.write_text("# head\n<http://e.org/s> <http://e.org/p> <http://e.org/o> .\n\n"
                     "<http://e.org/s> <http://e.org/p> \"x\" .\n")
    second.write_text("<http://e.org/s> <http://e.org/p> <http://e.org/o> <http://e.org/g> .\n")
    lines = line_reader.read_text_lines(spark, [str(first), str(second)])
    got = sorted((r["path"].rsplit("/", 1)[1], r["line_no"], r["value"][:3]) for r in lines.collect())
    assert got == [("a.nt", 1, "# h"), ("a.nt", 2, "<ht"), ("a.nt", 3, ""), ("a.nt", 4, "<ht"),
                   ("b.nq", 1, "<ht")]
    assert quads.line_set(lines).count() == 3


def test_one_pattern_tells_the_same_formats(spark):
    names = ["a.nt", "b/c.NQ.gz", ".nt", "x.nt.gz.gz", "y.nt/z", "nt", "a.nq.GZ", "a.ttl", "a.nt\n", "a.nt.", "a.gz", "d.nt.gz"]
    frame = spark.createDataFrame([(n,) for n in names], "path string")
    for formats in (routing.LINE_FORMATS, ("nquads",), ("turtle",)):
        same = routing.has_format(F.col("path"), formats) == routing.route_format(F.col("path")).isin(*formats)
        assert frame.filter(~same).collect() == []
