"""triplane: load, index and search RDF knowledge graphs with Spark.

The package reads N-Triples, N-Quads and Turtle into a DataFrame of quads,
encodes terms as 16-byte keys, builds six sorted statement indexes and
cardinality counters, assembles and merges search documents from literal
values, and answers full-text and geographic searches over them.  Every step
is a DataFrame job planned by Catalyst; Python runs only inside Arrow-batched
tasks where no built-in expression can do the work (Turtle parsing, the
per-document operation log, external writers).
"""

from triplane.session import get_session, workspace

__all__ = ["workspace", "get_session"]
