"""The six statement indexes and triple-pattern lookups over them.

Each index holds the encoded quads with its key columns first, range
partitioned on the whole key (never on a leading column alone: predicates
and graphs are few and skewed) and sorted within each partition, so every
written file covers one contiguous key range and Parquet min/max statistics
let a lookup skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.functions.terms import term_id

# Key order of every index; the graph-first ones hold named-graph quads only.
INDEX_ORDERS = {
    "index_spoc": ["s_id", "p_id", "o_id", "g_id"],
    "index_posc": ["p_id", "o_id", "s_id", "g_id"],
    "index_ospc": ["o_id", "s_id", "p_id", "g_id"],
    "index_cspo": ["g_id", "s_id", "p_id", "o_id"],
    "index_cpos": ["g_id", "p_id", "o_id", "s_id"],
    "index_cosp": ["g_id", "o_id", "s_id", "p_id"],
}


def named_only(name: str) -> bool:
    return INDEX_ORDERS[name][0] == "g_id"


def build_index(encoded: DataFrame, name: str, partitions: int | None = None) -> DataFrame:
    """Rows of one index in key order: range partitioned and sorted
    (binary keys compare as unsigned bytes, nulls first)."""
    order = INDEX_ORDERS[name]
    rows = encoded.select(*order)
    if named_only(name):
        rows = rows.filter(F.col("g_id").isNotNull())
    if partitions:
        rows = rows.repartitionByRange(partitions, *order)
    else:
        rows = rows.repartitionByRange(*order)
    return rows.sortWithinPartitions(*order)


def choose_index(bound: set[str], graph_bound: bool) -> str:
    """The index whose key starts with the most bound positions."""
    best, best_len = "index_spoc", -1
    for name, order in INDEX_ORDERS.items():
        if named_only(name) and not graph_bound:
            continue
        prefix = 0
        for col in order:
            if col[0] in bound:
                prefix += 1
            else:
                break
        if prefix > best_len:
            best, best_len = name, prefix
    return best


def match_pattern(indexes: dict[str, DataFrame], s: str | None = None, p: str | None = None,
                  o: str | None = None, g: str | None = None) -> DataFrame:
    """Encoded quads matching a pattern of N-Triples terms (None = unbound;
    an unbound graph matches every graph, the default included).

    The bound terms become key equalities on the index whose order starts
    with them, so the filters reach the Parquet scan of a written index.
    """
    terms = {"s": s, "p": p, "o": o, "g": g}
    bound = {k for k, v in terms.items() if v is not None}
    name = choose_index(bound, g is not None)
    frame = indexes[name]
    for key, value in terms.items():
        if value is not None:
            frame = frame.filter(F.col(f"{key}_id") == term_id(F.lit(value)))
    return frame.select("s_id", "p_id", "o_id", "g_id")


__all__ = ["INDEX_ORDERS", "build_index", "match_pattern", "choose_index", "named_only"]
