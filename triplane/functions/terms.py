"""Column expressions for RDF terms: parsing statement lines, unescaping,
canonical N-Triples forms and 16-byte term keys.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage generated code with no Python in the line-reading path.

A statement line is parsed with a single regular expression.  Its capture
groups are joined with line feeds by ``regexp_replace``, then split apart:
a raw line feed can occur in no RDF term (a literal must escape it), so the
separator is unambiguous, and a line that does not match keeps its single
piece, which marks it as unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-known datatype IRIs (RDF 1.1 and XML Schema).
XSD = "http://www.w3.org/2001/XMLSchema#"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_BOOLEAN = XSD + "boolean"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDF_LANGSTRING = RDF + "langString"
RDF_TYPE = RDF + "type"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
RDF_NIL = RDF + "nil"
GEO_WKT_LITERAL = "http://www.opengis.net/ont/geosparql#wktLiteral"

# --- grammar pieces (Java regex syntax) -------------------------------------
# A character escape that names a real character: one code point outside the
# surrogate range, or an escaped surrogate pair.
_HEX = "[0-9A-Fa-f]"
_PAIR = rf"u[Dd][89ABab]{_HEX}{{2}}\\u[Dd][C-Fc-f]{_HEX}{{2}}"
_PLAIN = rf"(?:[0-9A-CEFa-cef]{_HEX}{{3}}|[Dd][0-7]{_HEX}{{2}})"
_CHARACTER = rf"(?:u{_PLAIN}|{_PAIR}|U0000{_PLAIN}|U00(?:0[1-9A-Fa-f]|10){_HEX}{{4}})"
# An absolute IRI: a scheme, then IRI characters or \u / \U escapes.
_IRI_BODY = (
    r"[A-Za-z][A-Za-z0-9+.\-]*+:"
    r"(?:[^\x00-\x20<>\"{}|^`\\]++|\\" + _CHARACTER + ")*+"
)
_IRI = "<(" + _IRI_BODY + ")>"
# A blank-node label: may hold '.', but not as its last character.
_BNODE = r"_:([\p{L}\p{N}_](?:[\p{L}\p{N}_\-.·]*[\p{L}\p{N}_\-·])?)"
# A quoted literal with every escape valid; possessive so long values cannot
# exhaust the matcher's stack.
_LITERAL = (
    r'("[^"\\\n\r]*+(?:\\(?:[tbnrf"\'\\]|' + _CHARACTER + r')[^"\\\n\r]*+)*+")'
)
_LANG = r"@([A-Za-z]++(?:-[A-Za-z0-9]++)*+)"
_WS = r"[ \t]*"

_STATEMENT_GROUPS = 10
# Items of a parsed line's split: an empty lead item plus one per group.
STATEMENT_PARTS = _STATEMENT_GROUPS + 1


def _statement_regex() -> str:
    return (
        r"^" + _WS
        + f"(?:{_IRI}|{_BNODE})" + _WS
        + _IRI + _WS
        + f"(?:{_IRI}|{_BNODE}|{_LITERAL}(?:{_LANG}|\\^\\^{_IRI})?)" + _WS
        + f"(?:(?:{_IRI}|{_BNODE}){_WS})?"
        + r"\." + _WS + r"(?:#[^\r\n]*+)?\r?\z"
    )


# One statement with an optional graph term.  Landed N-Triples files carry
# graph terms too; their reader accepts and drops them (the graph is null).
STATEMENT_REGEX = _statement_regex()
_REPLACEMENT = "".join("\n$" + str(i) for i in range(1, _STATEMENT_GROUPS + 1))

# Blank or comment-only lines carry no statement.
BLANK_OR_COMMENT = r"(?s)^\s*+(?:#.*)?\z"

# Escape sequences of N-Triples strings and IRIs, and runs without escapes.
_ESCAPE_PIECES = r"\\(?:" + _PAIR + r"|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)|[^\\]++"


def unescape(value: Column) -> Column:
    """Resolve N-Triples escapes (\\t \\b \\n \\r \\f \\" \\' \\\\ \\uXXXX \\UXXXXXXXX)
    in one left-to-right pass.  Values without a backslash pass unchanged."""
    pieces = F.regexp_extract_all(value, F.lit(_ESCAPE_PIECES), 0)

    def decode_piece(t: Column) -> Column:
        kind = F.substring(t, 2, 1)
        return (
            F.when(F.substring(t, 1, 1) != F.lit("\\"), t)
            .when(kind == "t", F.lit("\t"))
            .when(kind == "b", F.lit("\b"))
            .when(kind == "n", F.lit("\n"))
            .when(kind == "r", F.lit("\r"))
            .when(kind == "f", F.lit("\f"))
            .when(kind == "u", F.decode(F.unhex(F.concat(F.substring(t, 3, 4), F.substring(t, 9, 4))), "UTF-16BE"))
            .when(F.substring(t, 2, 5) == "U0000", F.decode(F.unhex(F.substring(t, 7, 4)), "UTF-16BE"))
            .when(kind == "U", F.decode(F.unhex(F.substring(t, 3, 8)), "UTF-32"))
            .otherwise(kind)
        )

    decoded = F.array_join(F.transform(pieces, decode_piece), "")
    return F.when(F.instr(value, "\\") > 0, decoded).otherwise(value)


def bnode_scope(path: Column) -> Column:
    """Per-file prefix that keeps blank-node labels of different files apart."""
    return F.concat(F.lit("_:"), F.substring(F.md5(path), 1, 12), F.lit("_"))


def statement_parts(value: Column) -> Column:
    """The capture groups of a statement line as an array: eleven items
    when the line parses, one item (the line itself) when it does not."""
    return F.split(F.regexp_replace(value, F.lit(STATEMENT_REGEX), F.lit(_REPLACEMENT)), "\n")


def parse_statement(parts: Column, path: Column, keep_graph: Column, scope_bnodes: bool = True) -> Column:
    """Build a quad row from :func:`statement_parts`: a struct of quad
    columns plus ``ok`` (false for an unparseable line).  Where
    ``keep_graph`` is false (N-Triples files) a graph term is dropped.

    ``parts`` should be a column computed by an earlier projection, so the
    regular expression runs once per line.
    """
    ok = F.size(parts) == STATEMENT_PARTS

    def g(i: int) -> Column:
        return F.nullif(F.get(parts, F.lit(i)), F.lit(""))

    prefix = bnode_scope(path) if scope_bnodes else F.lit("_:")

    def resource(iri_group: int, bnode_group: int) -> Column:
        return F.coalesce(unescape(g(iri_group)), F.concat(prefix, g(bnode_group)))

    quoted = g(6)
    is_literal = quoted.isNotNull()
    lang = F.lower(g(7))
    datatype = unescape(g(8))
    row = F.struct(
        ok.alias("ok"),
        resource(1, 2).alias("s"),
        unescape(g(3)).alias("p"),
        F.when(is_literal, unescape(F.substring(quoted, F.lit(2), F.length(quoted) - 2)))
        .otherwise(resource(4, 5)).alias("o"),
        F.when(is_literal, F.lit("literal"))
        .when(g(4).isNotNull(), F.lit("iri"))
        .otherwise(F.lit("bnode")).alias("o_kind"),
        F.when(~is_literal, F.lit(None).cast("string"))
        .when(lang.isNotNull(), F.lit(RDF_LANGSTRING))
        .otherwise(F.coalesce(datatype, F.lit(XSD_STRING))).alias("o_datatype"),
        F.when(is_literal, lang).alias("o_lang"),
        F.when(keep_graph, resource(9, 10)).alias("g"),
    )
    return row


# --- canonical forms and keys ------------------------------------------------

def escape_literal(lexical: Column) -> Column:
    """Escape a lexical form for N-Triples output: only backslash, double
    quote, line feed and carriage return are escaped."""
    out = F.replace(lexical, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def resource_term(value: Column) -> Column:
    """N-Triples form of an IRI or blank node (blank nodes start with '_:')."""
    return F.when(value.startswith("_:"), value).otherwise(F.concat(F.lit("<"), value, F.lit(">")))


def object_term(o: Column, o_kind: Column, o_datatype: Column, o_lang: Column) -> Column:
    """N-Triples form of an object term of any kind."""
    literal = F.concat(
        F.lit('"'), escape_literal(o), F.lit('"'),
        F.when(o_lang.isNotNull(), F.concat(F.lit("@"), o_lang))
        .when(o_datatype.isNull() | (o_datatype == XSD_STRING), F.lit(""))
        .otherwise(F.concat(F.lit("^^<"), o_datatype, F.lit(">"))),
    )
    return F.when(o_kind == "literal", literal).otherwise(resource_term(o))


def term_id(term: Column) -> Column:
    """16-byte key of a term: the MD5 digest of its UTF-8 N-Triples form."""
    return F.unhex(F.md5(term))


def nquads_line(s: Column, p: Column, o: Column, o_kind: Column, o_datatype: Column,
                o_lang: Column, g: Column) -> Column:
    """One canonical N-Quads line for a quad."""
    return F.concat_ws(
        " ", resource_term(s), resource_term(p), object_term(o, o_kind, o_datatype, o_lang),
        F.when(g.isNotNull(), resource_term(g)), F.lit("."),
    )
