"""Names and ids used by search documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the stored field names for text, point and shape fields.
TEXT_FIELD_PREFIX = "p_"
POINT_FIELD_PREFIX = "_geopoint_"
SHAPE_FIELD_PREFIX = "_geoshape_"


def encode_field_name(iri: Column) -> Column:
    """A predicate IRI as a field-name body: every '.' becomes '^'."""
    return F.translate(iri, ".", "^")


def text_field(iri: Column) -> Column:
    return F.concat(F.lit(TEXT_FIELD_PREFIX), encode_field_name(iri))


def point_field(iri: Column) -> Column:
    return F.concat(F.lit(POINT_FIELD_PREFIX), encode_field_name(iri))


def shape_field(iri: Column) -> Column:
    return F.concat(F.lit(SHAPE_FIELD_PREFIX), encode_field_name(iri))


def decode_text_field(field: Column) -> Column:
    """The predicate IRI of a text field name: prefix removed, '^' back to '.'."""
    body = F.when(field.startswith(TEXT_FIELD_PREFIX),
                  F.substring(field, F.lit(len(TEXT_FIELD_PREFIX) + 1), F.length(field)))
    return F.translate(body, "^", ".")


def document_id(uri: Column, context: Column) -> Column:
    """Document id of a resource in a graph: the uri, plus one space and the
    graph when there is one."""
    return F.when(context.isNull(), uri).otherwise(F.concat(uri, F.lit(" "), context))


def literal_text(o: Column) -> Column:
    """The string indexed for a literal: its lexical form, unchanged."""
    return o
