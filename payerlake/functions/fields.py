"""Typed values out of JSON documents.

Documents are parsed once into Spark's VARIANT type; each field is then read
by path with a rule that never fails a row: a value that does not fit its
type becomes NULL and the row stays. The ``*_at`` helpers read a path and
apply a rule in one step; the ``*_from_*`` helpers apply the rule to a value
that was already read.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that feeds send to mean "no value".
NULL_TOKENS = ("", "null", "NULL")

# Largest magnitude a money column (decimal(12,2)) holds.
MAX_AMOUNT = Decimal("9999999999.99")

# Largest whole number a day-count column (decimal(5,0)) holds.
MAX_WHOLE = Decimal("99999")

# Marks the end of a document while its text is checked.
_AFTER = "end-of-document-7f3a9c"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_document(raw: Column | str) -> Column:
    """Parse one line of JSON text into a VARIANT; NULL when it does not parse."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.try_parse_json(raw)


def is_json_object(raw: Column | str) -> Column:
    """True when the text is exactly one JSON object, surrounding white space allowed.

    The parser stops after one value, so text behind it would go unseen.
    Within an array that goes on with a known last element, only a single
    value leaves that element in second place. Objects that repeat a key are
    refused: which value is meant is not known.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    closed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_AFTER}"]')))
    single = F.try_variant_get(closed, "$[1]", "string") == _AFTER
    return F.coalesce(raw.rlike(r"^[ \t\r\n]*\{") & single, F.lit(False))


def text_of(value: Column) -> Column:
    """Map the null tokens of a string column to NULL; other text is kept as is."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def date_from_text(text: Column) -> Column:
    """A date from ``yyyy-MM-dd`` text; any other form is NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _rounded(text: Column, places: int, limit: Decimal, target: str) -> Column:
    rounded = F.round(text.try_cast("decimal(38,18)"), places)
    return F.when(F.abs(rounded) <= F.lit(limit), rounded).cast(target)


def amount_from_text(text: Column) -> Column:
    """Money from numeric text, half up to cents; NULL if not numeric or too large."""
    return _rounded(text, 2, MAX_AMOUNT, "decimal(12,2)")


def whole_from_text(text: Column) -> Column:
    """A whole number (day counts) from numeric text, half up, at most 99999."""
    return _rounded(text, 0, MAX_WHOLE, "decimal(5,0)")


def flag_from_literal(literal: Column) -> Column:
    """A boolean from a JSON literal: only ``true`` and ``false`` count."""
    return F.when(literal == "true", F.lit(True)).when(literal == "false", F.lit(False))


def text_at(doc: Column, path: str) -> Column:
    """A field as text: strings as sent, other scalars as their JSON text."""
    return text_of(F.try_variant_get(doc, path, "string"))


def date_at(doc: Column, path: str) -> Column:
    return date_from_text(text_at(doc, path))


def amount_at(doc: Column, path: str) -> Column:
    return amount_from_text(text_at(doc, path))


def whole_at(doc: Column, path: str) -> Column:
    return whole_from_text(text_at(doc, path))


def flag_at(doc: Column, path: str) -> Column:
    """A JSON boolean; strings such as ``"Y"`` or ``"true"`` are NULL."""
    return flag_from_literal(F.to_json(F.try_variant_get(doc, path, "variant")))
