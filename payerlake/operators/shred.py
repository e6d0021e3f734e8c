"""Shredding JSON documents into typed columns with a field map.

A field map is a list of :class:`Field` (output column, JSON path, rule).

Each document is parsed once into a VARIANT and each path is read once as
text. The reads happen inside a generator (``inline`` of a one-element
array), which Catalyst does not push filters through; the typing rules run
above it. Without that barrier a filter on a shredded column (for instance
"valid documents only") is pushed below the projection and every reference
re-parses the document, which costs more than twice the CPU.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions import fields as rules

# Spark types each rule produces.
RULE_TYPES = {
    "text": "string",
    "date": "date",
    "amount": "decimal(12,2)",
    "whole": "decimal(5,0)",
    "flag": "boolean",
}


@dataclass(frozen=True)
class Field:
    name: str
    path: str
    rule: str = "text"

    def read(self, doc: Column) -> Column:
        """The raw value at the path: text, or for flags the JSON literal."""
        if self.rule == "flag":
            return F.to_json(F.try_variant_get(doc, self.path, "variant"))
        return F.try_variant_get(doc, self.path, "string")

    def typed(self, raw: Column) -> Column:
        """Apply the field's rule to the value from :meth:`read`."""
        if self.rule == "flag":
            return rules.flag_from_literal(raw)
        text = rules.text_of(raw)
        if self.rule == "text":
            return text
        if self.rule == "date":
            return rules.date_from_text(text)
        if self.rule == "amount":
            return rules.amount_from_text(text)
        if self.rule == "whole":
            return rules.whole_from_text(text)
        raise ValueError(f"unknown rule {self.rule!r}")


def rejection_reason(keys: tuple[str, ...]) -> Column:
    """'null a', 'null a and b', ... naming the missing keys; NULL when none is missing."""
    missing = F.concat_ws(" and ", *[F.when(F.col(k).isNull(), F.lit(k)) for k in keys])
    return F.when(missing != "", F.concat(F.lit("null "), missing))


def read_fields(docs: DataFrame, fields: list[Field], keep: tuple[str, ...] = (), extra: dict[str, Column] | None = None) -> DataFrame:
    """Parse ``raw_data`` once and read every path once, behind a generator.

    ``extra`` adds more expressions of the parsed document (column ``_doc``).
    Output columns: ``keep``, one ``_raw_<name>`` per field, then ``extra``.
    """
    extra = extra or {}
    parsed = docs.select(*keep, F.try_parse_json("raw_data").alias("_doc"))
    doc = F.col("_doc")
    values = [F.col(k).alias(k) for k in keep]
    values += [f.read(doc).alias(f"_raw_{f.name}") for f in fields]
    values += [expr.alias(name) for name, expr in extra.items()]
    return parsed.select(F.inline(F.array(F.struct(*values))))


def shred(
    docs: DataFrame,
    fields: list[Field],
    keys: tuple[str, ...],
    keep: tuple[str, ...] = (),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Typed fields of each document plus ``rejection_reason`` (NULL when valid)."""
    extra = extra or {}
    read = read_fields(docs, fields, keep, extra)
    typed = read.select(*keep, *[f.typed(F.col(f"_raw_{f.name}")).alias(f.name) for f in fields], *extra.keys())
    return typed.withColumn("rejection_reason", rejection_reason(keys))
