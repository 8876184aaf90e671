"""JSON lines as typed columns, without losing what does not fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESCUED = "rescued"
#: The field under which a line that is no JSON object is kept.
WHOLE_LINE = "_line"


def whole_number(text: Column) -> Column:
    """Digits, perhaps after a minus, as a long; null for any other text or a number out of range."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))


def instant(text: Column) -> Column:
    """``2026-01-31T12:00:00.000`` with ``Z`` or an offset such as ``+09:00`` as a timestamp; null for any other text."""
    shaped = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)\z")
    return F.when(shaped, text.try_cast("timestamp"))


def as_text(text: Column) -> Column:
    return text


def with_rescued(lines: DataFrame, readers: dict) -> DataFrame:
    """JSON lines (``value``) as one column for each of ``readers``, and ``rescued``.

    A reader turns a field's text into its column, or into null if it does not
    fit.  ``rescued`` array<struct<field, value>> holds the text of every field
    that did not fit and of every field without a column, by field name.  A field
    that is null or missing is null and not rescued.  Works on streams and tables.
    """
    fields = F.from_json("value", "map<string,string>")
    # Parsed once: later steps look fields up in the stored map.
    parsed = lines.select("value", fields.alias("_fields"))
    read = parsed.select("*", *(reader(F.col("_fields")[name]).alias(name) for name, reader in readers.items()))
    unfit = F.array(*(F.when(F.col(f"`{name}`").isNull(), F.lit(name)) for name in readers))
    kept = F.map_filter("_fields", lambda k, v: v.isNotNull() & (~k.isin(*readers) | F.coalesce(F.array_contains(F.array_compact(unfit), k), F.lit(False))))
    entries = F.transform(F.array_sort(F.map_entries(kept)), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value")))
    broken = F.array(F.struct(F.lit(WHOLE_LINE).alias("field"), F.col("value").alias("value")))
    return read.select(*(F.col(f"`{name}`") for name in readers), F.when(F.col("_fields").isNull(), broken).otherwise(entries).alias(RESCUED))
