"""Strict reading of JSON objects kept as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object, with nothing but white space around it.

    The JSON functions stop reading at the end of the value, so the text is read once more as
    the value of a key with another key behind it: more text would spoil that.
    """
    framed = F.concat(F.lit('{"value":'), text, F.lit(',"end":0}'))
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.json_object_keys(framed) == F.array(F.lit("value"), F.lit("end"))), F.lit(False))


def json_object(text: Column) -> Column:
    """The object as a map of VARIANT values; null for any other text. Of a repeated key the last value counts."""
    entries = F.map_entries(F.from_json(F.when(is_json_object(text), text), "map<string,variant>"))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)
