"""Strict JSON parsing that accepts only complete, standards-compliant documents.

By default ``from_json`` stops after the first value, accepts single quotes and ``NaN``, and returns
partial results for malformed input. Downloads that are truncated or have trailing data must be
rejected, so the input is wrapped in an envelope and followed by a sentinel. It is valid only if the
envelope parses without errors and the sentinel is the very next value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlake.functions.text import quoted

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_END_SENTINEL = "the-document-ended-before-here"


def _parse_single_value(text: Column | str, schema: str) -> Column:
    """Return the parsed envelope, or null unless ``text`` is one valid value and it and the sentinel fit ``schema``."""
    wrapped_json = F.concat(
        F.lit('{"content":['), text, F.lit(f',{{"_seal":"{_END_SENTINEL}"}}]}}')
    )
    envelope = F.from_json(
        wrapped_json, f"content array<{schema}>, damage string", _OPTIONS
    )

    def is_valid(parsed: Column) -> Column:
        return parsed.damage.isNull() & F.get(parsed.content, 1).cast(
            "string"
        ).contains(_END_SENTINEL)

    # Filter a single-element array so the envelope is parsed once, however many fields are accessed.
    return F.get(F.filter(F.array(envelope), is_valid), 0)


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value."""
    return _parse_single_value(text, "string").isNotNull()


def parse_object_members(text: Column | str) -> Column:
    """Parse a well-formed JSON object into a string map, keeping duplicate keys; return null for other input."""
    return _parse_single_value(text, "map<string, string>").content[0]


def parse_array_member(text: Column | str, name: str) -> Column:
    """Extract the array ``name`` from a well-formed JSON object as JSON strings; return null for other input."""
    return _parse_single_value(
        text, f"struct<{quoted(name)}: array<string>, _seal: string>"
    ).content[0][name]


def quote_numeric_members(text: Column | str, members: Sequence[str]) -> Column:
    """Quote the numeric values of ``members`` so that the parser does not normalize ``2.50`` to ``2.5``."""
    name_pattern = "|".join(re.escape(member) for member in members)
    return F.regexp_replace(
        text, rf'("(?:{name_pattern})"\s*+:\s*+)({_NUMBER})', '$1"$2"'
    )


def escape_quoted_objects(text: Column | str) -> Column:
    """Prefix string array elements that start with ``{`` with ``~`` so that they are not mistaken for objects."""
    return F.regexp_replace(text, r'([\[,]\s*+")(?=(?: |\\[nrt])*+\{)', "$1~")
