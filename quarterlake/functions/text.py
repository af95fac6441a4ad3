"""Convert source strings to typed values, with the same result whether ANSI mode is on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = " - "


def _guarded_cast(
    column: str, data_type: str, barred: str, condition: str = "true"
) -> Column:
    """Cast strings that look numeric, contain no ``barred`` characters and satisfy ``condition``; others become null.

    Spark's casts accept leading and trailing tabs and control characters, and suffixes as in ``1d``, so the
    value must start with a sign, decimal point or digit and end with a decimal point or digit. These checks
    are cheaper than a regex. They run before the cast because each failed cast incurs the cost of an exception.
    """
    identifier = quoted(column)
    checks = [
        f"ltrim({identifier}) >= '+'",
        f"ltrim({identifier}) < ':'",
        f"substr(trim({identifier}), -1) BETWEEN '.' AND '9'",
    ]
    checks += [f"NOT contains({identifier}, '{character}')" for character in barred]
    return F.expr(
        f"CASE WHEN {' AND '.join(checks)} AND ({condition}) THEN try_cast({identifier} AS {data_type}) END"
    )


def to_int(column: str) -> Column:
    """Parse space-padded ASCII digits with an optional sign as a 32-bit integer; return null if invalid."""
    return _guarded_cast(column, "INT", barred=".")


def to_double(column: str) -> Column:
    """Parse a space-padded ASCII decimal number as a finite double; return null if invalid."""
    identifier = quoted(column)
    # Overflow requires an exponent or hundreds of digits, so typical values are parsed only once.
    cannot_overflow = f"NOT contains({identifier}, 'e') AND NOT contains({identifier}, 'E') AND octet_length({identifier}) < 300"
    is_finite = f"abs(try_cast({identifier} AS DOUBLE)) < double('inf')"
    return _guarded_cast(
        column, "DOUBLE", barred=",xX", condition=f"{cannot_overflow} OR {is_finite}"
    )


def to_whole_number(column: str) -> Column:
    """Parse a decimal number and truncate it to a 64-bit integer; return null if invalid or out of range."""
    number = to_double(column)
    truncated = F.when(F.abs(number) < 2.0**63, number.try_cast("bigint"))
    return F.coalesce(_guarded_cast(column, "BIGINT", barred=".,eE"), truncated)


CONVERSIONS = {"int": to_int, "bigint": to_whole_number, "double": to_double}


def label(*parts: Column | str, separator: str = LABEL_SEPARATOR) -> Column:
    """Concatenate ``parts`` into a display label, skipping nulls but keeping empty strings."""
    return F.concat_ws(separator, *parts)


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape ``text`` as an SQL string literal for persistent views, which cannot use bound parameters."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
