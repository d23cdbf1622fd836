"""Format Python values as SQL literals and column names as quoted identifiers."""

from collections.abc import Iterable
from datetime import date


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name in ``names``."""
    return [quote_identifier(name) for name in names]


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips exactly."""
    return "DOUBLE(NULL)" if value is None else f"DOUBLE('{float(value)!r}')"


def double_array(values: Iterable[float | None]) -> str:
    """Return a SQL array of double literals."""
    return f"array({', '.join(map(double, values))})"


def string(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Return a SQL array of string literals."""
    return f"array({', '.join(map(string, values))})"


def day(value: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def date_array(values: Iterable[date]) -> str:
    """Return a SQL array of date literals, typed as ``ARRAY<DATE>`` even when empty."""
    return f"CAST(array({', '.join(map(day, values))}) AS ARRAY<DATE>)"
