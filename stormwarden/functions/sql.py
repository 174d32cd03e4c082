"""Helpers for building SQL expression strings."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

# Relative tolerance for the rounding error caused by summing doubles in a different order.
FLOAT_TOLERANCE = 1e-12


def literal(value: Any) -> str:
    """Format a Python scalar, or a nested sequence of scalars, as a SQL literal. Doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return array(literal(item) for item in value)


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct with one named field per expression."""
    return f"struct({', '.join(f'{sql} AS `{name}`' for name, sql in fields.items())})"


def rows(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into one row per record of named expressions."""
    return f"inline({array(struct(record) for record in records)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def is_nearly_constant(minimum: str, maximum: str) -> str:
    """Check whether the minimum and maximum of computed values are equal within floating-point tolerance.

    Dividing by the standard deviation of such values would amplify rounding noise to unit scale.
    """
    return f"({maximum} - {minimum} <= {literal(FLOAT_TOLERANCE)} * greatest(1D, abs({minimum}), abs({maximum})))"


def uniform(*keys: str) -> str:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across retries and repartitioning."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {literal(2.0**53)})"


def month_start(timestamp: str) -> str:
    """Return the first day of the month as a date, without any time zone conversion."""
    return f"trunc({timestamp}, 'month')"
