"""Column expressions for feature values, labels, literals and timestamps."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _is_finite_sql(expr: str) -> str:
    # Spark orders NaN above infinity, so two comparisons exclude NaN and both infinities.
    return f"{expr} > double('-inf') AND {expr} < double('inf')"


def all_finite(*names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite; otherwise false or null."""
    return F.expr(" AND ".join(_is_finite_sql(quoted(name)) for name in names))


def is_finite_list(name: str, length: int) -> Column:
    """Return true if the array has exactly `length` values, all finite; otherwise false or null."""
    # `array_contains` returns null rather than false when the array contains a null.
    finite_checks = [
        f"NOT array_contains({quoted(name)}, float('{x}'))"
        for x in ("nan", "inf", "-inf")
    ]
    return F.expr(" AND ".join([f"size({quoted(name)}) = {length}", *finite_checks]))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column's data type."""
    return F.expr(f"CASE WHEN {_is_finite_sql(quoted(name))} THEN {quoted(name)} END")


def to_double_array(names: Sequence[str]) -> Column:
    """Combine the columns into a single array of doubles."""
    return F.expr(
        "array({})".format(", ".join(f"double({quoted(name)})" for name in names))
    )


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal of any size from one JSON string that the optimiser constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up a name by zero-based index. Return null if the index is null or invalid."""
    return F.get(
        constant(list(names), "array<string>"), class_or_null(index_col, len(names))
    )


def is_valid_class(label_col: str, n_classes: int) -> Column:
    """Check that the label is a class from 0 to `n_classes` - 1. Return null for a null label."""
    return F.expr(f"{quoted(label_col)} IN ({', '.join(map(str, range(n_classes)))})")


def class_or_null(label_col: str, n_classes: int) -> Column:
    """Cast the label to an integer if it is a valid class; otherwise return null."""
    return F.when(is_valid_class(label_col, n_classes), F.col(label_col).cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
