"""Row-level transformations from raw records to model input. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.values import (
    all_finite,
    to_double_array,
    finite_or_null,
    is_valid_class,
    is_finite_list,
    class_or_null,
    name_at,
    quoted,
)
from vitalrisk.spec import TableSpec


def _feature_validity_checks(spec: TableSpec) -> dict[str, Column]:
    if spec.packed_in:
        return {spec.packed_in: is_finite_list(spec.packed_in, len(spec.features))}
    return {name: all_finite(name) for name in spec.features}


def is_usable(spec: TableSpec) -> Column:
    """Check that a row is usable for training: all features are finite and the label is valid."""
    return reduce(
        and_,
        _feature_validity_checks(spec).values(),
        is_valid_class(spec.label, spec.n_classes),
    )


def usable_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the key, features and label of usable rows, adding a column per packed feature."""
    features = [quoted(name) for name in spec.stored_columns]
    if spec.packed_in:
        features += [
            f"{features[0]}[{i}] AS {quoted(x)}" for i, x in enumerate(spec.features)
        ]
    key, label = quoted(spec.key), quoted(spec.label)
    return df.where(is_usable(spec)).selectExpr(
        key, *features, f"int({label}) AS {label}"
    )


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return unusable rows with their original columns and the first applicable `reason`."""
    reasons = [
        F.when(~is_valid.eqNullSafe(True), f"unusable_{name}")
        for name, is_valid in _feature_validity_checks(spec).items()
    ]
    reasons.append(
        F.when(F.isnull(spec.label), "missing_label").otherwise("unknown_label")
    )
    return df.where(~is_usable(spec).eqNullSafe(True)).withColumn(
        "reason", F.coalesce(*reasons)
    )


def unpack_features(
    df: DataFrame, array_col: str, features: Sequence[str]
) -> DataFrame:
    """Unpack `array_col` into one double column per feature and add a `well_formed` flag.

    An array of the wrong length yields null for every feature. A non-finite element yields null
    in its own column only.
    """
    length_check = f"size({quoted(array_col)}) <=> {len(features)}"
    feature_cols = {
        name: F.expr(
            f"CASE WHEN {length_check} THEN double(get({quoted(array_col)}, {i})) END"
        )
        for i, name in enumerate(features)
    }
    unpacked = df.withColumns({"well_formed": F.expr(length_check), **feature_cols})
    return nullify_non_finite(unpacked, features)


def nullify_non_finite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite feature values with null."""
    return df.withColumns({name: finite_or_null(name) for name in features})


def with_class_name(df: DataFrame, spec: TableSpec, output_col: str) -> DataFrame:
    """Add each row's class name, or null if the label is null or unknown."""
    return df.withColumn(output_col, name_at(spec.class_names, spec.label))


def with_model_input(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `features` (null unless all are finite) and `label` (null unless it is a valid class)."""
    return df.withColumns(
        {
            "features": F.when(
                all_finite(*spec.features), to_double_array(spec.features)
            ),
            "label": class_or_null(spec.label, spec.n_classes),
        }
    )


def unpivot_readings(
    df: DataFrame, features: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per finite reading, with `keep_cols`, feature `position` and `value`."""
    unpivoted = df.select(
        *keep_cols, F.posexplode(to_double_array(features)).alias("position", "value")
    )
    return unpivoted.where(all_finite("value"))


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the `position` column with the corresponding `feature` name."""
    named = df.withColumn("position", name_at(features, "position"))
    return named.withColumnRenamed("position", "feature")
