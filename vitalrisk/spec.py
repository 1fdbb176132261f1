"""Column specifications for labelled tables, and the preset for clinic checkups."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42


@dataclass(frozen=True)
class TableSpec:
    """Column specification for a labelled table.

    `key` is unique and never null. `features` are numeric columns, in model input order. `label`
    holds indices into `class_names`. `export_names` are the feature names written to exported
    scalers; they default to the column names.

    A wide table may store its features by position in one array column, named by `packed_in`. Pass
    it through `usable_rows` first. Validation and training then operate on the array, which is
    several times faster than generating code for every feature.
    """

    key: str
    features: tuple[str, ...]
    label: str
    class_names: tuple[str, ...]
    export_names: tuple[str, ...] | None = None
    packed_in: str | None = None

    @property
    def n_classes(self) -> int:
        return len(self.class_names)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """Names of the columns that store the features."""
        return (self.packed_in,) if self.packed_in else self.features


@dataclass(frozen=True)
class FeatureRanges:
    """A feature's inclusive (low, high) range per class, and its precision in decimal places."""

    by_class: tuple[tuple[float, float], ...]
    decimals: int = 0


VITALS = (
    "age",
    "systolic_bp",
    "diastolic_bp",
    "blood_glucose",
    "body_temp",
    "heart_rate",
)
RISK_NAMES = ("Low Risk", "Moderate Risk", "High Risk")
RISK_PROBABILITIES = ("p_low", "p_moderate", "p_high")
N_RISK_CLASSES = len(RISK_NAMES)
HIGH_RISK = 2

CHECKUPS = TableSpec(
    key="record_id",
    features=VITALS,
    label="risk_level",
    class_names=RISK_NAMES,
    # Feature names used by the mobile app.
    export_names=(
        "Age",
        "SystolicBP",
        "DiastolicBP",
        "BloodGlucose",
        "BodyTemp",
        "HeartRate",
    ),
)

# Typical readings of low-, moderate- and high-risk pregnancies.
CLINICAL_RANGES = {
    "age": FeatureRanges(((18, 34), (28, 44), (35, 64))),
    "systolic_bp": FeatureRanges(((90, 119), (120, 139), (140, 179))),
    "diastolic_bp": FeatureRanges(((60, 79), (80, 89), (90, 109))),
    "blood_glucose": FeatureRanges(((6.0, 7.5), (7.5, 10.0), (10.0, 15.0)), decimals=1),
    "body_temp": FeatureRanges(((36.5, 37.5), (37.5, 38.5), (38.5, 40.0)), decimals=1),
    "heart_rate": FeatureRanges(((60, 79), (75, 94), (90, 119))),
}

# A second preset with a different shape: 64 features in an array column and ten classes.
EMBEDDINGS = TableSpec(
    key="vec_id",
    features=tuple(f"x{index}" for index in range(64)),
    label="label",
    class_names=tuple(f"class {label}" for label in range(10)),
    packed_in="embedding",
)
