"""The electronics-assembly preset: feed schemas, rule catalog and features.

Everything here is data: the operators take these specs as arguments, so the
same operators serve any other feed with its own preset.
"""

from __future__ import annotations

from pyspark.sql import types as T

from sieveline.functions.rules import Rule

UTC = "UTC"

# Ruled sensor readings with their inclusive valid ranges, in feed order.
RULED_READINGS: tuple[tuple[str, str, float, float], ...] = (
    ("temperature_celsius", "valid_temperature", 220.0, 310.0),
    ("pressure_bar", "valid_pressure", 2.0, 8.0),
    ("vibration_mm_s", "valid_vibration", 0.5, 15.0),
    ("voltage_v", "valid_voltage", 3.0, 3.6),
    ("current_ma", "valid_current", 60.0, 220.0),
    ("humidity_pct", "valid_humidity", 20.0, 80.0),
    ("particle_count_m3", "valid_particle_count", 100.0, 8000.0),
    ("solder_thickness_um", "valid_solder_thickness", 60.0, 220.0),
    ("alignment_error_um", "valid_alignment_error", 0.1, 50.0),
    ("optical_density", "valid_optical_density", 0.0, 1.0),
    ("tool_wear_pct", "valid_tool_wear", 0.0, 100.0),
    ("production_speed_pct", "valid_production_speed", 60.0, 130.0),
)

# Readings that carry no rule and may reach the model empty.
UNRULED_READINGS: tuple[str, ...] = (
    "operator_experience_yrs",
    "cycle_time_s",
    "time_since_maintenance_h",
    "spc_xbar",
    "spc_range",
    "cumulative_defect_rate_shift",
)

# Category domains checked by the rules.
SHIFTS = ("morning", "afternoon", "night")
SUPPLIERS = ("SUP_ALPHA", "SUP_BETA", "SUP_GAMMA", "SUP_DELTA")
LINES = ("LINE_A", "LINE_B", "LINE_C", "LINE_D")
MACHINE_PATTERN = "MCH_%"

INSPECTION_TAG = "inspections"
LABEL_TAG = "labels"

RULES: tuple[Rule, ...] = (
    Rule("valid_unit_id", "unit_id", "not_null", tags=(INSPECTION_TAG,)),
    Rule("valid_timestamp", "timestamp", "not_null", tags=(INSPECTION_TAG,)),
    Rule("valid_machine_id", "machine_id", "not_null", tags=(INSPECTION_TAG,)),
    Rule("valid_material_batch_id", "material_batch_id", "not_null", tags=(INSPECTION_TAG,)),
    *(
        Rule(name, column, "range", low=lo, high=hi, tags=(INSPECTION_TAG,))
        for column, name, lo, hi in RULED_READINGS
    ),
    Rule("valid_shift", "shift", "domain", values=SHIFTS, tags=(INSPECTION_TAG,)),
    Rule("valid_supplier_id", "supplier_id", "domain", values=SUPPLIERS, tags=(INSPECTION_TAG,)),
    Rule("valid_line_id", "line_id", "domain", values=LINES, tags=(INSPECTION_TAG,)),
    Rule("valid_machine_format", "machine_id", "like", pattern=MACHINE_PATTERN, tags=(INSPECTION_TAG,)),
    Rule("valid_lbl_unit_id", "unit_id", "not_null", tags=(LABEL_TAG,)),
    Rule("valid_defect_flag", "is_defective", "domain", values=(0, 1), tags=(LABEL_TAG,)),
    Rule("valid_lbl_date", "label_available_date", "not_null", tags=(LABEL_TAG,)),
)

# Raw feed schemas, declared rather than inferred; times stay text until parsed.
INSPECTION_TEXT_COLUMNS = ("unit_id", "timestamp", "machine_id", "material_batch_id", "line_id", "shift", "supplier_id")
READING_COLUMNS = tuple(c for c, _, _, _ in RULED_READINGS) + UNRULED_READINGS

RAW_INSPECTION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INSPECTION_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in READING_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("arrived_at", T.TimestampType())]
)

RAW_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.StringType()),
        T.StructField("is_defective", T.LongType()),
        T.StructField("label_available_date", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("unit_id", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("prob_defective", T.DoubleType()),
        T.StructField("prediction", T.LongType()),
        T.StructField("inference_timestamp", T.TimestampType()),
    ]
)

INSPECTION_TIME = "timestamp"
LABEL_TIME = "label_available_date"
LABEL = "is_defective"
UNIT = "unit_id"
MACHINE = "machine_id"
LINE = "line_id"
JOIN_HORIZON_DAYS = 35

# Inspection columns after validation, in feed order (timestamp parsed).
INSPECTION_COLUMNS = tuple(f.name for f in RAW_INSPECTION_SCHEMA.fields)
LABEL_COLUMNS = (LABEL, LABEL_TIME)

# Spine: keys, label, then the inspection-time features.
SPINE_COLUMNS = (
    "unit_id",
    "machine_id",
    "timestamp",
    "is_defective",
    "label_available_date",
    "line_id",
    "shift",
    "material_batch_id",
    "operator_experience_yrs",
    "temperature_celsius",
    "pressure_bar",
    "vibration_mm_s",
    "voltage_v",
    "current_ma",
    "humidity_pct",
    "particle_count_m3",
    "solder_thickness_um",
    "alignment_error_um",
    "optical_density",
    "cycle_time_s",
    "tool_wear_pct",
    "time_since_maintenance_h",
    "production_speed_pct",
    "spc_xbar",
    "spc_range",
    "cumulative_defect_rate_shift",
)

# Columns kept on the rows but never fed to the model.
EXCLUDED_FROM_VECTOR = ("unit_id", "machine_id", "material_batch_id", "timestamp")
LEAKING_COLUMNS = ("label_available_date",)
