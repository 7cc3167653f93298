"""Column expressions shared by the sources and operators.

All are built from Spark's own functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from tessera.functions.columns import (
    all_finite,
    dot,
    euclidean,
    first_hot_position,
    malformed_line,
    nan_to_null,
    seeded_unit,
    strip_control,
    unit_hash,
)

__all__ = [
    "all_finite",
    "dot",
    "euclidean",
    "first_hot_position",
    "malformed_line",
    "nan_to_null",
    "seeded_unit",
    "strip_control",
    "unit_hash",
]
