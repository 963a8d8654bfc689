"""The schema gate run before every load.

A load passes when the target is absent, or when the target has every selected
source column by name; an append also needs the target to have no column the
source lacks, because an append writes every target column. Names compare
case-insensitively unless ``spark.sql.caseSensitive`` is on. Types are reported
but do not block: an overwrite replaces the schema, and an append casts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SchemaCheck:
    target_exists: bool
    passed: bool
    missing_columns: tuple[str, ...] = ()
    extra_columns: tuple[str, ...] = ()
    retyped_columns: tuple[str, ...] = field(default_factory=tuple)

    def message(self, target: str) -> str:
        parts = []
        if self.missing_columns:
            parts.append(f"target {target} lacks source columns: {', '.join(self.missing_columns)}")
        if self.extra_columns:
            parts.append(f"target {target} has columns the source lacks: {', '.join(self.extra_columns)}")
        return "Schema validation failed: " + "; ".join(parts) if parts else "Schema validation passed"


def compare_columns(
    selected: Sequence[str],
    target: Sequence[str] | None,
    mode: str,
    case_sensitive: bool = False,
) -> SchemaCheck:
    """Compare selected source names with the target's names (None: target absent)."""
    if target is None:
        return SchemaCheck(target_exists=False, passed=True)
    fold = (lambda s: s) if case_sensitive else str.lower
    tkeys = {fold(t) for t in target}
    skeys = {fold(s) for s in selected}
    missing = tuple(sorted(s for s in selected if fold(s) not in tkeys))
    extra = tuple(sorted(t for t in target if fold(t) not in skeys))
    passed = not missing and (mode != "append" or not extra)
    return SchemaCheck(True, passed, missing, extra)


def check_schema(
    source: StructType, target: StructType | None, mode: str, case_sensitive: bool = False
) -> SchemaCheck:
    """:func:`compare_columns` over two schemas, also listing columns whose types differ."""
    base = compare_columns(source.fieldNames(), None if target is None else target.fieldNames(), mode, case_sensitive)
    if target is None:
        return base
    fold = (lambda s: s) if case_sensitive else str.lower
    ttypes = {fold(f.name): f.dataType for f in target.fields}
    retyped = tuple(
        sorted(f.name for f in source.fields if fold(f.name) in ttypes and ttypes[fold(f.name)] != f.dataType)
    )
    return SchemaCheck(base.target_exists, base.passed, base.missing_columns, base.extra_columns, retyped)
