"""Transfer configuration: endpoints and table specs.

Specs are plain frozen dataclasses so that jobs can be built in Python, and
:func:`specs_from_rows` turns rows of a spec table (one row per table of a job)
into the same objects. Normalisation happens here, once, before any I/O:
modes are trimmed and lower-cased, a blank filter means no filter, partition
names are trimmed, and a column list containing ``*`` means all columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from ferrylane.functions.columns import WRITE_MODES, normalize_mode

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


class SpecError(ValueError):
    """A spec that cannot be run, found before any data is read or written."""


def check_mode(mode: str | None) -> str:
    """Normalise a write mode and reject names outside the four known modes."""
    m = normalize_mode(mode)
    if m not in WRITE_MODES:
        raise SpecError(f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}")
    return m


def clean_filter(condition: str | None) -> str | None:
    """None for a missing, empty or blank filter, otherwise the text unchanged."""
    if condition is None or not condition.strip():
        return None
    return condition


def is_all_columns(columns: Sequence[str] | None) -> bool:
    """True when a column list means every column: empty, missing, or containing '*'."""
    return not columns or any(c.strip() == "*" for c in columns)


def parse_column_list(text: str | None) -> list[str]:
    """Split a comma-separated column argument and trim each name; '*' is kept as is."""
    if text is None:
        return []
    return [c.strip() for c in text.split(",") if c.strip()]


def check_identifier(name: str) -> str:
    """Accept ``table`` or ``database.table`` made of plain identifier characters."""
    if not _IDENT.match(name):
        raise SpecError(f"not a plain table identifier: {name!r}")
    return name


@dataclass(frozen=True)
class Endpoint:
    """A place tables are read from or written to.

    ``kind`` is ``jdbc`` (a database behind ``url``), ``files`` (Parquet files
    named ``<table>.parquet`` under ``path``) or ``catalog`` (tables of the
    session catalog in ``database``). ``hive_dialect_ready`` says that the deployment
    has a JDBC dialect for ``jdbc:hive2:`` URLs.
    """

    name: str
    kind: str = "catalog"
    url: str = ""
    database: str = ""
    path: str = ""
    kerberos_enabled: bool = False
    principal: str | None = None
    keytab: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    hive_dialect_ready: bool = False

    def __post_init__(self) -> None:
        if self.kind not in ("jdbc", "files", "catalog"):
            raise SpecError(f"unknown endpoint kind {self.kind!r}")

    @property
    def kerberos_misconfigured(self) -> bool:
        """Kerberos is on but no principal is named, so a login cannot succeed."""
        return self.kerberos_enabled and not (self.principal or "").strip()


@dataclass(frozen=True)
class TableSpec:
    """One table of a job: what to read, how to filter and project it, and how to write it."""

    source_table: str
    target_table: str
    columns: tuple[str, ...] = ()
    filter_condition: str | None = None
    partition_by: tuple[str, ...] = ()
    write_mode: str = "overwrite"
    split_column: str | None = None
    parallelism: int = 1
    batch_size: int | None = None
    enable_audit: bool = True
    spec_id: int | None = None
    seq: int = 1
    source_endpoint: str = ""
    target_endpoint: str = ""

    def normalized(self) -> TableSpec:
        """The spec with mode, filter, partition names and split key cleaned; raises on a bad mode."""
        return TableSpec(
            source_table=self.source_table,
            target_table=self.target_table,
            columns=tuple(c.strip() for c in self.columns),
            filter_condition=clean_filter(self.filter_condition),
            partition_by=tuple(p.strip() for p in self.partition_by),
            write_mode=check_mode(self.write_mode),
            split_column=(self.split_column.strip() or None) if self.split_column else None,
            parallelism=max(int(self.parallelism or 1), 1),
            batch_size=self.batch_size,
            enable_audit=bool(self.enable_audit),
            spec_id=self.spec_id,
            seq=self.seq,
            source_endpoint=self.source_endpoint,
            target_endpoint=self.target_endpoint,
        )

    @property
    def all_columns(self) -> bool:
        return is_all_columns(self.columns)


def specs_from_rows(rows: Iterable[Mapping]) -> list[TableSpec]:
    """Build table specs from rows shaped like the spec table (columns as arrays)."""
    out = []
    for r in rows:
        out.append(
            TableSpec(
                source_table=r["source_table"],
                target_table=r["target_table"],
                columns=tuple(r.get("columns") or ()),
                filter_condition=r.get("filter_condition"),
                partition_by=tuple(r.get("partition_by") or ()),
                write_mode=r.get("write_mode"),
                split_column=r.get("split_column"),
                parallelism=r.get("parallelism") or 1,
                batch_size=r.get("batch_size"),
                enable_audit=bool(r.get("enable_audit")),
                spec_id=r.get("spec_id"),
                seq=r.get("seq") or 1,
                source_endpoint=r.get("source_endpoint") or "",
                target_endpoint=r.get("target_endpoint") or "",
            )
        )
    return out
