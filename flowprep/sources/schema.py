"""Declared types and schema conforming.

``spark_type`` maps the project's declared column types (and common database
aliases) to Spark types.  ``conform_schema`` checks rows against a declared
schema in one projection: every rule becomes an entry of a ``violations``
array, so valid and rejected rows split with two filters of the same scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared type names and their Spark SQL types; a "(p,s)" or "(n)" suffix is kept where it matters.
TYPE_ALIASES = {
    "string": "string", "varchar": "string", "nvarchar": "string", "char": "string", "text": "string",
    "varchar2": "string", "clob": "string", "long": "string", "json": "string", "jsonb": "string",
    "uuid": "string", "interval": "string", "object": "string",
    "tinyint": "tinyint", "smallint": "smallint", "int": "int", "integer": "int", "bigint": "bigint",
    "serial": "int", "bigserial": "bigint",
    "float": "float", "real": "float", "double": "double",
    "decimal": "decimal", "numeric": "decimal", "number": "decimal",
    "boolean": "boolean", "bool": "boolean", "bit": "boolean",
    "date": "date", "timestamp": "timestamp", "timestamptz": "timestamp", "datetime2": "timestamp",
    "binary": "binary", "blob": "binary", "raw": "binary", "long raw": "binary", "bytea": "binary",
    "varbinary": "binary",
    "array": "array<string>", "map": "map<string,string>",
}

_TYPE_RE = re.compile(r"^\s*([A-Za-z][A-Za-z0-9 ]*?)\s*(?:\(\s*([0-9]+|MAX)\s*(?:,\s*([0-9]+)\s*)?\))?\s*$",
                      re.IGNORECASE)


def spark_type(declared: str) -> str:
    """Spark SQL type for a declared type; unknown names become ``string``."""
    m = _TYPE_RE.match(declared or "")
    if not m:
        return "string"
    base, p, s = m.group(1).lower(), m.group(2), m.group(3)
    t = TYPE_ALIASES.get(base)
    if t is None:
        return "string"
    if t == "decimal":
        if p is None:
            return "decimal(38,10)" if base == "number" else "decimal(10,0)"
        return f"decimal({p},{s or 0})"
    return t


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    type: str = "string"
    nullable: bool = True
    max_length: int | None = None


def parse_integer(c: Column) -> Column:
    """Trimmed text read as a 64-bit decimal integer (leading zeros allowed), else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def conform_schema(df: DataFrame, columns: Sequence[DeclaredColumn], typed_suffix: str = "") -> DataFrame:
    """Append each declared column's typed value and a sorted ``violations`` array.

    Rules: ``not_null:COL`` for a NULL (or blank text) value of a NOT NULL column,
    ``type:COL`` for a non-blank value that does not convert, ``length:COL`` for
    text longer than its declared length in characters.  Input columns stay as they are.
    """
    checks: list[Column] = []
    typed: dict[str, Column] = {}
    for col in columns:
        c = F.col(col.name)
        target = spark_type(col.type)
        blank = c.isNull() | (F.trim(c.cast("string")) == F.lit(""))
        if target in ("tinyint", "smallint", "int", "bigint"):
            value = parse_integer(c.cast("string")).try_cast(target)
        elif target == "string":
            value = c.cast("string")
        else:
            value = F.trim(c.cast("string")).try_cast(target)
        typed[col.name + typed_suffix] = value
        if not col.nullable:
            checks.append(F.when(blank, F.lit(f"not_null:{col.name}")))
        if target != "string":
            checks.append(F.when(~blank & value.isNull(), F.lit(f"type:{col.name}")))
        if col.max_length is not None:
            checks.append(F.when(F.char_length(c.cast("string")) > col.max_length, F.lit(f"length:{col.name}")))
    violations = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull())) if checks else F.array()
    return df.withColumns(typed).withColumn("violations", violations.cast("array<string>"))


def split_valid(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without violations, rows with violations)."""
    ok = F.size(F.col("violations")) == 0
    return conformed.filter(ok), conformed.filter(~ok)
