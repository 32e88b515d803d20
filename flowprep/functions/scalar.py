"""Scalar functions of warehouse SQL dialects as native Spark Column expressions.

None of these needs a UDF: each one lowers to built-in expressions that stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- NULL handling -----------------------------------------------------------------


def nvl(a: ColumnOrName, b: Any) -> Column:
    """First non-NULL of ``a`` and ``b`` (NVL, COALESCE)."""
    return F.coalesce(_col(a), b if isinstance(b, Column) else F.lit(b))


def nvl2(a: ColumnOrName, if_not_null: Any, if_null: Any) -> Column:
    """``if_not_null`` when ``a`` is not NULL, else ``if_null`` (NVL2)."""
    x = if_not_null if isinstance(if_not_null, Column) else F.lit(if_not_null)
    y = if_null if isinstance(if_null, Column) else F.lit(if_null)
    return F.when(_col(a).isNotNull(), x).otherwise(y)


def decode(x: ColumnOrName, *search_result: Any, default: Any = None) -> Column:
    """DECODE(x, s1, r1, s2, r2, ..., default): first match wins, NULL matches NULL."""
    if len(search_result) % 2:
        raise ValueError("decode needs search/result pairs")
    expr = None
    xc = _col(x)
    for s, r in zip(search_result[0::2], search_result[1::2]):
        sc = s if isinstance(s, Column) else F.lit(s)
        rc = r if isinstance(r, Column) else F.lit(r)
        expr = F.when(xc.eqNullSafe(sc), rc) if expr is None else expr.when(xc.eqNullSafe(sc), rc)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


# --- dates and times -----------------------------------------------------------------

# Date formats accepted by TO_DATE, with their Spark datetime patterns.
DATE_FORMATS = {
    "YYYY-MM-DD": "yyyy-MM-dd",
    "DD-MON-YYYY": "dd-MMM-yyyy",
    "MM/DD/YYYY": "MM/dd/yyyy",
    "YYYY/MM/DD": "yyyy/MM/dd",
}

# Oracle / PostgreSQL formatting tokens and their Spark equivalents, longest first.
CHAR_TOKENS = [
    ("YYYY", "yyyy"),
    ("MONTH", "MMMM"),
    ("MON", "MMM"),
    ("MM", "MM"),
    ("DD", "dd"),
    ("HH24", "HH"),
    ("HH", "hh"),
    ("MI", "mm"),
    ("SS", "ss"),
    ("YY", "yy"),
]


def parse_date(s: ColumnOrName, fmt: str = "YYYY-MM-DD") -> Column:
    """TO_DATE with one of the supported formats; unparseable text gives NULL."""
    try:
        pattern = DATE_FORMATS[fmt.upper()]
    except KeyError as exc:
        raise ValueError(f"unsupported date format {fmt!r}") from exc
    return F.try_to_date(_col(s), pattern)


def _spark_pattern(fmt: str) -> str:
    out, i, up = [], 0, fmt.upper()
    while i < len(fmt):
        for tok, rep in CHAR_TOKENS:
            if up.startswith(tok, i):
                out.append(rep)
                i += len(tok)
                break
        else:
            ch = fmt[i]
            out.append(f"'{ch}'" if ch.isalpha() else ch)
            i += 1
    return "".join(out)


def to_char(d: ColumnOrName, fmt: str) -> Column:
    """TO_CHAR of a date or timestamp; month abbreviations are upper-cased like Oracle's."""
    formatted = F.date_format(_col(d), _spark_pattern(fmt))
    return F.upper(formatted) if "MON" in fmt.upper() else formatted


def to_number(s: ColumnOrName) -> Column:
    """TO_NUMBER without a format: text to double, NULL when not numeric."""
    return F.col(s).try_cast("double") if isinstance(s, str) else s.try_cast("double")


def cast_as(x: ColumnOrName, type_name: str, safe: bool = False) -> Column:
    """``x::type``; ``safe`` gives NULL instead of an error on a bad value."""
    c = _col(x)
    return c.try_cast(type_name) if safe else c.cast(type_name)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def month_start_utc(ts: ColumnOrName) -> Column:
    """Timestamp of 00:00 UTC on the first day of the timestamp's UTC month."""
    first = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(first).cast("bigint") * F.lit(86_400))


def lit_timestamp_utc(value: str | _dt.datetime) -> Column:
    """A timestamp literal for an instant given in UTC, independent of the session zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_of(ts: str | _dt.datetime | None = None) -> Column:
    """SYSDATE / NOW(): a fixed instant when given (repeatable runs), else the query time."""
    return F.current_timestamp() if ts is None else lit_timestamp_utc(ts)


def extract_part(field: str, d: ColumnOrName) -> Column:
    """EXTRACT(field FROM d). ``dow`` follows PostgreSQL: Sunday 0 to Saturday 6."""
    c = _col(d)
    f = field.lower()
    if f == "dow":
        return F.dayofweek(c) - 1
    if f == "isodow":
        return ((F.dayofweek(c) + 5) % 7) + 1
    parts = {
        "year": F.year,
        "month": F.month,
        "quarter": F.quarter,
        "day": F.dayofmonth,
        "doy": F.dayofyear,
        "hour": F.hour,
        "minute": F.minute,
        "week": F.weekofyear,
    }
    if f in parts:
        return parts[f](c)
    return F.date_part(F.lit(f), c)


def date_shift(d: ColumnOrName, n: int | Column, unit: str = "day") -> Column:
    """Add ``n`` units to a date, or to a timestamp in the session's time zone.

    Months and years keep the day of the month, clamped to the month's end
    (ADD_MONTHS).  A date stays a date, moved by days or more; a timestamp keeps
    its time of day and also moves by hours, minutes and seconds.
    """
    u = unit.lower().rstrip("s")
    if u not in ("year", "month", "week", "day", "hour", "minute", "second"):
        raise ValueError(f"unsupported unit {unit!r}")
    count = n if isinstance(n, Column) else F.lit(n)
    if u in ("year", "month"):
        return _col(d) + F.make_ym_interval(**{f"{u}s": count})
    if u in ("week", "day"):
        # A calendar interval, unlike a count of hours, keeps the time of day where clocks change.
        return _col(d) + F.make_interval(**{f"{u}s": count})
    return _col(d) + F.make_dt_interval(**{{"hour": "hours", "minute": "mins", "second": "secs"}[u]: count})


# --- text ----------------------------------------------------------------------------


def concat_text(*parts: ColumnOrName, skip_nulls: bool = False) -> Column:
    """String ``||``: NULL if any part is NULL, unless ``skip_nulls``."""
    cols = [_col(p) for p in parts]
    return F.concat_ws("", *cols) if skip_nulls else F.concat(*cols)


def ilike(s: ColumnOrName, pattern: str) -> Column:
    """Case-insensitive LIKE."""
    return _col(s).ilike(pattern)


# --- JSON ----------------------------------------------------------------------------


def _whole_json(j: ColumnOrName) -> Column:
    """The parsed value, or NULL unless the whole text is valid JSON.

    Spark's readers also take text that only begins like JSON.  As the one
    member of a list it has to end there.
    """
    members = F.try_parse_json(F.concat(F.lit("["), _col(j), F.lit("]")))
    return F.when(F.try_variant_get(members, "$[1]", "variant").isNull(), F.try_variant_get(members, "$[0]", "variant"))


def json_get(j: ColumnOrName, *path: str | int) -> Column:
    """``j -> a -> b`` / ``j #>> '{a,b}'`` as text; NULL for missing paths or invalid JSON."""
    jp = "$"
    for p in path:
        jp += f"[{p}]" if isinstance(p, int) else f"['{p}']"
    return F.when(_whole_json(j).isNotNull(), F.get_json_object(_col(j), jp))


def json_contains(j: ColumnOrName, fragment: dict[str, Any]) -> Column:
    """``j @> fragment`` for a flat fragment of scalars.

    True when ``j`` parses as a JSON object holding each fragment key as a
    top-level member of the same JSON type and value (text compared exactly).
    Invalid JSON, NULL and non-objects never match; nested members do not count.
    """
    v = _whole_json(j)
    out = F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))
    for key, value in fragment.items():
        member = F.try_variant_get(v, f"$['{key}']", "variant")
        kind = F.schema_of_variant(member)
        if value is None:
            cond = F.is_variant_null(member)
        elif isinstance(value, bool):
            cond = (kind == "BOOLEAN") & (F.try_variant_get(member, "$", "boolean") == F.lit(value))
        elif isinstance(value, str):
            cond = (kind == "STRING") & (F.try_variant_get(member, "$", "string") == F.lit(value))
        elif isinstance(value, (int, float)):
            numeric = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
            cond = numeric & (F.try_variant_get(member, "$", "double") == F.lit(float(value)))
        else:
            raise ValueError("json_contains takes a flat fragment of scalars")
        out = out & F.coalesce(cond, F.lit(False))
    return out


def array_append_value(arr: ColumnOrName, value: Any) -> Column:
    """``arr || ARRAY[value]``; a NULL array counts as empty."""
    c = _col(arr)
    v = value if isinstance(value, Column) else F.lit(value)
    return F.concat(F.coalesce(c, F.array().cast("array<string>")), F.array(v))


def generate_series(spark: SparkSession, start: int, stop: int, step: int = 1) -> DataFrame:
    """Inclusive integer series as a distributed range; empty when it cannot reach ``stop``."""
    if step == 0:
        raise ValueError("step must not be 0")
    if (step > 0 and start > stop) or (step < 0 and start < stop):
        return spark.range(0).withColumnRenamed("id", "generate_series")
    end = stop + (1 if step > 0 else -1)
    return spark.range(start, end, step).withColumnRenamed("id", "generate_series")


# --- CASE bands and safe ratios ------------------------------------------------------


def case_bands(rules: list[tuple[Column, Any]], default: Any = None) -> Column:
    """Searched CASE: the first rule whose condition is true gives the value."""
    expr = None
    for cond, val in rules:
        v = val if isinstance(val, Column) else F.lit(val)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, NULL when den is 0 or NULL (NULLIF on the divisor)."""
    return F.try_divide(_col(num), _col(den))


