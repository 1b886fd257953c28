"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PostgreSQL varchar(n): a longer value is accepted only when every character
# beyond the n-th is a space; it is then cut to n characters.
CODE_WIDTH = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varchar_fits(c, width: int = CODE_WIDTH) -> Column:
    """True when the value fits ``varchar(width)`` (NULL fits)."""
    c = _col(c)
    excess = F.substring(c, width + 1, 1 << 30)
    return c.isNull() | (F.length(c) <= width) | (F.rtrim(excess) == F.lit(""))


def varchar_cut(c, width: int = CODE_WIDTH) -> Column:
    """Cut trailing spaces beyond ``width`` characters, as ``varchar(width)`` does.

    Values that do not fit are returned unchanged; callers quarantine them.
    """
    c = _col(c)
    return F.when(varchar_fits(c, width) & (F.length(c) > width),
                  F.substring(c, 1, width)).otherwise(c)


def rate_or_one(rate) -> Column:
    """A missing rate converts at 1, as the spend reports define it."""
    return F.coalesce(_col(rate), F.lit(1).cast("decimal(18,8)"))


def exact_gbp(amount, rate) -> Column:
    """``amount * rate`` as exact decimal: decimal(18,4) x decimal(18,8) gives
    decimal(37,12) with no rounding."""
    return (_col(amount).cast("decimal(18,4)") * _col(rate).cast("decimal(18,8)"))


def exact_sum(c) -> Column:
    """Exact sum of decimal(37,12) terms as decimal(38,12); NULLs are skipped
    and an all-NULL group gives NULL."""
    return F.sum(_col(c)).cast("decimal(38,12)")


def json_string_literal(c) -> Column:
    """A string as a JSON string literal, quotes and escapes included."""
    text = F.to_json(F.array(_col(c)))
    return text.substr(F.lit(2), F.length(text) - 2)


def variant_kind(v) -> Column:
    """Coarse JSON type of a variant value: string, number, boolean, null,
    array or object."""
    s = F.schema_of_variant(_col(v))
    return (
        F.when(_col(v).isNull(), F.lit("missing"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def plain_number_text(text) -> Column:
    """Shortest plain decimal text of a JSON number given as text.

    ``20.0`` gives ``20``, ``11.40`` gives ``11.4``, ``1.5E3`` gives ``1500``.
    Exponents move the decimal point within the digits as written, so no size
    or precision is lost.
    """
    t = _col(text)

    def part(group: int) -> Column:
        return F.regexp_extract(t, r"^(-?)(\d+)(?:\.(\d+))?[eE]([+-]?\d+)$", group)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    moved = (
        F.when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))))
    expanded = F.when(t.rlike("[eE]"), F.concat(part(1), moved)).otherwise(t)
    no_zeros = F.when(expanded.contains("."),
                      F.regexp_replace(F.regexp_replace(expanded, "0+$", ""), "\\.$", "")
                      ).otherwise(expanded)
    return F.when(no_zeros.isin("-0", ""), F.lit("0")).otherwise(no_zeros)


def json_key_text(v) -> Column:
    """Text of a JSON value used as a nesting key.

    Strings stay exactly as given; numbers take their shortest plain form, so
    ``20``, ``20.0`` and ``"20"`` all give ``20``; booleans and null give the
    words ``true``, ``false`` and ``null``.
    """
    v = _col(v)
    kind = variant_kind(v)
    return (
        F.when(kind == "string", v.cast("string"))
        .when(kind == "number", plain_number_text(F.to_json(v)))
        .when(kind == "boolean", F.to_json(v))
        .when(kind == "null", F.lit("null"))
    )


def ntz(value) -> Column:
    """A wall-clock literal as TIMESTAMP_NTZ, independent of the session and
    Python time zones (a ``datetime`` literal would pass through both)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_minute(c) -> Column:
    """A TIMESTAMP_NTZ cut to its minute without any time-zone round trip
    (``date_trunc`` goes through the session zone)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))
