"""Column helpers: exact rounding, name normalisation, calendar boundaries, packed job times, grades.

Everything here returns a :class:`~pyspark.sql.Column` built from Spark built-in functions, so the
expressions run inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Grades from best to worst; the worst of several is the one with the highest severity.
GRADE_OK, GRADE_WATCH, GRADE_ACTION = "OK", "WATCH", "ACTION"

# Label shown for a missing size.
EM_DASH = "—"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value: str | datetime) -> datetime:
    """A time parameter as a datetime in UTC: other zones are converted, a time without a zone is read as UTC."""
    parsed = value if isinstance(value, datetime) else datetime.fromisoformat(str(value))
    return parsed.astimezone(timezone.utc) if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal of a time parameter, read as :func:`as_timestamp` does."""
    return F.lit(as_timestamp(value)).cast("timestamp")


def idiv(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """Integral division (``a div b``), exact for integral inputs."""
    return F.call_function("div", col(a), F.lit(b) if isinstance(b, int) else col(b))


def norm(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text for comparisons that ignore case and padding."""
    return F.lower(F.trim(col(c)))


def name_key(c: ColumnOrName) -> Column:
    """Key for names compared ignoring case and trailing blanks."""
    return F.lower(F.rtrim(col(c)))


def after_first_colon(c: ColumnOrName) -> Column:
    """The object part of a counter object name, after its ``SQLServer:`` / ``MSSQL$NAME:`` prefix, trimmed."""
    c = col(c)
    return F.trim(F.substr(c, F.instr(c, ":") + F.lit(1)))


def round_ratio(num: ColumnOrName, den: ColumnOrName | int, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as ``decimal(precision, scale)``.

    Exact for integral inputs: the quotient is formed with integer division, so no intermediate
    rounding (a decimal quotient first rounds to six places) can move a value across a boundary. Only values
    too large for 64-bit steps take the slower way over decimals.
    ``den`` must be positive and the result below 10 ** (18 - scale); a NULL input gives NULL.
    """
    n = col(num).cast("long")
    d = (F.lit(den) if isinstance(den, int) else col(den)).cast("long")
    factor, small = 2 * 10**scale, 2**61 // 10**scale
    wide = lambda c: c.cast("decimal(19,0)")
    q = F.when((F.abs(n) < small) & (d < 2**60), idiv(F.abs(n) * factor + d, d * 2)).otherwise(
        idiv(F.abs(wide(n)) * factor + wide(d), wide(d) * 2))
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def day_boundaries(start: ColumnOrName, end: Column) -> Column:
    """Number of UTC calendar-day boundaries crossed from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(end), F.to_date(col(start)))


def hour_boundaries(start: ColumnOrName, end: Column) -> Column:
    """Number of clock-hour boundaries from ``start`` to ``end`` (09:59 to 12:00 is 3)."""
    return idiv(
        F.unix_seconds(F.date_trunc("hour", end)) - F.unix_seconds(F.date_trunc("hour", col(start))), 3600
    )


def packed_seconds(c: ColumnOrName) -> Column:
    """Seconds of a packed ``hhmmss`` integer; hours may pass 24."""
    c = col(c).cast("long")
    return idiv(c, 10000) * 3600 + (idiv(c, 100) % 100) * 60 + c % 100


def packed_datetime(date_int: ColumnOrName, time_int: ColumnOrName) -> Column:
    """Timestamp of a packed ``yyyymmdd`` date plus a packed ``hhmmss`` time; NULL for an invalid date."""
    d = col(date_int)
    day = F.try_make_timestamp(
        idiv(d, 10000), idiv(d, 100) % 100, d % 100, F.lit(0), F.lit(0), F.lit(0)
    )
    return F.timestamp_seconds(F.unix_seconds(day) + packed_seconds(time_int))


def parse_hms(c: ColumnOrName) -> Column:
    """Seconds of an ``H+:MM:SS`` duration (minutes and seconds below 60); NULL for anything else.

    Any number of hour digits is read; more hours than 10 ** 15 count as that many, which fits the seconds."""
    c = col(c)
    pattern = r"^0*([0-9]+):([0-5][0-9]):([0-5][0-9])$"
    digits = F.regexp_extract(c, pattern, 1)
    secs = (
        F.when(F.length(digits) <= 15, digits).otherwise(F.lit(str(10**15))).cast("long") * 3600
        + F.regexp_extract(c, pattern, 2).cast("long") * 60
        + F.regexp_extract(c, pattern, 3).cast("long")
    )
    return F.when(c.rlike(pattern), secs)


def severity(grade: ColumnOrName) -> Column:
    g = col(grade)
    return F.when(g == GRADE_ACTION, 2).when(g == GRADE_WATCH, 1).when(g == GRADE_OK, 0)


def grade_of(severity_col: Column) -> Column:
    return (
        F.when(severity_col == 2, F.lit(GRADE_ACTION))
        .when(severity_col == 1, F.lit(GRADE_WATCH))
        .otherwise(F.lit(GRADE_OK))
    )


def worst_grade(*grades: ColumnOrName) -> Column:
    """The worst of several grades: ACTION over WATCH over OK."""
    return grade_of(F.greatest(*[F.coalesce(severity(g), F.lit(0)) for g in grades]))


def size_label(size_mb: ColumnOrName) -> Column:
    """``x.xx GB`` from 1024 MB up, else ``x.xx MB``, rounded half away from zero; an em dash for NULL."""
    s = col(size_mb)
    hundredths = (s * 100).cast("long")
    gb = round_ratio(hundredths, 102400, 2, 18)
    mb = s.cast("decimal(18,2)")
    return (
        F.when(s.isNull(), F.lit(EM_DASH))
        .when(s >= 1024, F.concat(gb.cast("string"), F.lit(" GB")))
        .otherwise(F.concat(mb.cast("string"), F.lit(" MB")))
    )


def _byte_at(raw: Column, pos: Column) -> Column:
    """Unsigned value of the byte at 1-based ``pos`` of a binary value."""
    return F.conv(F.hex(F.call_function("substr", raw, pos, F.lit(1))), 16, 10).cast("int")


def utf16_slice(text: ColumnOrName, start_units: Column, length_units: Column | None) -> Column:
    """Substring by UTF-16 code units: ``length_units`` units (to the end when None) from 1-based unit
    ``start_units``, cut at the end of the text.

    Characters outside the basic plane count as two units, as in the offsets a database engine reports.
    The text is encoded as UTF-16LE bytes, sliced two bytes a unit and decoded back. A cut through a
    surrogate pair would leave half a character; that half is dropped at either edge.
    """
    raw = F.encode(col(text), "UTF-16LE")
    n = F.length(raw)
    first = F.greatest((start_units - 1) * 2 + 1, F.lit(1))
    stop = n + 1 if length_units is None else F.least(first + F.greatest(length_units, F.lit(0)) * 2, n + 1)
    low_half_first = _byte_at(raw, first + 1).between(0xDC, 0xDF) & (first + 1 <= n)
    first = F.when(low_half_first, first + 2).otherwise(first)
    last_unit = stop - 2
    high_half_last = (last_unit >= first) & _byte_at(raw, last_unit + 1).between(0xD8, 0xDB)
    stop = F.when(high_half_last, stop - 2).otherwise(stop)
    piece = F.call_function("substr", raw, first, F.greatest(stop - first, F.lit(0)))
    return F.decode(piece, "UTF-16LE")


def statement_slice(sql_text: ColumnOrName = "sql_text", stmt_start: ColumnOrName = "stmt_start",
                    stmt_end: ColumnOrName = "stmt_end") -> Column:
    """The running statement cut from its batch by UTF-16 byte offsets.

    The slice starts at unit ``start div 2 + 1`` and is ``(end - start) div 2 + 1`` units long, cut at the
    end of the text; an end of -1 runs to the end; a NULL slice (NULL end) gives the whole batch.
    """
    start, end = col(stmt_start), col(stmt_end)
    first = idiv(start, 2) + 1
    piece = F.when(end == -1, utf16_slice(sql_text, first, None)).when(
        end.isNotNull(), utf16_slice(sql_text, first, idiv(end - start, 2) + 1)
    )
    return F.coalesce(piece, col(sql_text))


def match_name(c: ColumnOrName, names) -> Column:
    """True where ``c`` is one of ``names``, ignoring case and trailing blanks."""
    return name_key(c).isin([n.rstrip().lower() for n in names])
