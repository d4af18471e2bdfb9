"""Parsing and arithmetic for timezone-naive timestamps, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.expressions import quoted

SECONDS_PER_DAY = 86_400

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss. A plain cast would also accept
# padded strings, partial timestamps and time zone suffixes.
_ISO_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), r"\d\d"),
}


def parse_time(col_name: str, time_format: str | None = None) -> Column:
    """Parse a string column as ``timestamp_ntz``, returning null for invalid values.

    Values must match ``time_format`` exactly (e.g. ``dd/MM/yyyy HH:mm``), or ISO format if it is
    omitted. A format requires yyyy, MM and dd, and may include HH, mm, ss and one S per
    fractional-second digit. Other letters must be quoted, as in ``'T'``.
    """
    pattern = _ISO_TIME_PATTERN
    iso_expr = f"`{col_name}`"
    if time_format:
        pattern, replacement = _build_iso_rewrite(time_format)
        iso_expr = f"regexp_replace(`{col_name}`, {quoted(pattern)}, '{replacement}')"
    validated_expr = f"if(`{col_name}` RLIKE {quoted(pattern)}, {iso_expr}, NULL)"
    return F.expr(f"try_cast({validated_expr} AS timestamp_ntz)")


def _build_iso_rewrite(time_format: str) -> tuple[str, str]:
    """Return the regex and replacement that convert ``time_format`` strings to ISO format."""
    pattern, groups = "", {}
    for match in re.finditer(r"(([A-Za-z])\2*)|'([^']+)'|(.)", time_format, re.DOTALL):
        field, letter, *literals = match.groups("")
        if not field:
            pattern += re.escape("".join(literals))
        elif letter in groups or (field not in _FIELD_PATTERNS and letter != "S"):
            raise ValueError(
                f"The time format {time_format} has an unknown or repeated {field}."
            )
        else:
            pattern += "(" + _FIELD_PATTERNS.get(field, r"\d" * len(field)) + ")"
            groups[letter] = f"${len(groups) + 1}"
    if not groups.keys() >= set("yMd"):
        raise ValueError(f"The time format {time_format} needs yyyy, MM and dd.")
    replacement = "{y}-{M}-{d} {H}:{m}:{s}.{S}".format_map(
        dict.fromkeys("HmsS", "00") | groups
    )
    return rf"\A{pattern}\z", replacement


def parse_date(col_name: str) -> Column:
    """Parse a string column with ``parse_time`` and convert it to a date."""
    return F.to_date(parse_time(col_name))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days: 23:00 to 01:00 the next day is 1."""
    return F.datediff(end, start).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``."""
    return F.try_subtract(end, start).cast("bigint")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of full 24-hour periods elapsed: 23:00 to 01:00 the next day is 0."""
    return F.floor(elapsed_seconds(start, end) / SECONDS_PER_DAY)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, as a date."""
    return F.trunc(timestamp, "month")


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months: December 31 to January 1 is 1."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months.cast("bigint")
