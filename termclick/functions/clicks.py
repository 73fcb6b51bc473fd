"""Column expressions for click log lines.

A click log line is ``query<TAB>url``, optionally followed by more tab-separated
fields; the third, when present, is usually the click time.  Lines are taken
exactly as written: no trimming, quoting, case folding or normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Authority of a URL: the RFC 3986 Appendix B pattern with its "//" relaxed to
# "/?/?", keeping only the authority group.  It always matches; port,
# user-info and case are kept as written.
HOST_PATTERN = r"^(?:[^:/?#]+:)?/?/?([^/?#]*)"

# A click time is exactly YYYY-MM-DDTHH:MM:SSZ, a UTC time; the pattern also
# bounds hours (00-23), minutes and seconds (00-59).
CLICK_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"

# A log file path names the hour its collector wrote it: clicklog/YYYY-MM-DD/HH/...
FILE_HOUR_PATTERN = r"(?:^|/)([0-9]{4})-([0-9]{2})-([0-9]{2})/([0-9]{2})/[^/]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_line(line: str | Column) -> Column:
    """True when a line has a query and a URL field.

    The rule: remove all trailing tabs, split at every tab, and require at
    least two fields.  That holds exactly when some tab is directly followed
    by a character other than a tab, which one short pattern tests without
    building the field list.  A null line is malformed.
    """
    return F.coalesce(_col(line).rlike("\t[^\t]"), F.lit(False))


def line_field(line: str | Column, index: int) -> Column:
    """Field ``index`` (0-based) of a tab-separated line, '' when absent.

    Uses a literal split (no regular expression).  For a valid line the
    query (0) and URL (1) fields are the same as after removing trailing
    tabs; later fields are only read through exact-form checks, for which
    trailing empty fields do not matter.
    """
    return F.split_part(_col(line), F.lit("\t"), F.lit(index + 1))


def host_of(url: str | Column) -> Column:
    """The raw URL authority; '' for URLs without one."""
    return F.regexp_extract(_col(url), HOST_PATTERN, 1)


def click_time_of(text: str | Column) -> Column:
    """Parse a click time field into a UTC ``timestamp_ntz``; null unless well-formed and real.

    The pattern checks the shape and the time of day (no hour 24, no second
    60); casting the date part rejects impossible days such as February 30th.
    No time zone is involved, so the session zone cannot shift the result.
    """
    t = _col(text)
    day = F.substring(t, 1, 10)
    real = t.rlike(CLICK_TIME_PATTERN) & day.try_cast("date").isNotNull()
    # Only a checked value reaches the cast, so it cannot fail.
    return F.when(real, F.concat(day, F.lit(" "), F.substring(t, 12, 8)).cast("timestamp_ntz"))


def hour_of(time: str | Column) -> Column:
    """The hour a ``timestamp_ntz`` falls in. No time zone is involved, unlike in ``date_trunc``."""
    return F.concat(F.substring(_col(time).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def file_hour_of(log_file: str | Column) -> Column:
    """The UTC hour a click log file was written for, from its date and hour folders."""
    f = _col(log_file)

    def part(i: int) -> Column:
        return F.regexp_extract(f, FILE_HOUR_PATTERN, i).cast("int")

    built = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), F.lit(0), F.lit(0))
    return F.when(f.rlike(FILE_HOUR_PATTERN), built)
