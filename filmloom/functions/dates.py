"""Date parsing for free text, and Unix time conversions independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring_index,
    timestamp_add,
    timestamp_diff,
    when,
)

from filmloom.functions.arrays import collection_literal
from filmloom.functions.text import first_match, adapt_pattern

MONTH_PATTERN = "January|February|March|April|May|June|July|August|September|October|November|December"

# Supported date formats, most precise first. The first two do not match days 1 to 9.
DATE_PATTERNS = (
    rf"(?:{MONTH_PATTERN})\s[123]\d,\s\d{{4}}",
    r"\d{4}.[01]\d.[123]\d",
    rf"(?:{MONTH_PATTERN})\s\d{{4}}",
    r"\d{4}",
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Unix seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def extract_date(text: Column) -> Column:
    """Extract the first date string in a supported format, or null if there is none."""
    return first_match(text, *DATE_PATTERNS)


def date_pattern_index(date_text: Column) -> Column:
    """Return the 1-based index in DATE_PATTERNS of the pattern an extracted date matches."""
    month_name_index = when(date_text.contains(","), 1).otherwise(3)
    numeric_index = when(length(date_text) > 4, 2).otherwise(4)
    return when(date_text.rlike("^[A-Z]"), month_name_index).when(
        isnotnull(date_text), numeric_index
    )


def parse_extracted_date(date_text: Column) -> Column:
    """Parse an extracted date string, defaulting a missing day or month to 1.

    Invalid dates, such as 31 February or any date in year 0, yield null.
    """
    normalized = regexp_replace(date_text, adapt_pattern(r"\s"), " ")
    year = regexp_extract(date_text, r"\d{4}", 0)
    month = array_position(
        collection_literal(MONTH_PATTERN.split("|"), "array<string>"),
        substring_index(normalized, " ", 1),
    )
    day = coalesce(regexp_substr(date_text, lit(r"\d\d(?=,)")), lit("1"))
    ymd_text = when(month > 0, concat_ws("-", year, month, day)).otherwise(
        regexp_replace(date_text, r"(?s)(\d{4}).(\d\d).(\d\d)", "$1-$2-$3")
    )
    return when(year != "0000", ymd_text.try_cast("date"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC `timestamp_ntz`, or null outside the years 1 to 9999."""
    return when(
        seconds.between(*EPOCH_RANGE), timestamp_add("SECOND", seconds, _epoch())
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to Unix microseconds."""
    return timestamp_diff("MICROSECOND", _epoch(), timestamp)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
