"""Parsing of film running times from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from filmloom.functions.text import extract_group

# A duration is hours with optional minutes, or minutes only. Most values start with minutes.
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
LEADING_MINUTES_PATTERN = r"^\d*\s*m"


def extract_hours(text: Column) -> Column:
    """Extract the hours component of the first duration, or null if there is none."""
    return extract_group(text, DURATION_PATTERN, 1).cast("double")


def extract_minutes(text: Column) -> Column:
    """Extract the minutes component of the first duration, with or without hours, or null."""
    return coalesce(
        extract_group(text, DURATION_PATTERN, 3),
        extract_group(text, DURATION_PATTERN, 2),
    ).cast("double")


def parse_duration_minutes(text: Column) -> Column:
    """Return the first duration in total minutes, or 0 if there is none."""
    zero = lit(0.0)
    return coalesce(extract_hours(text), zero) * 60 + coalesce(
        extract_minutes(text), zero
    )
