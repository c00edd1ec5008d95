"""Parsing of dollar amounts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from filmloom.functions.text import first_match, adapt_pattern

# The two supported amount formats ("$1.5 million", "$1,500,000"), followed by two patterns for
# noise to remove: everything before the last bound of a range, and bracketed citations.
WORDED_AMOUNT_PATTERN = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED_AMOUNT_PATTERN = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illi?on)"
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = r"\[\d+\]\s*"


def collapse_money_ranges(text: Column) -> Column:
    """Reduce a range to its last bound: `$10–12 million` becomes `$12 million`."""
    return regexp_replace(text, adapt_pattern(RANGE_START_PATTERN), r"\$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as `[1]` and any whitespace that follows them."""
    return regexp_replace(text, adapt_pattern(CITATION_PATTERN), "")


def clean_money_text(text: Column, citations: bool) -> Column:
    """Collapse ranges and, if `citations` is true, strip citation markers."""
    text = collapse_money_ranges(text)
    return strip_citations(text) if citations else text


def extract_money(
    text: Column, *, ignore_case: bool = False, citations: bool = False
) -> Column:
    """Extract the first amount in a supported format, or null if there is none.

    If `citations` is true, citation markers are stripped before matching.
    """
    text = clean_money_text(text, citations)
    return first_match(
        text, WORDED_AMOUNT_PATTERN, GROUPED_AMOUNT_PATTERN, ignore_case=ignore_case
    )


def parse_dollars(amount: Column) -> Column:
    """Parse an extracted amount. A dot is read as a decimal point, so multiple dots yield null."""
    number = regexp_replace(amount, "[^0-9.]", "").try_cast("double")
    multiplier = (
        when(amount.rlike("[mM]"), 1e6).when(amount.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return number * multiplier
