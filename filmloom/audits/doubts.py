"""Detect free-text values that parse successfully but probably incorrectly.

Coverage metrics do not reveal these values, so they are listed for correction at the source. Each
check inspects only the parser's match and its immediate context, not the rest of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from filmloom.audits.formats import read_film_texts, is_parseable
from filmloom.functions.dates import DATE_PATTERNS, MONTH_PATTERN
from filmloom.functions.durations import DURATION_PATTERN
from filmloom.functions.generators import explode_rows
from filmloom.functions.money import (
    GROUPED_AMOUNT_PATTERN,
    WORDED_AMOUNT_PATTERN,
    clean_money_text,
)
from filmloom.functions.text import contains_any, adapt_pattern
from filmloom.plans.infoboxes import FREE_TEXT_FIELDS, MONEY_RULES

# One regex per warning, applied to text with the parser's match wrapped in ⟦ and ⟧.
_MONEY_WARNING_PATTERNS = {
    "other_dollars": r"\b(A|AU|C|CA|HK|NT|NZ|S)⟦",
    "dot_for_thousands": r"⟦\$\s*\d{1,3}\.\d{3}⟧",
    "digits_lost": r"\d⟧[,.]?\d",
    "scale_lost": r"\d⟧\s*(?i:[mb]illi?on|thousand)",
}
WARNING_PATTERNS = {
    **dict.fromkeys(MONEY_RULES, _MONEY_WARNING_PATTERNS),
    "release_date": {
        "day_lost": (
            rf"(?!January\s0?1\b)({MONTH_PATTERN})\s\d\d?(st|nd|rd|th)?,?\s⟦"
            rf"|\b(0?[2-9]|[123]\d)\s⟦({MONTH_PATTERN})\s\d{{4}}"
            r"|⟦\d{4}⟧(?!.01.01)[-./][01]\d[-./]0\d"
        )
    },
    "running_time": {
        "decimal_hours": r"\d[.,]⟦\d+\s*h",
        "decimal_minutes": r"\d[.,]⟦\d+\s*m",
        "minutes_lost": r"h[a-z]*\s*⟧([,.]|and)\s*\d",
    },
}


def find_parse_warnings(texts_df: DataFrame) -> DataFrame:
    """Return one row per record and parse warning, with `field_name`, `doubt` and `raw_text`."""
    checks = [
        {
            "field_name": field,
            "doubt": warning,
            "raw_text": col(field),
            "applies": contains_any(col(f"{field}_marked"), pattern),
        }
        for field, patterns in WARNING_PATTERNS.items()
        for warning, pattern in patterns.items()
    ]
    marked_df = texts_df.withColumns(
        {f"{field}_marked": _marked(field) for field in FREE_TEXT_FIELDS}
    )
    return (
        marked_df.select("record_no", explode_rows(checks))
        .filter("applies")
        .drop("applies")
    )


def doubtful_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List free-text film values that are probably parsed incorrectly, such as `1.5 hours`."""
    return find_parse_warnings(read_film_texts(spark, data_dir))


def _marked(field: str) -> Column:
    """Return the parser's input with its match wrapped in markers, or null if unparseable."""
    text, ignore_case = col(field), False
    if rules := MONEY_RULES.get(field):
        text = clean_money_text(text, rules["citations"])
        ignore_case = rules["ignore_case"]
        patterns = (WORDED_AMOUNT_PATTERN, GROUPED_AMOUNT_PATTERN)
    else:
        patterns = DATE_PATTERNS if field == "release_date" else (DURATION_PATTERN,)
    first_match = adapt_pattern(rf"\A((?s:.*?))({'|'.join(patterns)})", ignore_case)
    return when(is_parseable(field), regexp_replace(text, first_match, "$1⟦$2⟧"))


QUERIES = (doubtful_parses,)
