"""Reference parsers for input files, built on Python's standard `csv` and `json` modules."""

import csv
import io
import json
import math
import re
from pathlib import Path

from filmloom.functions.casts import NULL_MARKERS
from filmloom.sources.tables import CATALOG_COLUMNS, RATING_HEADER
from tests.support import numbered_records, numbered_rows, rating_rows


def save_files(folder: Path, texts: list[str]) -> str:
    """Write one file per text, named so that the files sort in input order."""
    folder.mkdir()
    for index, text in enumerate(texts):
        (folder / f"file {index:03d}.txt").write_bytes(text.encode())
    return str(folder)


def texts_in_order(files: list[dict]) -> list[str]:
    return [
        file["file_text"] for file in sorted(files, key=lambda file: file["file_no"])
    ]


def infobox_elements(text: str) -> list[tuple]:
    """Return (seq_no, status, object) per JSON array element, or one row for a malformed file."""
    try:
        elements = json.loads(text)
    except ValueError:
        elements = None
    if not isinstance(elements, list):
        return [(0, "bad_file", None)]
    return [
        (
            (seq_no, "ok", element)
            if isinstance(element, dict)
            else (seq_no, "not_object", None)
        )
        for seq_no, element in enumerate(elements, 1)
    ]


def csv_records(text: str, columns=CATALOG_COLUMNS) -> list[tuple]:
    """Return (seq_no, shape, *fields) per data record, or no rows if the header lacks a column."""
    header, *records = [
        record for record in csv.reader(io.StringIO(text)) if record
    ] or [[]]
    if not set(columns) <= set(header):
        return []
    rows = []
    for seq_no, record in enumerate(records, 1):
        field_count_diff = len(record) - len(header)
        shape = (
            "short"
            if field_count_diff < 0
            else "long" if field_count_diff > 0 else "ok"
        )
        fields = [(record + [""] * len(header))[header.index(name)] for name in columns]
        rows.append(
            (
                seq_no,
                shape,
                *(None if text in NULL_MARKERS else text for text in fields),
            )
        )
    return rows


def rating_records(text: str) -> list[tuple]:
    """Return (seq_no, status, *values) for each data record."""
    rows = []
    for seq_no, shape, *fields in csv_records(text, list(RATING_HEADER)):
        try:
            status, values = "ok", list(
                map(_parse_number, fields, (int, int, float, int))
            )
        except ValueError:
            status, values = "bad_value", [None] * 4
        if shape == "long":
            status, values = "long", [None] * 4
        rows.append((seq_no, status, *values))
    return rows


def parse_input_files(
    infobox: list[str], catalog: list[str], ratings: list[str]
) -> dict:
    """Return the usable rows of the input files as the three landing tables of an initial load."""
    infobox_objects = [
        row[2] for text in infobox for row in infobox_elements(text) if row[1] == "ok"
    ]
    catalog_rows = [row[2:] for text in catalog for row in csv_records(text)]
    valid_ratings = [
        row[2:] for text in ratings for row in rating_records(text) if row[1] == "ok"
    ]
    return {
        "infoboxes": numbered_records(
            [json.dumps(record) for record in infobox_objects]
        ),
        "film_catalog": numbered_rows(
            [dict(zip(CATALOG_COLUMNS, r, strict=True)) for r in catalog_rows]
        ),
        "film_ratings": rating_rows(valid_ratings),
    }


def _parse_number(field: str | None, kind: type):
    if field is None:
        return None
    value = kind(field)
    in_range = math.isfinite(value) if kind is float else -(2**63) <= value < 2**63
    if not (in_range and re.fullmatch(r"[-+ .0-9eE]+", field)):
        raise ValueError(field)
    return value
