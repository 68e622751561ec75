"""Pure-Python reference implementations of CSV parsing and type casting, used to verify the Spark expressions."""

import math
import re
from datetime import datetime
from decimal import Decimal

from shelfline.functions.parsing import MISSING_MARKERS
from shelfline.products.model import FEED_COLUMNS

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TIMESTAMP = re.compile(
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", re.ASCII
)


def split_csv(text: str) -> tuple[list[list[str]], bool]:
    """Return the parsed CSV records and whether the text ends inside a quoted field."""
    records = []
    fields = []
    value = ""
    state = "start"
    for token in re.findall(r"\r\n|.", text.removeprefix("\ufeff"), re.DOTALL):
        if state == "quoted":
            state, value = (
                ("after_quote", value) if token == '"' else (state, value + token)
            )
        elif token == '"' and state != "bare":
            state, value = "quoted", value + ('"' if state == "after_quote" else "")
        elif token == ",":
            fields = [*fields, value]
            value = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if fields or state != "start":
                records.append([*fields, value])
            fields, value, state = [], "", "start"
        else:
            state, value = "bare", value + token
    if fields or state != "start":
        records.append([*fields, value])
    return records, state == "quoted"


def read_file(text: str) -> list[dict | None] | None:
    """Parse a feed file into dicts keyed by column name, with None for each record that has too many fields.

    Return None if the file is empty, has an unclosed quote or is missing a required column.
    """
    records, has_unclosed_quote = split_csv(text)
    if not records or has_unclosed_quote or not set(FEED_COLUMNS) <= set(records[0]):
        return None
    header, *body = records

    def to_dict(record: list[str]) -> dict:
        padded = record + [""] * len(header)
        return {name: text_or_none(padded[header.index(name)]) for name in FEED_COLUMNS}

    return [to_dict(record) if len(record) <= len(header) else None for record in body]


def text_or_none(text: str | None) -> str | None:
    """Return the text, or None if it is empty or a missing-value marker."""
    return None if not text or text in MISSING_MARKERS else text


def parse_value(column: str, text: str | None):
    """Cast a feed value to its column's type, raising `ValueError` if the cast fails."""
    if text_or_none(text) is None:
        return None
    trimmed = text.strip(" ")
    if column in ("row_index", "product_id"):
        if _NUMBER.fullmatch(trimmed) and -(2**63) - 1 < Decimal(trimmed) < 2**63:
            return int(Decimal(trimmed))
    elif column in ("sku", "gtin13", "price"):
        if _NUMBER.fullmatch(trimmed) and math.isfinite(float(trimmed)):
            return float(trimmed)
    elif column.endswith("_at"):
        if _TIMESTAMP.fullmatch(trimmed):
            return datetime.fromisoformat(trimmed)
    else:
        return text
    raise ValueError(text)


def type_record(record: dict) -> list | None:
    """Return a record's typed values in feed column order, or None if any cast fails."""
    try:
        return [parse_value(name, record[name]) for name in FEED_COLUMNS]
    except ValueError:
        return None
