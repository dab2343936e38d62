"""Character-by-character reference CSV parser used to verify the Spark loader."""

import re
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from tiffin.schemas import RAW_TABLES


def split_records(content: str) -> list[list[str]] | None:
    """Return the fields of each record, or None if the quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    for token in re.findall(
        r"\r\n|.", content.removeprefix("\ufeff") + "\n", re.DOTALL
    ):
        if state == "quoted":
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token == '"':
            if state == "plain":
                return None
            field = field + token * (state == "closed")
            state = "quoted"
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif token.endswith("\n"):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            field, state = field + token, "plain"
    return None if state == "quoted" else records


def parse_field(text: str, data_type: DataType):
    """Parse a field as the given type. Raise ValueError if it is malformed or out of range."""
    if text == "" or isinstance(data_type, StringType):
        return text or None
    if isinstance(data_type, DateType):
        return date.fromisoformat(_validate_format(text, r"\d{4}-\d\d-\d\d"))
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(
            _validate_format(text, r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?")
        )
    number = Decimal(_validate_format(text, r"-?\d+(\.\d+)?"))
    if isinstance(data_type, IntegerType):
        if "." not in text and -(2**31) <= number < 2**31:
            return int(number)
    elif abs(number) < 10 ** (
        data_type.precision - data_type.scale
    ) and number == round(number, data_type.scale):
        return number
    raise ValueError(text)


def read_file(table: str, content: str) -> tuple[list[dict], list[tuple]]:
    """Return the file's valid records and its rejections as (record number, reason, column, value) tuples."""
    records = split_records(content)
    schema = RAW_TABLES.get(table)
    if schema is None or records is None or records[:1] != [schema.names]:
        reason = (
            "unknown_table"
            if schema is None
            else "bad_quoting" if records is None else "bad_header"
        )
        return [], [(0, reason, None, None)]
    valid_rows, rejections = [], []
    for record_no, fields in enumerate(records[1:], 1):
        if len(fields) != len(schema):
            rejections.append((record_no, "field_count", None, None))
            continue
        row = {}
        for column, text in zip(schema, fields):
            try:
                row[column.name] = parse_field(text, column.dataType)
            except ValueError:
                rejections.append((record_no, "bad_value", column.name, text))
                break
        else:
            valid_rows.append(row)
    return valid_rows, rejections


def _validate_format(text: str, pattern: str) -> str:
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text
