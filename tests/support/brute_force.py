"""Reference implementation of file parsing and loading.

Processes one character, cell and file at a time, and shares no code with the library.
"""

import io
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from xml.dom import minidom

import numpy as np
from pandas._libs.parsers import STR_NA_VALUES


class UnreadableFileError(Exception):
    pass


@dataclass
class ParsedFile:
    name: str
    fault: str | None = None
    header: list | None = None
    records: list = field(default_factory=list)


def parse_delimited_rows(text, delimiter, skip_lines=0):
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    for _ in range(skip_lines):
        text = text.partition("\n")[2]
    rows, pos = [], 0

    def newline_length():
        return 2 if text.startswith("\r\n", pos) else int(text.startswith("\n", pos))

    while pos < len(text):
        if newline_length():
            pos += newline_length()
            continue
        row = []
        while True:
            value = ""
            if text.startswith('"', pos):
                pos += 1
                while not text.startswith('"', pos) or text.startswith('""', pos):
                    if pos >= len(text):
                        raise UnreadableFileError
                    value += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
            while pos < len(text) and text[pos] != delimiter and not newline_length():
                value += text[pos]
                pos += 1
            row.append(value)
            if not text.startswith(delimiter, pos):
                break
            pos += 1
        rows.append(row)
    return rows


def parse_sheet_rows(content, skip_rows=0):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        archive.getinfo("xl/workbook.xml")
    except (zipfile.BadZipFile, KeyError) as error:
        raise UnreadableFileError from error

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = "xl/" + targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("xl/styles.xml", "cellXfs")[0].getElementsByTagName(
            "xf"
        )
    ]
    rows = []
    for row in find_elements(sheet_path, "row"):
        values = {}
        for cell in row.getElementsByTagName("c"):
            col_index, cell_type, raw_value = (
                ord(cell.getAttribute("r")[0]) - 65,
                cell.getAttribute("t"),
                get_text(cell, "v"),
            )
            if cell_type == "inlineStr":
                values[col_index] = get_text(cell, "t")
            elif cell_type == "s":
                values[col_index] = shared_strings[int(raw_value)]
            elif cell_type:
                values[col_index] = {
                    "b": str(raw_value == "1"),
                    "e": None,
                    "str": raw_value,
                }[cell_type]
            elif raw_value and format_ids[int(cell.getAttribute("s") or 0)] in (
                "14",
                "164",
            ):
                values[col_index] = str(
                    datetime(1899, 12, 30)
                    + timedelta(seconds=round(float(raw_value) * 86400))
                )
            elif raw_value:
                values[col_index] = (
                    raw_value
                    if raw_value.isdigit()
                    else np.format_float_positional(float(raw_value), trim="-")
                )
        if values and int(row.getAttribute("r")) > skip_rows:
            rows.append([values.get(col_index) for col_index in range(max(values) + 1)])
    return rows


def read_file(name, content, layout):
    skip_rows = max(layout.skip_rows, 0)
    try:
        rows = (
            parse_delimited_rows(content, layout.delimiter, skip_rows)
            if layout.kind == "csv"
            else parse_sheet_rows(content, skip_rows)
        )
    except UnreadableFileError:
        return ParsedFile(name, "UNREADABLE")
    header = list(layout.columns)
    if layout.has_header:
        if not rows:
            return ParsedFile(name, "NO_HEADER")
        header, *rows = rows
    column_names = [(name or "").lower() for name in header]
    if len(set(column_names)) < len(column_names) or not set(column_names) <= set(
        layout.columns
    ):
        return ParsedFile(name, "BAD_HEADER")
    if any(len(row) > len(column_names) for row in rows):
        return ParsedFile(name, "LONG_RECORD")
    if layout.skip_rows < 0:
        rows = rows[: layout.skip_rows]
    records = (
        {
            name: value
            for name, value in zip(column_names, row, strict=False)
            if value not in STR_NA_VALUES
        }
        for row in rows
    )
    return ParsedFile(
        name,
        None,
        header,
        [tuple(record.get(column) for column in layout.columns) for record in records],
    )


def is_feed_file(stored_file, feed):
    extensions = (
        ("txt", "csv")
        if feed.layout.kind == "csv"
        else ("xlsx", "xlsm", "xls", "xlsb", "obf")
    )
    _, dot, extension = stored_file["file_name"].lower().rpartition(".")
    return stored_file["folder"] == feed.path and bool(dot) and extension in extensions


def read_feed(stored_files, feed, by_arrival=False):
    files = [
        stored_file for stored_file in stored_files if is_feed_file(stored_file, feed)
    ]
    files.sort(
        key=lambda stored_file: (
            by_arrival and stored_file["arrived_at"],
            stored_file["file_name"],
        )
    )
    return [
        read_file(stored_file["file_name"], stored_file["content"], feed.layout)
        for stored_file in files
    ]


def parse_bigint(text):
    if (
        text is not None
        and re.fullmatch(r" *[+-]?[0-9]+ *", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def parse_key(record, feed):
    values = dict(zip(feed.layout.columns, record, strict=True))
    return tuple(
        (
            parse_bigint(text)
            if key.data_type == "bigint"
            else text if text is not None and len(text) <= key.length else None
        )
        for key in feed.keys
        for text in [values[key.name]]
    )


def group_records_by_key(file, feed):
    """Group the non-key values of a file's records by key, skipping records with invalid keys."""
    key_names = [key.name for key in feed.keys]
    groups = defaultdict(list)
    for record in file.records:
        non_key_values = tuple(
            value
            for name, value in zip(feed.layout.columns, record, strict=True)
            if name not in key_names
        )
        if not feed.keys:
            groups[record].append(())
        elif None not in (key := parse_key(record, feed)):
            groups[key].append(non_key_values)
    return groups


def load_sequentially(files, feed):
    """Load files in order and return the SCD Type 2 history rows and the number of quarantined records.

    Each history row contains the key, file name, non-key values and current flag.
    """
    versions, quarantined_count = defaultdict(list), 0
    for file in files:
        quarantined_count += len(file.records)
        for key, records in group_records_by_key(file, feed).items():
            if len(set(records)) == 1:
                quarantined_count -= len(records)
                if not versions[key] or versions[key][-1][1] != records[0]:
                    versions[key].append((file.name, records[0]))
    history_rows = [
        (*key, file_name, *non_key_values, int(version == len(key_versions)))
        for key, key_versions in versions.items()
        for version, (file_name, non_key_values) in enumerate(key_versions, 1)
    ]
    return history_rows, quarantined_count
