"""Read the cells of a workbook's first sheet as strings. This is the only load step that Spark has no reader for."""

from __future__ import annotations

import io
import math
import posixpath
import re
import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from lzma import LZMAError
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# A row number and the row's cells, up to the last populated one. Missing cells and error values are None.
SheetRow = tuple[int, list[str | None]]

EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
_MAX_COLUMNS = 16_384

# IDs of the built-in ECMA-376 number formats for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_DECORATION = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")

# Exceptions that a corrupt or unsupported file can raise during in-memory decompression and parsing.
DECODING_ERRORS = (
    ArithmeticError,
    BadZipFile,
    EOFError,
    LookupError,
    LZMAError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)


def _format_number(raw_value: str) -> str:
    """Format integers in full with no decimal point, and other numbers as the shortest fixed-point decimal."""
    if raw_value.removeprefix("-").isdigit():
        return str(int(raw_value))
    number = Decimal(repr(float(raw_value)))
    return str(int(number)) if number == int(number) else f"{number:f}"


def _format_serial_datetime(days: float, epoch: datetime) -> str:
    """Format an Excel serial date as `yyyy-MM-dd HH:mm:ss`, to the nearest second, or as a number if out of range."""
    try:
        return (epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))).isoformat(
            " "
        )
    except OverflowError:
        return _format_number(repr(days))


def _format_iso_datetime(raw_value: str) -> str:
    return _format_serial_datetime(
        (datetime.fromisoformat(raw_value).replace(tzinfo=None) - EPOCH_1900)
        / timedelta(1),
        EPOCH_1900,
    )


def _is_date_format(format_id: int, format_codes: dict[int, str]) -> bool:
    if format_id not in format_codes:
        return format_id in _DATE_FORMAT_IDS
    return bool(
        re.search(
            "[dmyhs]",
            _FORMAT_DECORATION.sub("", format_codes[format_id]),
            re.IGNORECASE,
        )
    )


def _set_cell(cells: list[str | None], column: int, text: str | None) -> None:
    if not 0 <= column < _MAX_COLUMNS:
        raise ValueError(f"No sheet has a column {column + 1}")
    cells.extend([None] * (column + 1 - len(cells)))
    cells[column] = text


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type, such as `styles`."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def read_xlsx(content: bytes) -> Iterator[SheetRow]:
    """Yield the non-empty rows of the first sheet, in tab order, of an xlsx or xlsm workbook."""
    package = ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(package, "")["officeDocument"]
    workbook = fromstring(package.read(workbook_part))
    parts = _read_relationships(package, workbook_part)
    namespace = workbook.tag.removesuffix("workbook")
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_part = [
        parts[value] for name, value in first_sheet.items() if name.endswith("}id")
    ][0]
    is_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.findall("{*}workbookPr")
    )
    epoch = EPOCH_1904 if is_1904 else EPOCH_1900
    string_items = (
        fromstring(package.read(parts["sharedStrings"]))
        if "sharedStrings" in parts
        else []
    )
    shared_strings = [_extract_string_text(item, namespace) for item in string_items]
    date_styles = (
        _find_date_styles(fromstring(package.read(parts["styles"])))
        if "styles" in parts
        else set()
    )

    def format_cell(cell_type: str, style: str, raw_value: str) -> str | None:
        match cell_type:
            case "n":
                return (
                    _format_serial_datetime(float(raw_value), epoch)
                    if style in date_styles
                    else _format_number(raw_value)
                )
            case "s":
                return shared_strings[int(raw_value)]
            case "b":
                return str(raw_value in ("1", "true"))
            case "d":
                return _format_iso_datetime(raw_value)
            case "e":
                return None
        return raw_value

    row_tag, cell_tag, value_tag, inline_tag = (
        namespace + name for name in ("row", "c", "v", "is")
    )
    row_number = 0
    for _, row in iterparse(package.open(sheet_part)):
        if row.tag != row_tag:
            continue
        row_number = int(row.get("r", row_number + 1))
        column = -1
        cells = []
        for cell in row.findall(cell_tag):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            cell_type, raw_value = cell.get("t", "n"), cell.findtext(value_tag)
            if (inline_string := cell.find(inline_tag)) is not None:
                _set_cell(cells, column, _extract_string_text(inline_string, namespace))
            elif raw_value or (raw_value == "" and cell_type == "str"):
                _set_cell(
                    cells, column, format_cell(cell_type, cell.get("s", "0"), raw_value)
                )
        row.clear()
        if cells:
            yield row_number, cells


def _extract_string_text(item: Element, namespace: str) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    text = "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: Element) -> set[str]:
    format_codes = {
        int(num_fmt.attrib["numFmtId"]): num_fmt.attrib["formatCode"]
        for num_fmt in styles.findall("{*}numFmts/{*}numFmt")
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(style_index)
        for style_index, format_id in enumerate(format_ids)
        if _is_date_format(format_id, format_codes)
    }


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as `AB12`."""
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
