"""Build XLSX workbooks for tests using only the standard library."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format with date letters in literal text.
_STYLES_XML = f"""<styleSheet xmlns="{MAIN_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/>
</numFmts><cellXfs>
<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
</cellXfs></styleSheet>"""


class RawCell(str):
    """Raw XML for a cell's attributes and content: everything between the cell reference and the closing tag."""


ERROR = RawCell('t="e"><v>#DIV/0!</v>')
FORMATTED_BLANK_CELL = RawCell('s="3">')


def build_zip(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in parts.items():
            archive.writestr(zipfile.ZipInfo(name), part, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_relationships_xml(*relationships):
    elements = (
        f'<Relationship Id="rId{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, 1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'


def build_xlsx(rows, inline=False, book_settings="", sheet_data=None):
    """Build a workbook whose first tab contains `rows` but is stored as sheet2.xml. Cells set to None are omitted."""
    shared_strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, datetime):
            return f's="2"><v>{(value - datetime(1899, 12, 30)) / timedelta(1)}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text_xml = f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'
        if inline:
            return f't="inlineStr"><is>{text_xml}</is>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_number, values):
        cells = (
            f'<c r="{chr(65 + column_index)}{row_number}" {render_cell(value)}</c>'
            for column_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    data_xml = sheet_data or "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    sheets_xml = '<sheet name="Data" sheetId="7" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{book_settings}<sheets>{sheets_xml}</sheets></workbook>'
    notes_xml = render_row(1, [1, 2])
    return build_zip(
        {
            "_rels/.rels": build_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": build_relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{notes_xml}</sheetData></worksheet>',
            "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{data_xml}</sheetData></worksheet>',
            "xl/styles.xml": _STYLES_XML,
            "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
        }
    )
