"""Helpers for building xlsx workbooks in tests."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
OLE_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")


def _build_relationships_xml(**targets):
    template = '<Relationship Id="{}" Type="{}/{}" Target="{}"/>'
    relationships_xml = "".join(
        template.format(rel_id, DOCUMENT_RELATIONSHIPS_NS, *target)
        for rel_id, target in targets.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'


def xlsx(sheet_data, shared_strings="", formats=(), from_1904=False):
    """Return the bytes of an xlsx workbook whose second sheet is active.

    Style n (1-based) uses the nth entry of ``formats``, either a custom format code or a built-in format id.
    """
    custom_formats = {
        164 + index: code for index, code in enumerate(formats) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in custom_formats.items()
    )
    format_ids = [
        0,
        *(
            164 + index if isinstance(code, str) else code
            for index, code in enumerate(formats)
        ),
    ]
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    parts = {
        "_rels/.rels": _build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}">
            <workbookPr date1904="{str(from_1904).lower()}"/><bookViews><workbookView activeTab="1"/></bookViews>
            <sheets><sheet name="Notes" sheetId="2" r:id="notes"/>
            <sheet name="R&amp;D" sheetId="1" r:id="data"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            data=("worksheet", "/xl/sheets/a.xml"),
            notes=("worksheet", "sheets/b.xml"),
            texts=("sharedStrings", "texts.xml"),
            looks=("styles", "looks.xml"),
        ),
        "xl/sheets/a.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sheets/b.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{build_text_rows_xml([["not this"]])}</sheetData></worksheet>',
        "xl/texts.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
        "xl/looks.xml": f"""<styleSheet xmlns="{MAIN_NS}">
            <numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_text_rows_xml(rows):
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(text)) for text in row)}</row>"
        for row in rows
    )
