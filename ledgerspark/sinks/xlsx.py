"""XLSX encoding helpers. Spark has no XLSX sink, so tasks use these to build the workbook parts."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from xml.sax.saxutils import quoteattr

from ledgerspark.sinks.archive import ZipStreamWriter, CompressedChunk, packed

# Namespaces and content types defined by the Office Open XML standard.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_NEEDS_ESCAPE = re.compile(r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def sheet_member_path(sheet_number: int) -> str:
    return f"xl/worksheets/sheet{sheet_number}.xml"


def compress_rows(
    start_row: int, rows: Iterable[Sequence[str | None]], numeric_flags: Sequence[bool]
) -> CompressedChunk:
    """Encode consecutive sheet rows as a compressed chunk that can be concatenated without decompression."""
    letters = [column_letters(index) for index in range(len(numeric_flags))]
    xml = []
    for row_no, cells in enumerate(rows, start_row):
        xml.append(f'<row r="{row_no}">')
        for letter, text, is_numeric in zip(letters, cells, numeric_flags):
            if text and is_numeric:
                xml.append(f'<c r="{letter}{row_no}"><v>{text}</v></c>')
            elif text:
                text = _NEEDS_ESCAPE.sub(_escape, text)
                xml.append(
                    f'<c r="{letter}{row_no}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
                )
        xml.append("</row>")
    return packed("".join(xml))


def add_sheet(
    archive: ZipStreamWriter,
    sheet_number: int,
    headers: Sequence[str],
    row_chunks: Iterable[CompressedChunk],
) -> None:
    """Write a worksheet consisting of a header row and chunks from :func:`compress_rows`."""
    header_chunks = [
        packed(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'),
        compress_rows(1, [headers], [False] * len(headers)),
    ]
    archive.add(
        sheet_member_path(sheet_number),
        chain(header_chunks, row_chunks, [packed("</sheetData></worksheet>")]),
    )


def add_workbook_metadata(
    archive: ZipStreamWriter, sheet_names: Mapping[int, str]
) -> None:
    """Write the metadata parts that list the sheets. ``sheet_names`` maps sheet number to name, in display order."""
    sheets = relationships = content_types = ""
    for number, name in sheet_names.items():
        member = sheet_member_path(number)
        sheets += (
            f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        )
        relationships += f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{member.removeprefix("xl/")}"/>'
        content_types += f'<Override PartName="/{member}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
    content_types += f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
    rels_content_type = (
        f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
    )
    root_relationship = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    members = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{rels_content_type}{content_types}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{root_relationship}</Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>',
    }
    for member, xml in members.items():
        archive.add(member, [packed(xml)])


def _escape(found: re.Match) -> str:
    return XML_ENTITIES.get(found[0]) or f"_x{ord(found[0]):04X}_"
