"""Extract cell text from XLSX workbooks. Spark has no built-in XLSX source, so this parser runs in Python tasks."""

import posixpath
import re
import zlib
from collections.abc import Iterator
from lzma import LZMAError
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions raised when parsing a truncated, corrupt, encrypted or non-XLSX file.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

MAX_COLUMNS = 16_384

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-F]{2}|FFF[EF])_")


def get_sheet_parts(workbook: ZipFile) -> dict[str, str]:
    """Map each sheet name to its archive member path, in workbook order."""
    targets = {
        rel.get("Id"): _resolve_member_path(rel)
        for rel in _read_relationships(workbook)
    }
    parts = {}
    for sheet in ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        rel_id = next(
            (value for key, value in sheet.items() if key.endswith("}id")), None
        )
        parts[sheet.get("name")] = targets[rel_id]
    return parts


def shared_strings(workbook: ZipFile) -> list[str]:
    for rel in _read_relationships(workbook):
        if rel.get("Type", "").endswith("/sharedStrings"):
            return [
                _extract_text(item)
                for item in ElementTree.fromstring(
                    workbook.read(_resolve_member_path(rel))
                )
            ]
    return []


def iter_non_empty_rows(
    workbook: ZipFile, part: str, strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row_number, cells)`` for each non-empty row. Numeric values remain strings; empty cells are None."""
    row_number = 0
    with workbook.open(part) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                cells = _cells(element, strings)
                element.clear()
                if cells:
                    yield row_number, cells


def _cells(row: ElementTree.Element, strings: list[str]) -> list[str | None]:
    namespace = row.tag.removesuffix("row")
    values_by_index, index = {}, -1
    for cell in row:
        address, cell_type = cell.get("r"), cell.get("t")
        index = _column_index(address) if address else index + 1
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell))
        else:
            text = cell.findtext(f"{namespace}v")
            if text and cell_type == "s":
                text = strings[int(text)]
        if text:
            values_by_index[index] = text
    return [
        values_by_index.get(index)
        for index in range(max(values_by_index, default=-1) + 1)
    ]


def _column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= MAX_COLUMNS:
        raise ValueError(f"no cell address: {address}")
    return column_number - 1


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic runs."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t") or ""
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _read_relationships(workbook: ZipFile) -> ElementTree.Element:
    return ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))


def _resolve_member_path(rel: ElementTree.Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", rel.get("Target", ""))).lstrip("/")
