"""Reading cells out of one xlsx workbook, for use inside Spark tasks.

An xlsx file is a zip archive of XML parts. This module resolves sheet names
through the workbook relationships, reads the shared strings, and streams the
cells of a sheet with ``iterparse`` so a large sheet is never held as a tree.
Cell text is kept as stored: shared, inline and rich strings give their full
text (rich-text runs joined, phonetic hints left out), other cells their
stored value text, so ``000123`` keeps its zeros. Empty cells yield nothing.

Spreadsheet exports from some tools name the shared-strings part
``xl/SharedStrings.xml``; that member is read as ``xl/sharedStrings.xml``.
"""

from __future__ import annotations

import io
import posixpath
import shutil
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError, fromstring, iterparse

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SHARED_STRINGS = "xl/sharedStrings.xml"
MISSPELT_SHARED_STRINGS = "xl/SharedStrings.xml"
# Errors that mean "this file is not a readable workbook" rather than a bug.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ParseError, KeyError, ValueError, IndexError,
              EOFError, OSError, NotImplementedError, RuntimeError)

# Bytes moved per step when a repaired archive's members are copied.
COPY_CHUNK = 1 << 20

# Member renames applied by the repair: misspelt name -> expected name.
REPAIR_RENAMES = {MISSPELT_SHARED_STRINGS: SHARED_STRINGS}

NOT_A_WORKBOOK = "not_a_workbook"
MISSING_SHEET = "missing_sheet"
WRONG_WIDTH = "wrong_width"


class WorkbookError(Exception):
    """A file that cannot be read as required; ``reason`` names the failure."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def column_number(letters: str) -> int:
    """1-based column number of spreadsheet column letters (``A`` → 1, ``AA`` → 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def split_reference(ref: str) -> tuple[int, int]:
    """``(row, col)`` of a cell reference such as ``C12``."""
    i = 0
    while i < len(ref) and ref[i].isalpha():
        i += 1
    return int(ref[i:]), column_number(ref[:i].upper())


def repair_archive(data: bytes, renames: dict[str, str] = REPAIR_RENAMES) -> tuple[bytes, bool]:
    """The archive with misspelt members renamed, and whether a rename happened.

    Member order and uncompressed bytes are kept; an archive needing no rename
    is returned as it came. Members are copied as streams, so memory stays near
    the archive's compressed size however far a member expands. Raises
    ``zipfile.BadZipFile`` for a non-zip.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as src:
        infos = src.infolist()
        if not any(i.filename in renames for i in infos):
            return data, False
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as dst:
            for info in infos:
                copy = zipfile.ZipInfo(renames.get(info.filename, info.filename),
                                       date_time=info.date_time)
                copy.compress_type = info.compress_type
                copy.external_attr = info.external_attr
                copy.comment = info.comment
                large = info.file_size >= zipfile.ZIP64_LIMIT
                with src.open(info) as reader, dst.open(copy, "w", force_zip64=large) as writer:
                    shutil.copyfileobj(reader, writer, COPY_CHUNK)
        return out.getvalue(), True


class Workbook:
    """One workbook opened from bytes."""

    def __init__(self, data: bytes):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(data))
            self.members = set(self.zip.namelist())
            self.sheets = self._sheet_parts()
        except UNREADABLE as e:
            raise WorkbookError(NOT_A_WORKBOOK, f"{type(e).__name__}: {e}") from e
        self._shared: list[str] | None = None

    def _member(self, name: str) -> str | None:
        if name in self.members:
            return name
        for wrong, right in REPAIR_RENAMES.items():
            if name == right and wrong in self.members:
                return wrong
        return None

    def _sheet_parts(self) -> dict[str, str]:
        book = fromstring(self.zip.read("xl/workbook.xml"))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in self.members:
            for rel in fromstring(self.zip.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target", "")
                part = (target.lstrip("/") if target.startswith("/")
                        else posixpath.normpath(posixpath.join("xl", target)))
                rels[rel.get("Id")] = part
        sheets = {}
        for i, sheet in enumerate(book.iter(f"{MAIN_NS}sheet"), start=1):
            rid = sheet.get(f"{DOC_REL_NS}id")
            sheets[sheet.get("name")] = rels.get(rid, f"xl/worksheets/sheet{i}.xml")
        return sheets

    def shared_strings(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            name = self._member(SHARED_STRINGS)
            if name is not None:
                with self.zip.open(name) as f:
                    for _, el in iterparse(f):
                        if el.tag == f"{MAIN_NS}si":
                            self._shared.append(_item_text(el))
                            el.clear()
        return self._shared

    def cells(self, sheet: str) -> Iterator[tuple[int, int, str]]:
        """``(row, col, text)`` of every non-empty cell of a sheet, in sheet order."""
        if sheet not in self.sheets:
            raise WorkbookError(MISSING_SHEET, f"no sheet named {sheet!r}")
        part = self._member(self.sheets[sheet])
        if part is None:
            raise WorkbookError(NOT_A_WORKBOOK, f"sheet part {self.sheets[sheet]} is missing")
        row_no, col_no = 0, 0
        try:
            shared = self.shared_strings()
            with self.zip.open(part) as f:
                for event, el in iterparse(f, events=("start", "end")):
                    if event == "start":
                        if el.tag == f"{MAIN_NS}row":
                            r = el.get("r")
                            row_no = int(r) if r else row_no + 1
                            col_no = 0
                        continue
                    if el.tag == f"{MAIN_NS}c":
                        ref = el.get("r")
                        col_no = split_reference(ref)[1] if ref else col_no + 1
                        text = _cell_text(el, shared)
                        if text:
                            yield row_no, col_no, text
                        el.clear()
                    elif el.tag == f"{MAIN_NS}row":
                        el.clear()
        except UNREADABLE as e:
            raise WorkbookError(NOT_A_WORKBOOK, f"{type(e).__name__}: {e}") from e


def _item_text(si) -> str:
    """Text of a shared or inline string item: plain or rich runs, without phonetic hints."""
    parts = []
    for child in si:
        if child.tag == f"{MAIN_NS}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN_NS}r":
            parts.extend(t.text or "" for t in child.iter(f"{MAIN_NS}t"))
    return "".join(parts)


def _cell_text(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        item = c.find(f"{MAIN_NS}is")
        return _item_text(item) if item is not None else None
    v = c.find(f"{MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        i = int(v.text)
        return shared[i] if 0 <= i < len(shared) else None
    return v.text
