"""Rows of one spreadsheet workbook (per-file helper of ``sources.workbooks``)."""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation

# Numbers of the built-in date and time formats.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def _name(element: ET.Element) -> str:
    return element.tag.rpartition("}")[2]


def _all(root: ET.Element, name: str) -> list[ET.Element]:
    return [e for e in root.iter() if _name(e) == name]


def _text(element: ET.Element) -> str:
    """The text of a string in one or several runs, without its reading aids."""
    return "".join(_text(e) if len(e) else e.text or "" for e in element if _name(e) in ("t", "r", "is"))


def _date_styles(styles: ET.Element | None) -> set[int]:
    """The cell styles that show numbers as dates."""
    if styles is None:
        return set()
    own = {int(f.get("numFmtId")): re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", "")) for f in _all(styles, "numFmt")}
    dates = DATE_FORMATS | {n for n, code in own.items() if re.search("[ymdhs]", code, re.I)}
    formats = [x for group in styles if _name(group) == "cellXfs" for x in group]
    return {i for i, x in enumerate(formats) if int(x.get("numFmtId", 0)) in dates}


def _number(raw: str) -> str:
    """A number without an exponent; other text as it is."""
    try:
        return format(Decimal(raw), "f")
    except InvalidOperation:
        return raw


def _date(number: str, first_day: datetime) -> str:
    """The date of a day number; the number itself where there is none."""
    try:
        days = float(number)
        first_day + timedelta(days=days + 1)
    except (ValueError, OverflowError):
        return number
    if days < 60 and first_day.year < 1904:
        days += 1  # 1900 counts as a leap year, so earlier day numbers are one too small
    at = (first_day + timedelta(days=days) + timedelta(milliseconds=500)).replace(microsecond=0)
    return at.strftime("%Y-%m-%d" if at.time() == datetime.min.time() else "%Y-%m-%d %H:%M:%S")


def read_rows(content: bytes) -> Iterator[tuple[int, int, list[str]]]:
    """(sheet, row, cell texts) of all sheets in tab order, both counted from 1; rows without text are left out.

    Dates become ISO text, booleans true or false, and empty cells ''. Raises an
    error for content that is no complete workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as parts:
        names = set(parts.namelist())

        def part(name: str) -> ET.Element | None:
            return ET.fromstring(parts.read(name)) if name in names else None

        book = ET.fromstring(parts.read("xl/workbook.xml"))
        targets = {r.get("Id"): posixpath.normpath(posixpath.join("/xl", r.get("Target"))).lstrip("/")
                   for r in ET.fromstring(parts.read("xl/_rels/workbook.xml.rels"))}
        shared = part("xl/sharedStrings.xml")
        strings = [_text(s) for s in shared] if shared is not None else []
        dates = _date_styles(part("xl/styles.xml"))
        since_1904 = any(p.get("date1904") in ("1", "true") for p in _all(book, "workbookPr"))
        first_day = datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 30)

        def value(cell: ET.Element) -> str:
            kind, raw = cell.get("t", "n"), next((v.text or "" for v in cell if _name(v) == "v"), "")
            if kind == "inlineStr":
                return _text(cell)
            if kind == "s":
                return strings[int(raw)]
            if kind == "b":
                return "true" if raw == "1" else "false"
            if kind != "n" or not raw:
                return raw
            return _date(raw, first_day) if int(cell.get("s", 0)) in dates else _number(raw)

        for sheet_no, sheet in enumerate(_all(book, "sheet"), start=1):
            target = next(targets[v] for k, v in sheet.attrib.items() if k.endswith("}id"))
            for row_no, row in enumerate(_all(ET.fromstring(parts.read(target)), "row"), start=1):
                cells: list[str] = []
                for cell in row:
                    column = 0
                    for letter in re.match("[A-Z]*", cell.get("r", ""))[0]:
                        column = column * 26 + ord(letter) - 64
                    cells += [""] * (column - 1 - len(cells))
                    cells.append(value(cell))
                if any(cells):
                    yield sheet_no, int(row.get("r", row_no)), cells
