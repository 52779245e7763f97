"""Workbook (XLSX) sheets as all-string tables, decoded on the executors.

Each workbook file is one task: ``binaryFile`` hands the file's bytes to a
``mapInPandas`` function that opens the ZIP container, resolves the sheet by
name through ``xl/workbook.xml`` and its relationships, and streams the
sheet XML. Cells are placed by their ``r`` reference, because blank rows and
cells are often missing from the XML. Shared, inline and rich-text strings
and cached formula values are read as text; whole numbers never gain ``.0``.

Reading a sheet: skip ``skip_rows`` banner rows, take the next sheet row as
the header, drop wholly empty rows and the last ``skip_footer`` non-empty
rows (a footer note), clean the header names, and store every cell as a
nullable string. A small first job reads only the headers, so the schema is
known at plan time; files whose headers differ are rejected.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.functions.names import check_clean_names, clean_name

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


class SheetNotFound(ValueError):
    """The requested sheet is not in the workbook."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ElementTree.Element) -> str:
    """Text of a string item: its ``<t>`` or its rich-text runs' ``<t>``, without phonetic guides."""
    parts = []
    for child in node:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            parts.extend(t.text or "" for t in child.findall(f"{_MAIN}t"))
    return "".join(parts)


def _number_text(raw: str) -> str:
    """A numeric cell as text: whole numbers without a fraction, others as stored."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return raw


def _sheet_member(zf: zipfile.ZipFile, sheet: str, source: str) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rel_id = None
    for node in book.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            rel_id = node.get(f"{_REL}id")
            break
    if rel_id is None:
        raise SheetNotFound(f"sheet {sheet!r} not found in workbook {source}")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for node in rels.iter(f"{_PKG_REL}Relationship"):
        if node.get("Id") == rel_id:
            target = node.get("Target", "")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise SheetNotFound(f"sheet {sheet!r} of workbook {source} has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def sheet_rows(content: bytes, sheet: str, source: str) -> Iterator[tuple[int, list[str | None]]]:
    """``(sheet row number, cell texts)`` of every row present in the sheet XML."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        member = _sheet_member(zf, sheet, source)
        shared = _shared_strings(zf)
        with zf.open(member) as fh:
            number = 0
            for _, node in ElementTree.iterparse(fh, events=("end",)):
                if node.tag != f"{_MAIN}row":
                    continue
                # Rows without a number follow the previous row.
                number = int(node.get("r") or number + 1)
                cells: dict[int, str] = {}
                for i, c in enumerate(node.iter(f"{_MAIN}c")):
                    ref = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(ref.group(1)) if ref else i
                    kind = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        is_node = c.find(f"{_MAIN}is")
                        text = _text_of(is_node) if is_node is not None else None
                    elif v is None or v.text is None:
                        text = None
                    elif kind == "s":
                        text = shared[int(v.text)]
                    elif kind in ("str", "e"):
                        text = v.text
                    elif kind == "b":
                        text = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        text = _number_text(v.text)
                    if text is not None and text != "":
                        cells[col] = text
                width = max(cells) + 1 if cells else 0
                yield number, [cells.get(j) for j in range(width)]
                node.clear()


def read_sheet(content: bytes, sheet: str, source: str, skip_rows: int, skip_footer: int = 1) -> tuple[list[str], list[list[str | None]]]:
    """Header names (raw) and data rows of one sheet, banner and footer removed."""
    header: list[str] = []
    body: list[list[str | None]] = []
    for number, cells in sheet_rows(content, sheet, source):
        if number <= skip_rows:
            continue
        if number == skip_rows + 1:
            header = [c if c is not None else "" for c in cells]
            continue
        if any(c is not None for c in cells):
            body.append(cells)
    if skip_footer:
        body = body[: max(len(body) - skip_footer, 0)]
    return header, body


def _headers_job(sheet: str, skip_rows: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                header, _ = read_sheet(bytes(content), sheet, path, skip_rows, skip_footer=0)
                out.append({"path": path, "header": "\u001f".join(header)})
            yield pd.DataFrame(out, columns=["path", "header"])

    return decode


def _rows_job(sheet: str, skip_rows: int, skip_footer: int, width: int, missing: str | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                _, body = read_sheet(bytes(content), sheet, path, skip_rows, skip_footer)
                rows = [[missing if v is None else v for v in (r + [None] * width)[:width]] for r in body]
                yield pd.DataFrame(rows, columns=[f"c{i}" for i in range(width)], dtype=object)

    return decode


def scan_workbook(
    spark: SparkSession,
    path: str | list[str],
    sheet: str,
    skip_rows: int,
    skip_footer: int = 1,
    missing: str | None = None,
) -> DataFrame:
    """Read one named sheet from every workbook at ``path`` as an all-string table.

    Blank cells are NULL, or the text ``missing`` when one is given. Raises
    when a workbook lacks the sheet (naming file and sheet) or when the
    workbooks' headers differ.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    headers = files.mapInPandas(_headers_job(sheet, skip_rows), "path string, header string").distinct()
    found = headers.select("header").distinct().limit(2).collect()
    if not found:
        raise FileNotFoundError(f"no workbook at {path}")
    if len(found) > 1:
        raise ValueError(f"workbooks at {path} have different headers in sheet {sheet!r}")
    raw = found[0][0].split("\u001f") if found[0][0] else []
    names = [clean_name(h) for h in raw]
    check_clean_names(names)
    schema = T.StructType([T.StructField(f"c{i}", T.StringType(), True) for i in range(len(names))])
    rows = files.mapInPandas(_rows_job(sheet, skip_rows, skip_footer, len(names), missing), schema)
    return rows.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names)])


def stage_workbook_sheet(
    spark: SparkSession, path: str | list[str], sheet: str, skip_rows: int, target: str, skip_footer: int = 1
) -> DataFrame:
    """Stage a sheet as a Parquet table at ``target`` (replacing it) and read it back."""
    scan_workbook(spark, path, sheet, skip_rows, skip_footer).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
