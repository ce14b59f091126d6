"""Reading one named sheet from each Excel workbook (.xlsx) in a folder.

Workbooks are read as binary files and decoded on the executors inside
``mapInArrow``: each task decodes whole workbooks, so the work spreads over
files and never passes through the driver. A workbook is a zip of XML parts;
the decoder reads only what the feeds need: the sheet found by name, shared and
inline strings, skipped cells, and date-times stored as serial day numbers
(days since 1899-12-30, the 1900 date system).

Columns bind by position to the declared schema; the first row is the header
and is skipped. String and timestamp columns are supported.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Day zero of Excel's 1900 date system as it is used in practice.
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """All text of a string item, including rich-text runs."""
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rel_id = None
    for s in book.iterfind("m:sheets/m:sheet", NS):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{NS['r']}}}id")
    if rel_id is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("rel:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iterfind("m:si", NS)]


def _cell_value(c, strings: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        is_ = c.find("m:is", NS)
        return _text(is_) if is_ is not None else None
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def _convert(value, field: T.StructField):
    if value is None:
        return None
    if isinstance(field.dataType, T.TimestampNTZType):
        if isinstance(value, float):
            # Serial day numbers carry float noise; times are exact to the second.
            seconds = round(value * 86400)
            return EXCEL_EPOCH + dt.timedelta(seconds=seconds)
        return dt.datetime.fromisoformat(str(value))
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    return str(value)


def decode_sheet(content: bytes, sheet: str, schema: T.StructType) -> list[tuple]:
    """Data rows of one sheet of one workbook, bound by position to ``schema`` (header skipped)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet)
        if part is None:
            raise ValueError(f"workbook has no sheet named {sheet!r}")
        strings = _shared_strings(zf)
        root = ET.fromstring(zf.read(part))
    rows = []
    width = len(schema.fields)
    for i, row in enumerate(root.iterfind("m:sheetData/m:row", NS)):
        if i == 0:
            continue
        values = [None] * width
        for pos, c in enumerate(row.iterfind("m:c", NS)):
            ref = c.get("r")
            col = _column_index(ref) if ref else pos
            if col < width:
                values[col] = _convert(_cell_value(c, strings), schema.fields[col])
        rows.append(tuple(values))
    return rows


def read_sheets(spark: SparkSession, folder: str, glob: str, sheet: str, schema: T.StructType) -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook in ``folder`` matching ``glob``, plus ``file_name``."""
    out_schema = T.StructType(list(schema.fields) + [T.StructField("file_name", T.StringType())])
    arrow_schema = pa.schema(
        [
            pa.field(f.name, pa.timestamp("us") if isinstance(f.dataType, T.TimestampNTZType) else pa.string())
            for f in out_schema.fields
        ]
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "content")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                name = path.rsplit("/", 1)[-1]
                rows = decode_sheet(content, sheet, schema)
                columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
                arrays = [pa.array(list(col), type=arrow_schema.field(i).type) for i, col in enumerate(columns)]
                arrays.append(pa.array([name] * len(rows), type=pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return files.mapInArrow(decode, out_schema)
