"""Spreadsheet workbooks (.xlsx): the first sheet of every file in a folder, as one table."""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BytesIO
from itertools import chain
from xml.etree.ElementTree import iterparse
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows that a task passes on at a time.
BATCH_ROWS = 5_000


def _elements(book: ZipFile, name: str, tag: str) -> Iterator:
    """The elements of one kind in a part of the workbook; each is freed when the next is read."""
    with book.open(name) as part:
        root = None
        for event, element in iterparse(part, ("start", "end")):
            if root is None:
                root = element
            if event == "end" and element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _text(element) -> str:
    return "".join(t.text or "" for t in element.iter() if t.tag.endswith("}t"))


def _first_sheet(book: ZipFile) -> str:
    """The part that holds the sheet listed first, whatever its name."""
    sheet = next(_elements(book, "xl/workbook.xml", "sheet"))
    link = next(value for name, value in sheet.attrib.items() if name.endswith("}id"))
    for relation in _elements(book, "xl/_rels/workbook.xml.rels", "Relationship"):
        if relation.get("Id") == link:
            target = relation.get("Target")
            return target[1:] if target.startswith("/") else f"xl/{target}"
    raise ValueError("the workbook lists a sheet that it does not hold")


def _column(reference: str) -> int:
    """The place of a cell such as AB12 in its row, from 0."""
    place = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        place = 26 * place + ord(letter) - 64
    return place - 1


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of a workbook's first sheet as texts; cells that are missing are None."""
    with ZipFile(BytesIO(content)) as book:
        names = book.namelist()
        shared = [_text(e) for e in _elements(book, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in names else []
        for row in _elements(book, _first_sheet(book), "row"):
            cells: list[str | None] = []
            for cell in (c for c in row if c.tag.endswith("}c")):
                place = _column(cell.get("r")) if cell.get("r") else len(cells)
                cells += [None] * (place + 1 - len(cells))
                value = next((v.text for v in cell if v.tag.endswith("}v")), None)
                kind = cell.get("t")
                if kind == "inlineStr":
                    cells[place] = _text(cell)
                elif value is not None:
                    cells[place] = shared[int(value)] if kind == "s" else {"0": "false", "1": "true"}[value] if kind == "b" else value
            yield cells


def read_workbooks(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One row per sheet row below the header of every ``.xlsx`` file in ``path``, with its ``file`` name.

    Columns are found by their name in the header row; one that a file lacks is null there, and so is a value that
    does not fit the declared type. Spark reads the files, so they can lie in any store that it reaches.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = fields.names
    target = pa.schema([("file", pa.string()), *((name, pa.string()) for name in names)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            rows = sheet_rows(content)
            header = next(rows, [])
            places = [header.index(name) if name in header else -1 for name in names]
            file, part = path.rsplit("/", 1)[-1], []
            for cells in rows:
                if any(c is not None for c in cells):
                    part.append({"file": file} | {n: cells[p] if 0 <= p < len(cells) else None for n, p in zip(names, places)})
                if len(part) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(part, target)
                    part = []
            yield pa.RecordBatch.from_pylist(part, target)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    texts = files.mapInArrow(parse, ", ".join(["file string", *(f"`{name}` string" for name in names)]))
    return texts.select("file", *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields])
