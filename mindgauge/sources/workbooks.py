"""Read Excel (xlsx) workbooks in parallel, parsing each workbook within a single task."""

import io
import posixpath
import re
from collections.abc import Iterator
from itertools import islice
from string import digits
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get

_ROWS_PER_BATCH = 10_000
_STRING_LIST_TYPE = pa.list_(pa.string())


def read_sheets(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Read the data rows from the first sheet of each matching workbook.

    Each row has its source `file`, a 1-based `row_no`, the sheet's `header` and a `cells` array of
    the same length. Cell values are strings, or null if empty.
    """
    workbooks = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    )
    return workbooks.select("path", "content").mapInArrow(
        _parse_workbook_batches,
        "file string, row_no bigint, header array<string>, cells array<string>",
    )


def read_long(
    spark: SparkSession,
    folder: str,
    id_col: str,
    name_col: str,
    value_col: str,
    glob: str = "*.xlsx",
) -> DataFrame:
    """Read numeric sheets with an integer ID in the first column and unpivot them to long format.

    The result has one row per cell, with the row ID in `id_col`, the column header in `name_col`
    and the number in `value_col`. Activation maps and study-by-term matrices use this layout.
    """
    cells = expr("slice(arrays_zip(header, cells), 2, size(header))")
    return (
        read_sheets(spark, folder, glob)
        .select(get("cells", 0).alias("id"), explode(cells).alias("cell"))
        .select(
            col("cell.header").alias(name_col),
            col("id").cast("decimal(20, 0)").cast("bigint").alias(id_col),
            col("cell.cells").try_cast("double").alias(value_col),
        )
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _read_first_sheet(ZipFile(io.BytesIO(content.as_py())))
            header = next(rows, {})
            offset = 0
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(
                    {
                        "file": pa.repeat(path, len(chunk)),
                        "row_no": pa.array(
                            range(offset + 1, offset + len(chunk) + 1), pa.int64()
                        ),
                        "header": pa.repeat(
                            pa.scalar(list(header.values()), _STRING_LIST_TYPE),
                            len(chunk),
                        ),
                        "cells": pa.array(
                            [[row.get(c) for c in header] for row in chunk],
                            _STRING_LIST_TYPE,
                        ),
                    }
                )
                offset += len(chunk)


def _read_first_sheet(workbook: ZipFile) -> Iterator[dict[int, str]]:
    """Yield each non-empty row as a mapping of column number to text, omitting empty cells."""
    relationships = {
        rel.get("Id"): (rel.get("Type"), posixpath.join("/xl", rel.get("Target"))[1:])
        for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    }
    shared_strings = [
        _extract_text(item)
        for rel_type, part_path in relationships.values()
        if rel_type.endswith("/sharedStrings")
        for item in ElementTree.fromstring(workbook.read(part_path))
    ]
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    for _, element in ElementTree.iterparse(workbook.open(relationships[rel_id][1])):
        if element.tag.endswith("}row"):
            if row := _parse_non_empty_cells(element, shared_strings):
                yield row
            element.clear()


def _parse_non_empty_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str]:
    cells, col_num = {}, 0
    namespace = row.tag.removesuffix("row")
    for cell in row:
        col_num = _parse_column_number(cell.get("r", "").rstrip(digits)) or col_num + 1
        cell_type = cell.get("t")
        raw_value = cell.findtext(f"{namespace}v")
        if (inline_string := cell.find(f"{namespace}is")) is not None:
            cells[col_num] = _extract_text(inline_string)
        elif raw_value:
            cells[col_num] = (
                shared_strings[int(raw_value)] if cell_type == "s" else raw_value
            )
    return cells


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Extract a plain or rich text string and decode its `_xHHHH_` escape sequences."""
    text = "".join(
        run.text or "" for run in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
