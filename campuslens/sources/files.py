"""Delimited files, folders of files and spreadsheet workbooks as DataFrames.

Spark reads plain delimited files itself.  Files that need per-file handling
(a preamble to skip, a workbook to unzip) are listed with the ``binaryFile``
source and parsed inside ``mapInPandas``, so files are spread over tasks and
never pass through the driver.  One file is parsed by one task: a single
workbook cannot be split, so land workbooks once as Parquet and query that.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

FILE_STEM = r"^(.*?)(\.[^.]*)?$"


def read_delimited(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",",
                   encoding: str = "UTF-8", header: bool = True, skip_rows: int = 0) -> DataFrame:
    """Delimited text with a header; every column text unless a schema is given.

    With ``skip_rows`` the first lines of every file (a preamble) are dropped
    before the header; that path needs ``schema`` (the header's columns).
    """
    if skip_rows == 0:
        reader = spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
        return (reader.schema(schema) if schema is not None else reader).csv(path)
    if schema is None:
        raise ValueError("a schema is required when skipping preamble rows")
    names = schema.fieldNames()
    out = StructType([StructField(n, StringType()) for n in names])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                text = bytes(content).decode(encoding)
                frame = pd.read_csv(io.StringIO(text), sep=sep, skiprows=skip_rows, dtype=str,
                                    header=0 if header else None, keep_default_na=False, na_values=[""])
                frame = frame.reindex(columns=names) if header else frame.set_axis(names, axis=1)
                yield frame.astype(object).where(frame.notna(), None)

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInPandas(parse, out)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_folder(spark: SparkSession, path: str, suffix: str = ".parquet", tag_col: str = "source",
                fmt: str = "parquet", **options) -> DataFrame:
    """Every file of a folder ending in ``suffix``, stacked, each row tagged with its file stem."""
    reader = spark.read.format(fmt).option("pathGlobFilter", f"*{suffix}")
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(path)
    name = F.url_decode(F.col("_metadata.file_name"))
    return df.withColumn(tag_col, F.regexp_extract(name, FILE_STEM, 1))


def rows_per_file(df: DataFrame, tag_col: str = "source") -> DataFrame:
    """Load report: rows per tagged file."""
    return df.groupBy(tag_col).agg(F.count(F.lit(1)).alias("rows"))


# Spreadsheet (.xlsx) reading: the Office Open XML package is a zip of XML parts.
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
WORKBOOK_ROWS = StructType([StructField("file", StringType()), StructField("sheet", StringType()),
                            StructField("row_no", IntegerType()),
                            StructField("values", ArrayType(StringType())),
                            StructField("error", StringType())])


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_rows(name: str, data: bytes) -> Iterator[tuple]:
    """(file, sheet, row_no, values, error) for every row of every sheet of one workbook."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        rels = {r.get("Id"): r.get("Target") for r in
                ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            sheet_name = sheet.get("name")
            target = rels[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            try:
                root = ET.fromstring(z.read(part))
            except (KeyError, ET.ParseError) as exc:
                yield (name, sheet_name, None, None, f"{type(exc).__name__}: {exc}")
                continue
            for row in root.iter(f"{{{_NS['m']}}}row"):
                cells = {}
                for c in row.findall("m:c", _NS):
                    kind, v = c.get("t"), c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        value = _text(c)
                    else:
                        value = v.text if v is not None else None
                    cells[_col_index(c.get("r"))] = value
                width = max(cells) + 1 if cells else 0
                yield (name, sheet_name, int(row.get("r")), [cells.get(i) for i in range(width)], None)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows of every sheet of every workbook: (file, sheet, row_no, values, error).

    A sheet that cannot be read gives one row with ``error`` set instead of
    failing the job.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                stem = re.match(FILE_STEM, file_path.rsplit("/", 1)[-1]).group(1)
                rows = list(workbook_rows(stem, bytes(content)))
                yield pd.DataFrame(rows, columns=WORKBOOK_ROWS.fieldNames())

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInPandas(parse, WORKBOOK_ROWS)


def sheet_records(rows: DataFrame, header_row: int = 1, exclude_sheets=()) -> DataFrame:
    """Rows below each sheet's header as (file, sheet, row_no, record map), header names from ``header_row``.

    Sheet names in ``exclude_sheets`` are skipped (compared stripped and
    case-insensitively); rows above the header are kept by ``sheet_metadata``.
    """
    skip = [s.strip().lower() for s in exclude_sheets]
    rows = rows.filter(F.col("error").isNull() & ~F.lower(F.trim("sheet")).isin(*skip)) if skip else \
        rows.filter(F.col("error").isNull())
    headers = rows.filter(F.col("row_no") == header_row).select("file", "sheet", F.col("values").alias("header"))
    body = rows.filter(F.col("row_no") > header_row).join(headers, ["file", "sheet"])
    n = F.least(F.size("header"), F.size("values"))
    record = F.map_from_arrays(F.slice("header", 1, n), F.slice("values", 1, n))
    named = body.filter(F.size("header") > 0).select("file", "sheet", "row_no", record.alias("record"))
    return named


def sheet_metadata(rows: DataFrame, header_row: int = 1) -> DataFrame:
    """Rows above each sheet's header (descriptions, links) as (file, sheet, row_no, values)."""
    return rows.filter(F.col("row_no") < header_row).select("file", "sheet", "row_no", "values")


def template_columns(rows: DataFrame, header_row: int = 4) -> DataFrame:
    """Only the header of each template sheet: (file, sheet, position, name)."""
    header = rows.filter((F.col("row_no") == header_row) & F.col("error").isNull())
    return header.select("file", "sheet", F.posexplode("values").alias("position", "name")) \
        .withColumn("position", (F.col("position") + 1).cast("int")).filter(F.col("name").isNotNull())


def number_rows(df: DataFrame, order_by, by=()) -> DataFrame:
    """Explicit 1-based row numbers in a given order (sources without an order column)."""
    w = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    return df.withColumn("row_no", F.row_number().over(w))
