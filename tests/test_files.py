"""File sources: delimited files with a preamble, folders, and workbooks built in the test."""

import os
import tempfile
import zipfile

from pyspark.sql.types import StringType, StructField, StructType

from campuslens.sources import files
from tests.oracle import rows_of


def _xlsx(path, sheets):
    """Write a minimal workbook: {sheet name: list of rows}; text via shared strings, numbers inline."""
    strings, index = [], {}

    def sid(s):
        if s not in index:
            index[s] = len(strings)
            strings.append(s)
        return index[s]

    def col(i):
        out = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            out = chr(65 + r) + out
        return out

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        sheet_tags, rels = [], []
        for n, (name, rows) in enumerate(sheets.items(), 1):
            xml_rows = []
            for r, row in enumerate(rows, 1):
                cells = []
                for c, v in enumerate(row):
                    if v is None:
                        continue
                    if isinstance(v, str):
                        cells.append(f'<c r="{col(c)}{r}" t="s"><v>{sid(v)}</v></c>')
                    else:
                        cells.append(f'<c r="{col(c)}{r}"><v>{v}</v></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{n}.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
            sheet_tags.append(f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>')
            rels.append(f'<Relationship Id="rId{n}" Type="worksheet" Target="worksheets/sheet{n}.xml"/>')
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets>{"".join(sheet_tags)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(rels) + "</Relationships>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")


def test_workbook_sections_and_templates(spark):
    d = tempfile.mkdtemp(prefix="books-")
    # made-up error sections: two metadata rows above the header, as in agency downloads
    _xlsx(os.path.join(d, "download 1.xlsx"), {
        "E100": [["E100: value not valid"], ["http://example.org/E100"], ["SOCSEC1", "SSID", "ZIP"],
                 ["900001", "S1", 22903], ["900002", None, 22904]],
        "Summary": [["Summary"], ["x"], ["a"]]})
    _xlsx(os.path.join(d, "template.xlsx"), {"Template_UGAdm19-20": [[], [], [], ["id", "term", None, "sex"]]})
    rows = files.read_workbooks(spark, d)
    recs = files.sheet_records(rows.filter("file = 'download 1'"), header_row=3, exclude_sheets=[" summary"])
    got = sorted((r.file, r.sheet, r.row_no, dict(r.record)) for r in recs.collect())
    assert got == [("download 1", "E100", 4, {"SOCSEC1": "900001", "SSID": "S1", "ZIP": "22903"}),
                   ("download 1", "E100", 5, {"SOCSEC1": "900002", "SSID": None, "ZIP": "22904"})]
    meta = rows_of(files.sheet_metadata(rows.filter("sheet = 'E100'"), header_row=3))
    assert [m[3][0] for m in sorted(meta)] == ["E100: value not valid", "http://example.org/E100"]
    cols = rows_of(files.template_columns(rows.filter("file = 'template'"), header_row=4))
    assert cols == [("template", "Template_UGAdm19-20", 1, "id"), ("template", "Template_UGAdm19-20", 2, "term"),
                    ("template", "Template_UGAdm19-20", 4, "sex")]


def test_delimited_with_preamble_and_cp1252(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # made-up survey template: one preamble line, then a header; a curly apostrophe in cp1252
    with open(os.path.join(d, "a.csv"), "wb") as f:
        f.write("Survey form 2025\nquestion_id,question\n1,Master’s students\n2,\n".encode("cp1252"))
    schema = StructType([StructField("question_id", StringType()), StructField("question", StringType())])
    out = rows_of(files.read_delimited(spark, d, schema=schema, encoding="cp1252", skip_rows=1))
    assert sorted(out, key=str) == [("1", "Master’s students"), ("2", None)]


def test_read_folder_tags_file_stems(spark):
    d = tempfile.mkdtemp(prefix="folder-")
    spark.createDataFrame([(1,), (2,)], "student_id long").coalesce(1).write.parquet(os.path.join(d, "tmp1"))
    src = [f for f in os.listdir(os.path.join(d, "tmp1")) if f.endswith(".parquet")][0]
    os.link(os.path.join(d, "tmp1", src), os.path.join(d, "2022 Fall Deferrals.parquet"))
    os.link(os.path.join(d, "tmp1", src), os.path.join(d, "2023 Fall Deferrals.parquet"))
    df = files.read_folder(spark, d, ".parquet", "list_name", recursiveFileLookup="false")
    counts = dict(rows_of(files.rows_per_file(df, "list_name")))
    assert counts == {"2022 Fall Deferrals": 2, "2023 Fall Deferrals": 2}
