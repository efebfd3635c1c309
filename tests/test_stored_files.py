"""Whole stored files must give the same cells as the tables of their parsed parts."""

import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from tablescope.sources.stored_files import first_sheet, parquet_cells, parquet_parts, read_files, store_files

CELL = ["dataset_id", "row_no", "row_key", "ordinal", "column_name", "kind", "value", "num"]


def test_parquet_files_are_read_by_row_group(spark, scratch_dir):
    whole, cut = io.BytesIO(), None
    pq.write_table(pa.table({"n": range(1_000), "t": [str(n) for n in range(1_000)]}), whole, row_group_size=70)
    cut = bytearray(whole.getvalue())
    cut[4:2_000] = bytes(1_996)  # made-up damage: the footer stays readable, the first rows do not
    files = spark.createDataFrame([(1, "a/one.parquet", bytearray(whole.getvalue())), (2, "a/_cut.parquet", cut)],
                                  "dataset_id long, path string, content binary")
    store_files(files, scratch_dir)
    read = read_files(files, scratch_dir)
    assert read.where("content is not null").isEmpty()
    assert parquet_parts(read).where("dataset_id = 1 and part is not null").count() == 15
    cells = parquet_cells(read).collect()
    assert sorted(c.row_no for c in cells if c.dataset_id == 1 and c.ordinal == 1) == list(range(1, 1_001))
    assert all(c.num == c.row_no - 1 for c in cells if c.ordinal == 1)
    assert [c.n_rows for c in cells if c.dataset_id == 1 and c.n_rows] == [1_000]
    assert [bool(c.error) for c in cells if c.dataset_id == 2] == [True]


def test_workbook_with_styled_text_formulas_and_built_in_dates():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    # Made-up workbook: the first sheet is not the first file, and its texts come in every way.
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{link}"><sheets><sheet name="x" r:id="r9"/><sheet name="y" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="r9" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {main}><si><r><t>two </t></r><r><t>runs</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet {main}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {main}><sheetData><row><c r="A1" t="s"><v>0</v></c><c r="B1" t="str"><v>sum</v></c>'
                                    '<c r="C1" t="inlineStr"><is><t>in</t></is></c></row><row><c r="A2" s="1"><v>45000</v></c>'
                                    '<c r="B2"/><c r="C2" t="e"><v>#N/A</v></c></row></sheetData></worksheet>',
    }
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as out:
        for name, text in parts.items():
            out.writestr(name, text)
    assert first_sheet(book.getvalue()) == [
        ("A1", "inlineStr", "two runs", None), ("B1", "inlineStr", "sum", None), ("C1", "inlineStr", "in", None),
        ("A2", "n", "45000", "mm-dd-yy"), ("C2", "e", "#N/A", None)]
