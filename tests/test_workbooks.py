"""Workbooks as spreadsheet programs write them: shared strings, gaps, several sheets, and clashing headers."""

from zipfile import ZipFile

from sparkwise.sources import workbooks

SHEET = """<worksheet xmlns="m"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="AB1" t="inlineStr"><is><t>far</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>2</v></c><c r="AB2" t="b"><v>1</v></c></row>
<row r="3"/>
<row r="4"><c r="B4"><v>2.5</v></c></row>
</sheetData></worksheet>"""


def write(path, sheet):
    with ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", '<workbook xmlns="m" xmlns:r="q"><sheets><sheet r:id="x"/><sheet r:id="y"/></sheets></workbook>')
        links = '<Relationship Id="y" Target="worksheets/sheet1.xml"/><Relationship Id="x" Target="/xl/worksheets/sheet2.xml"/>'
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="p">{links}</Relationships>')
        book.writestr("xl/sharedStrings.xml", '<sst xmlns="m"><si><t>name</t></si><si><t>n</t></si><si><r><t>two </t></r><r><t>runs</t></r></si></sst>')
        book.writestr("xl/worksheets/sheet1.xml", '<worksheet xmlns="m"/>')
        book.writestr("xl/worksheets/sheet2.xml", sheet)


def test_first_sheets_of_a_folder(spark, tmp_path):
    write(tmp_path / "a.xlsx", SHEET)
    write(tmp_path / "empty.xlsx", '<worksheet xmlns="m"><sheetData/></worksheet>')
    (tmp_path / "notes.txt").write_text("no workbook")
    got = workbooks.read_workbooks(spark, str(tmp_path), "name string, n double, far boolean, missing string")
    assert [tuple(r) for r in got.collect()] == [("a.xlsx", "two runs", None, True, None), ("a.xlsx", None, 2.5, None, None)]
