"""Workbook ingest: hand-built ``.xlsx`` files read back on Spark (made-up rows)."""

from __future__ import annotations

import os
import zipfile

import pytest
from cooplens.sources.workbooks import read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def write_xlsx(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    """A workbook whose sheets are given as raw ``sheetData`` XML."""
    names = list(sheets)
    book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                   for i, n in enumerate(names))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{WS}" Target="worksheets/s{i + 1}.xml"/>'
                   for i in range(len(names)))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{book}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/s{i + 1}.xml",
                       f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{''.join(shared)}</sst>")


SHARED = [
    "<si><t>Area</t></si>",
    "<si><t> KEY </t></si>",
    "<si><r><t>EXC</t></r><r><rPr/><t>LUIR</t></r><rPh><t>ignored</t></rPh></si>",
    "<si><t xml:space=\"preserve\">  TAN </t></si>",
    "<si><t>Estado</t></si>",
    "<si><t>Otra</t></si>",
    "<si><t>Descripcion</t></si>",
]

DATA = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
    '<c r="C1" t="s"><v>6</v></c><c r="D1" t="s"><v>4</v></c><c r="E1" t="s"><v>5</v></c></row>'
    '<row r="2"><c r="A2"><v>4.0</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" t="s"><v>2</v></c>'
    '<c r="D2" t="b"><v>1</v></c><c r="E2"><v>3.75</v></c></row>'
    '<row r="3"></row>'
    '<row r="5"><c r="B5" t="inlineStr"><is><t>PLC</t></is></c><c r="D5" t="e"><v>#N/A</v></c></row>'
)


@pytest.fixture()
def folder(scratch):
    write_xlsx(os.path.join(scratch, "b.xlsx"), {"Notas": "<row r=\"1\"><c r=\"A1\" t=\"s\"><v>5</v></c></row>",
                                                 "Hoja1": DATA}, SHARED)
    sub = os.path.join(scratch, "mas")
    os.makedirs(sub)
    write_xlsx(os.path.join(sub, "a.xlsx"), {"Hoja1": DATA}, SHARED)
    with open(os.path.join(scratch, "leeme.txt"), "w") as f:
        f.write("not a workbook")
    return scratch


def test_every_cell_kind_is_decoded(spark, folder):
    rows = read_workbooks(spark, folder, ["Area", "KEY", "Descripcion", "Estado", "Otra"], "hoja1",
                          "b.xlsx").orderBy("fila").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("Hoja1", 2, "4", "  TAN ", "EXCLUIR", "TRUE", "3.75"),
        ("Hoja1", 5, None, "PLC", None, None, None),
    ]


def test_missing_sheet_is_an_error(spark, folder):
    with pytest.raises(Exception, match="no sheet Hoja9"):
        read_workbooks(spark, folder, ["Area"], "Hoja9").collect()


def test_cells_without_references_and_far_columns(spark, scratch):
    """Places are counted where a sheet names none; column AB is the 28th."""
    plain = ('<row><c t="inlineStr"><is><t>Area</t></is></c><c t="inlineStr"><is><t>Key</t></is></c></row>'
             '<row><c><v>7</v></c><c t="str"><v>null</v></c></row>')
    far = ('<row r="3"><c r="AB3" t="inlineStr"><is><t>Key</t></is></c></row>'
           '<row r="9"><c r="B9"><v>1</v></c><c r="AB9"><v>1e3</v></c></row>')
    write_xlsx(os.path.join(scratch, "a.xlsx"), {"Uno": plain}, [])
    write_xlsx(os.path.join(scratch, "b.xlsx"), {"Dos": far}, [])
    write_xlsx(os.path.join(scratch, "c.xlsx"), {"Vacia": ""}, [])
    rows = read_workbooks(spark, scratch, ["Area", "Key"]).orderBy("archivo").collect()
    assert [tuple(r)[1:] for r in rows] == [("Uno", 2, "7", "null"), ("Dos", 9, None, "1000")]


def test_read_workbooks_maps_headers_and_keeps_origin(spark, folder):
    df = read_workbooks(spark, folder, ["Area", "Key", "Descripcion", "Estado", "Comentario"], "Hoja1")
    rows = sorted((os.path.basename(r.archivo), r.fila, r.Area, r.Key, r.Descripcion, r.Estado,
                   r.Comentario) for r in df.collect())
    assert rows == [
        ("a.xlsx", 2, "4", "  TAN ", "EXCLUIR", "TRUE", None),
        ("a.xlsx", 5, None, "PLC", None, None, None),
        ("b.xlsx", 2, "4", "  TAN ", "EXCLUIR", "TRUE", None),
        ("b.xlsx", 5, None, "PLC", None, None, None),
    ]


def test_first_sheet_is_the_default(spark, folder):
    df = read_workbooks(spark, folder, ["Area"])
    assert sorted((os.path.basename(r.archivo), r.hoja) for r in df.collect()) == [
        ("a.xlsx", "Hoja1"), ("a.xlsx", "Hoja1")]


def test_strict_workbook_found_through_package_relationships(spark, scratch):
    strict = 'xmlns="http://purl.oclc.org/ooxml/spreadsheetml/main"'
    rel = 'xmlns:r="http://purl.oclc.org/ooxml/officeDocument/relationships"'
    doc = "http://purl.oclc.org/ooxml/officeDocument/relationships"
    path = os.path.join(scratch, "strict.xlsx")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                                  f'Type="{doc}/officeDocument" Target="book/main.xml"/></Relationships>')
        z.writestr("book/main.xml", f'<workbook {strict} {rel}><sheets>'
                                    '<sheet name="Hoja1" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("book/_rels/main.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId7" Type="{doc}/worksheet" Target="hojas/h.xml"/>'
                   f'<Relationship Id="rId8" Type="{doc}/sharedStrings" Target="textos.xml"/>'
                   '</Relationships>')
        z.writestr("book/hojas/h.xml", f'<worksheet {strict}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                   '<row r="2"><c r="A2"><v>12</v></c></row></sheetData></worksheet>')
        z.writestr("book/textos.xml", f"<sst {strict}><si><t>Area</t></si></sst>")
    rows = read_workbooks(spark, scratch, ["Area"]).collect()
    assert [tuple(r)[1:] for r in rows] == [("Hoja1", 2, "12")]
