"""Reading spreadsheet workbooks (``.xlsx``) on the cluster.

Support lists (exclusion keys, dashboard entries) are kept by business
users as workbooks.  A workbook is a zip archive of XML parts.
:func:`read_workbooks` loads a folder of them with Spark's ``binaryFile``
source, a small Python step unzips them, and Spark does the rest: it finds
the sheet through the parts' relationships, parses rows and cells with
``from_xml``, and joins the texts that cells share as a table.

Cells come back as text, as a spreadsheet provider in mixed-type mode
gives them: integral numbers without a decimal part, other numbers as
written, booleans as ``TRUE``/``FALSE``, error cells and empty cells as
NULL.  Date cells are stored as numbers in a sheet and come back as their
serial day number.  The first row of the sheet is the header; its names are
matched to the requested columns ignoring case and surrounding spaces.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts use different namespaces for one thing, padding belongs to a text, and
#: only a missing text is NULL, not one that says "null".
XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false",
               "nullValue": "\0", "mode": "FAILFAST"}

TEXT_ITEM = "struct<t:string,r:array<struct<t:string>>>"
RELATIONSHIPS = "Relationship array<struct<_Id:string,_Type:string,_Target:string>>"
BOOK = "sheets struct<sheet:array<struct<_name:string,_id:string>>>"
STRINGS = f"si array<{TEXT_ITEM}>"
SHEET = ("sheetData struct<row:array<struct<_r:int,"
         f"c:array<struct<_r:string,_t:string,v:string,is:{TEXT_ITEM}>>>>>")


def _unzipped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                parts = {name: z.read(name).decode("utf-8-sig") for name in z.namelist()
                         if name.endswith((".xml", ".rels"))}
            yield pd.DataFrame({"archivo": [path], "partes": [parts]})


def _folder(part: Column) -> Column:
    return F.regexp_extract(part, "^(.*/)?", 0)


def _related(part: Column) -> Column:
    """The relationships of a part, with the paths of their targets in the archive."""
    listed = F.concat(_folder(part), F.lit("_rels/"), F.regexp_extract(part, "[^/]*$", 0),
                      F.lit(".rels"))
    found = F.from_xml(F.col("partes")[listed], RELATIONSHIPS, XML_OPTIONS)["Relationship"]
    return F.transform(F.coalesce(found, F.array()), lambda r: F.struct(
        r["_Id"].alias("id"), r["_Type"].alias("tipo"),
        F.when(r["_Target"].startswith("/"), F.ltrim(r["_Target"], F.lit("/")))
        .otherwise(F.concat(_folder(part), r["_Target"])).alias("parte")))


def _target(related: str, test) -> Column:
    return F.get(F.filter(related, test), F.lit(0))["parte"]


def _text(item: Column) -> Column:
    """Text of an item: plain, or in runs of different formats; no phonetic hints."""
    runs = F.transform(F.coalesce(item["r"], F.array()), lambda r: r["t"])
    return F.concat(F.coalesce(item["t"], F.lit("")), F.array_join(runs, ""))


def _sheet_parts(files: DataFrame, sheet: str | None) -> DataFrame:
    """The XML of the chosen sheet and of the shared texts of each workbook."""
    wanted = (lambda s: F.lower(F.trim(s["_name"])) == sheet.strip().lower()) if sheet \
        else (lambda s: F.lit(True))
    parts = files.mapInPandas(_unzipped, "archivo string, partes map<string,string>")
    books = (parts.withColumn("raiz", _related(F.lit("")))
             .withColumn("libro", F.coalesce(
                 _target("raiz", lambda r: r["tipo"].endswith("/officeDocument")),
                 F.lit("xl/workbook.xml")))
             .withColumn("enlaces", _related(F.col("libro")))
             .withColumn("hojas", F.from_xml(F.col("partes")[F.col("libro")], BOOK,
                                             XML_OPTIONS)["sheets"]["sheet"])
             .withColumn("elegida", F.get(F.filter("hojas", wanted), F.lit(0))))
    sheet_xml = F.col("partes")[_target("enlaces", lambda r: r["id"] == F.col("elegida")["_id"])]
    shared = F.coalesce(_target("enlaces", lambda r: r["tipo"].endswith("/sharedStrings")),
                        F.concat(_folder(F.col("libro")), F.lit("sharedStrings.xml")))
    missing = F.raise_error(F.concat(F.lit(f"no sheet {sheet or ''} in "), F.col("archivo")))
    return books.select("archivo", F.col("elegida")["_name"].alias("hoja"),
                        F.coalesce(sheet_xml, missing).alias("filas"),
                        F.col("partes")[shared].alias("textos"))


def _column_number(ref: Column) -> Column:
    """Column of a cell reference such as ``C12``, counted from 1."""
    letters = F.split(F.regexp_extract(F.upper(ref), "^[A-Z]+", 0), "")
    return F.aggregate(letters, F.lit(0), lambda n, letter: n * 26 + F.ascii(letter) - 64)


def sheet_cells(sheets: DataFrame) -> DataFrame:
    """One row per filled cell: ``archivo``, ``hoja``, whether it is in the
    ``cabecera``, ``fila``, ``columna`` and ``valor``.

    Rows and cells without a reference stand where they are listed.
    """
    rows = F.from_xml("filas", SHEET, XML_OPTIONS)["sheetData"]["row"]
    cells = (sheets.select("archivo", "hoja", F.posexplode(rows).alias("lugar", "r"))
             .select("archivo", "hoja", (F.col("lugar") == 0).alias("cabecera"),
                     F.coalesce(F.col("r")["_r"], F.col("lugar") + 1).alias("fila"),
                     F.posexplode(F.col("r")["c"]).alias("lugar", "c"))
             .select("archivo", "hoja", "cabecera", "fila",
                     F.coalesce(_column_number(F.col("c")["_r"]), F.col("lugar") + 1)
                     .alias("columna"),
                     F.coalesce(F.col("c")["_t"], F.lit("n")).alias("tipo"),
                     F.nullif(F.col("c")["v"], F.lit("")).alias("v"), F.col("c")["is"].alias("is")))
    texts = (sheets.select("archivo", F.posexplode(
                 F.from_xml("textos", STRINGS, XML_OPTIONS)["si"]).alias("indice", "si"))
             .select("archivo", "indice", _text(F.col("si")).alias("texto")))
    shared = F.when(F.col("tipo") == "s", F.col("v").try_cast("int"))
    number = F.col("v").try_cast("double")
    whole = (number == F.floor(number)) & (F.abs(number) < 1e15)
    value = (F.when(F.col("tipo") == "s", F.col("texto"))
             .when(F.col("tipo") == "inlineStr", F.when(F.col("is").isNotNull(), _text(F.col("is"))))
             .when(F.col("tipo") == "b", F.when(F.trim("v") == "1", "TRUE")
                   .when(F.col("v").isNotNull(), "FALSE"))
             .when(F.col("tipo").isin("str", "d"), F.col("v"))
             .when(F.col("tipo") == "n", F.when(whole, number.try_cast("bigint").cast("string"))
                   .otherwise(F.col("v"))))
    return (cells.withColumn("indice", shared).join(texts, ["archivo", "indice"], "left")
            .select("archivo", "hoja", "cabecera", "fila", "columna", value.alias("valor"))
            .where(F.col("valor").isNotNull()))


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str],
                   sheet: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """Every data row of one sheet of each workbook under ``folder``.

    ``archivo``, ``hoja`` and ``fila`` give the file, the sheet name and the
    row number in the sheet, so the load order is known; the requested
    ``columns`` follow as text (NULL where the sheet has no such header or
    the cell is empty).  Rows without any filled cell are left out.
    Subfolders are searched too.  A workbook without the sheet is an error.

    A workbook is unzipped and its XML parsed by one task; from there on, its
    cells are spread over the cluster.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true")
             .load(folder)
             .select("path", "content"))
    cells = sheet_cells(_sheet_parts(files, sheet))
    header = (cells.where("cabecera")
              .select("archivo", "columna", F.lower(F.trim("valor")).alias("nombre")))
    return (cells.where(~F.col("cabecera")).join(header, ["archivo", "columna"], "left")
            .groupBy("archivo", "hoja", "fila")
            .agg(*[F.max_by(F.when(F.col("nombre") == c.strip().lower(), F.col("valor")),
                            F.when(F.col("nombre") == c.strip().lower(), F.col("columna"))).alias(c)
                   for c in columns]))
