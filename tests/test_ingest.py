"""CSV and XLSX readers, landing-folder routing, initial load and appends, on made-up files."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from immoflow.plans import ingest

# Made-up charger export: a blank-header index column, NA tokens, quoted comma, quote and newline.
CHARGERS_CSV = (
    ',NOM_BORNE_RECHARGE,NOM_PARC,ADRESSE,VILLE,NIVEAU_RECHARGE,MODE_TARIFICATION,TYPE_EMPLACEMENT,Longitude,Latitude,Postal Code,FSA\n'
    '0,N2-1,NA,"12 rue ""A"", app. 3\nentrée B", Montréal,Niveau 2,,sur rue,-73.5,45.5,H2G 1A1,H2G\n'
    '1,N2-2,Parc X,5 av. B,Montreal,BRCC,Horaire,,#N/A,45.6,null,\n'
)


def _workbook(rows_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{rows_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{ns}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


PARKING_HEADER = ["ID_STA", "ARRONDISSEMENT", "NBR_PLA", "JURIDICTION", "EMPLACEMENT", "HEURES", "HOURS", "NOTE_FR",
                  "Latitude", "Longitude", "Postal Code", "FSA"]


def _parking_workbook() -> bytes:
    shared = PARKING_HEADER + ["Plateau", "Lot 1"]
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(PARKING_HEADER)))
    row2 = ('<c r="A2"><v>101</v></c><c r="B2" t="s"><v>12</v></c><c r="C2"><v>40</v></c>'
            '<c r="E2" t="s"><v>13</v></c><c r="F2" t="inlineStr"><is><t xml:space="preserve">21h à 7h </t></is></c>'
            '<c r="I2"><v>45.52</v></c><c r="J2"><v>-73.58</v></c>')
    row3 = '<c r="A3"><v>102</v></c><c r="C3"><v>7.0</v></c>'
    return _workbook(f'<row r="1">{header}</row><row r="2">{row2}</row><row r="4">{row3}</row>', shared)


def test_landing_folder_and_initial_load(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "bornes-recharge-publiques-a-jour.csv"), "w", encoding="utf-8") as fh:
        fh.write(CHARGERS_CSV)
    with open(os.path.join(folder, "stationnements-h-2023-2024.xlsx"), "wb") as fh:
        fh.write(_parking_workbook())
    with open(os.path.join(folder, "ligne_metro.xlsx"), "wb") as fh:
        fh.write(b"not a workbook")
    for name, text in (("notes.txt", "x"), ("extra.csv", "a\n1\n"), ("Logements.CSV", "url\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    routes = {r.file_name: (r.table_name, r.status) for r in ingest.route_files(spark, folder).collect()}
    assert routes["bornes-recharge-publiques-a-jour.csv"] == ("chargers", "routed")
    assert routes["stationnements-h-2023-2024.xlsx"] == ("parking", "routed")
    assert routes["extra.csv"] == (None, "unknown_table")
    assert routes["notes.txt"] == (None, "skipped")
    assert routes["Logements.CSV"] == (None, "skipped")
    assert "sub" not in routes
    loaded, report = ingest.initial_load(spark, folder, os.path.join(scratch, "stored"))
    assert {r.table_name: r.rows_loaded for r in loaded.collect()} == {"chargers": 2, "parking": 2}
    status = {r.file_name: r.status for r in report.collect()}
    assert status["ligne_metro.xlsx"].startswith("unreadable")


def test_append_by_name(spark, scratch):
    table = os.path.join(scratch, "t")
    spark.createDataFrame([(1, "a", 2.0)], "id int, s string, x double").write.parquet(table)
    batch = spark.createDataFrame([(3.0, 2)], "x double, id int")
    out = sorted(ingest.append_table(spark, batch, table).collect())
    assert [tuple(r) for r in out] == [(1, "a", 2.0), (2, None, 3.0)]
    with pytest.raises(ValueError):
        ingest.append_table(spark, spark.createDataFrame([(1, 1)], "id int, other int"), table)
    assert spark.read.parquet(table).count() == 2
    assert spark.read.parquet(table).where(F.col("s").isNull()).count() == 1
