"""Delivery file readers and table sinks."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F, types as T

from somnus.operators.audit_log import AuditLog
from somnus.operators.sinks import VersionedTable, append_rows, read_table

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("born", T.DateType()), T.StructField("active", T.BooleanType()),
                       T.StructField("score", T.DoubleType())])


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _xlsx(sheets):
    """A minimal workbook: {sheet name: rows}, inline-string and numeric cells."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = list(sheets)
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>'
                              for i in range(len(names))) + "</Relationships>")
        zf.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/>'
                                     '<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, n in enumerate(names):
            rows = []
            for r, values in enumerate(sheets[n], start=1):
                cells = []
                for c, v in enumerate(values):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, tuple):  # (serial, "date")
                        cells.append(f'<c r="{ref}" s="1"><v>{v[0]}</v></c>')
                    elif isinstance(v, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
                rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            zf.writestr(f"xl/worksheets/s{i + 1}.xml",
                        f'<worksheet {ns}><sheetData>{"".join(rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_append_rows_and_empty_batch(spark, tmp_path):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x long")
    target = f"{tmp_path}/t"
    assert append_rows(df, target) == 3
    assert append_rows(df, target) == 3
    files_before = sorted(os.listdir(target))
    assert append_rows(df.limit(0), target) == 0
    assert sorted(os.listdir(target)) == files_before
    assert sorted(r[0] for r in read_table(spark, target).collect()) == [1, 1, 1, 1, 2, 2]


def test_versioned_table_keeps_old_rows(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/v")
    table.replace(spark.createDataFrame([(1,), (2,)], "x long"))
    table.replace(spark.createDataFrame([(3,)], "x long"))
    table.replace(spark.createDataFrame([], "x long"))
    assert [r[0] for r in table.read().collect()] == [3]
    bad = spark.createDataFrame([("9",), ("oops",)], "x string").select(F.col("x").cast("long").alias("x"))
    with pytest.raises(Exception):
        table.replace(bad)
    assert [r[0] for r in table.read().collect()] == [3]


def test_audit_log_numbers_after_existing(spark, tmp_path):
    log = AuditLog(spark, f"{tmp_path}/log")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("billing", "f", 1, t1, "success", None), ("patients", "f", 2, t1, "success", None),
            ("patients", "f", 0, t2, "failed", "x" * 3000)]
    entries = spark.createDataFrame(rows, "source_name string, file_name string, rows_ingested long, "
                                          "ingested_at timestamp_ntz, status string, error_message string")
    first = sorted(tuple(r[:2]) for r in log.append(entries).collect())
    assert first == [(1, "patients"), (2, "billing"), (3, "patients")]
    again = log.append(entries).collect()
    assert sorted(r["log_id"] for r in again) == [4, 5, 6]
    assert max(len(r["error_message"] or "") for r in again) == 2000
