"""Export-file ingest: encodings, layouts, rejections, and reading a folder of files."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from faregate.plans.ingest_jobs import NoExportFiles, ingest_exports, ingest_file_counts, ingest_rejected_files
from faregate.sources import exports

H = "FECHA;DESDE;HASTA;LINEA;MOLINETE;ESTACION;pax_pagos;pax_pases_pagos;pax_franq;pax_TOTAL"
# Made-up data lines in the standard column order.
R = [
    "05/01/2024;08:00:00;08:15:00;LineaD;T1;Callao;10;1;2;13",
    "05/01/2024;08:15:00;08:30:00;LineaD;T1;Callao;11;0;0;11",
    "05/01/2024;08:30:00;08:45:00;LineaD;T2;Callao;12;0;1;13",
]
REORDERED_H = "ESTACION;EXTRA;pax_TOTAL;FECHA;DESDE;HASTA;LINEA;MOLINETE;pax_pagos;pax_pases_pagos;pax_franq"


def _reorder(line: str) -> str:
    v = dict(zip(H.split(";"), line.split(";")))
    return ";".join([v["ESTACION"], "x", v["pax_TOTAL"], *[v[c] for c in H.split(";")[:5]], *[v[c] for c in H.split(";")[6:9]]])


FILES: dict[str, list[bytes]] = {
    "standard.csv": [H.encode(), *[r.encode() for r in R]],
    "reordered.csv": [REORDERED_H.encode(), *[_reorder(r).encode() for r in R]],
    "packed.csv": [f'"{H}"'.encode(), *[f'"{r}"'.encode() for r in R]],
    "padded.csv": [f'"{H}";;;'.encode(), *[f'"{r}";;;'.encode() for r in R]],
    "elsewhere.csv": [f'id;"{H}"'.encode(), *[f'{i};"{r}"'.encode() for i, r in enumerate(R)]],
    "wide.csv": [f'"{H};X"'.encode(), *[f'"{r};9"'.encode() for r in R]],
    "narrow.csv": [b'"FECHA;DESDE"', b'"a;b"'],
    "lower.csv": [H.lower().encode(), *[r.encode() for r in R]],
    "latin1.csv": [H.encode(), "05/01/2024;08:00:00;08:15:00;LineaD;T1;Peña;1;0;0;1".encode("latin-1")],
    "bom_crlf.csv": [b"\xef\xbb\xbf" + H.encode() + b"\r", *[r.encode() + b"\r" for r in R]],
    "ragged.csv": [H.encode(), *[r.encode() for r in R[:2]], (R[2] + ";extra").encode()],
    "header_only.csv": [H.encode()],
    "notes.txt": [b"not an export"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i + 1, bytearray(content)) for name, body in FILES.items() for i, content in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_no int, content binary")


@pytest.fixture(scope="module")
def result(spark, lines, tmp_path_factory):
    return ingest_exports(lines, str(tmp_path_factory.mktemp("ingest")))


def test_manifest_status_layout_reason(result):
    m = {r.file_name: (r.encoding, r.layout, r.status, r.reason, r.data_rows) for r in result.manifest.collect()}
    assert m["standard.csv"] == ("UTF-8", "NAMED", "loaded", None, 3)
    assert m["reordered.csv"] == ("UTF-8", "NAMED", "loaded", None, 3)
    assert m["packed.csv"] == ("UTF-8", "PACKED", "loaded", None, 3)
    assert m["padded.csv"] == ("UTF-8", "PADDED", "loaded", None, 3)
    assert m["elsewhere.csv"] == ("UTF-8", "ANY", "loaded", None, 3)
    assert m["wide.csv"] == ("UTF-8", "PACKED", "loaded", None, 3)
    assert m["narrow.csv"][2:4] == ("rejected", "too few fields")
    assert m["lower.csv"][1:4] == (None, "rejected", "no layout")
    assert m["latin1.csv"] == ("Latin-1", "NAMED", "loaded", None, 1)
    assert m["bom_crlf.csv"] == ("UTF-8", "NAMED", "loaded", None, 3)
    assert m["ragged.csv"][2:4] == ("rejected", "line wider than header")
    assert m["header_only.csv"][2:] == ("empty", None, 0)
    assert m["notes.txt"] == (None, None, "skipped", None, 0)


def test_rows_bound_by_name_and_position(result):
    rows = result.rows
    expected = sorted(tuple(r.split(";")) for r in R)
    for name in ["standard.csv", "reordered.csv", "packed.csv", "padded.csv", "elsewhere.csv", "wide.csv", "bom_crlf.csv"]:
        got = sorted(tuple(r)[:10] for r in rows.filter(F.col("source_file") == name).collect())
        assert got == expected, name
    latin = rows.filter(F.col("source_file") == "latin1.csv").first()
    assert latin.ESTACION == "Peña"
    assert rows.filter(F.col("source_file").isin("ragged.csv", "lower.csv", "narrow.csv")).count() == 0


def test_total_rows_equal_manifest_sum(result):
    total = result.manifest.agg(F.sum("data_rows")).first()[0]
    assert total == result.rows.count() == 22


def test_decode_removes_bom_and_cr(lines):
    decoded = {(r.file_name, r.line_no): r.text for r in exports.decode_lines(lines).collect()}
    assert decoded[("bom_crlf.csv", 1)] == H
    assert decoded[("bom_crlf.csv", 2)] == R[0]
    assert ("notes.txt", 1) not in decoded


def test_no_export_file_is_an_error(spark, tmp_path):
    only_notes = spark.createDataFrame([("a.txt", 1, bytearray(b"x"))], "file_name string, line_no int, content binary")
    with pytest.raises(NoExportFiles):
        ingest_exports(only_notes, str(tmp_path / "out"))


def test_folder_of_files_reads_like_lines(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, body in FILES.items():
        (folder / name).write_bytes(b"\n".join(body) + b"\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        read = exports.lines_from_files(spark, str(folder))
        got = sorted((r.file_name, r.line_no, bytes(r.content)) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted((n, i + 1, c) for n, body in FILES.items() for i, c in enumerate(body))
    assert got == want
    assert os.path.exists(folder / "notes.txt")


def test_rejected_lines_are_whole_files_with_reason(lines, result):
    got = sorted(tuple(r) for r in exports.rejected_lines(lines, result.files).collect())
    reasons = {"narrow.csv": "too few fields", "lower.csv": "no layout", "ragged.csv": "line wider than header"}
    want = sorted(
        (name, reason, i + 1, body.decode("utf-8"))
        for name, reason in reasons.items()
        for i, body in enumerate(FILES[name])
    )
    assert got == want


def test_fields_split_at_semicolons_outside_quotes_however_many_there_are(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice('ab;;""') for _ in range(rng.randrange(14))) for _ in range(400)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", exports.split_fields(F.col("text")).alias("fields")).collect()
    for text, fields in got:  # a ';' separates if an even number of quotes follows it
        cuts = [i for i, c in enumerate(text) if c == ";" and text.count('"', i) % 2 == 0]
        assert fields == [text[a + 1 : b] for a, b in zip([-1, *cuts], [*cuts, len(text)])], text


def test_a_line_of_quotes_leaves_the_other_files_alone(spark, tmp_path):
    # Made-up damaged lines: many quotes, as an odd and as an even number of them.
    quotes = [b";" + b'"' * 100_000, b'x;"' + b'";"' * 50_000]
    files = {"good.csv": FILES["standard.csv"], "even.csv": [H.encode(), quotes[0]], "odd.csv": [H.encode(), quotes[1]], "header.csv": [quotes[0]]}
    rows = [(name, i + 1, bytearray(c)) for name, body in files.items() for i, c in enumerate(body)]
    result = ingest_exports(spark.createDataFrame(rows, "file_name string, line_no int, content binary"), str(tmp_path))
    status = {r.file_name: (r.status, r.reason, r.data_rows) for r in result.manifest.collect()}
    assert status["good.csv"] == ("loaded", None, 3)
    assert status["even.csv"] == ("loaded", None, 1)
    assert status["odd.csv"][0] in ("loaded", "rejected")
    assert status["header.csv"] == ("rejected", "no layout", 0)


def test_lines_keep_their_numbers_in_files_of_several_parts(spark, tmp_path):
    rng = random.Random(9)
    bodies = {
        f"día {i}.csv": mark + b"\n".join(bytes(rng.choices(b"ab;\r\xf1\x00 ", k=rng.randrange(30))) for _ in range(lines)) + end
        for i, (mark, lines, end) in enumerate([(b"", 400, b"\n"), (b"\xef\xbb\xbf", 400, b""), (b"\xef\xbb\xbf", 3, b"\n"), (b"", 90, b"x"), (b"", 1, b"")])
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        read = exports.lines_from_files(spark, str(tmp_path))
        parts = exports.line_rows(spark.read.text(str(tmp_path))).select("file_name", "file_block_start").distinct().count()
        got = sorted((r.file_name, r.line_no, bytes(r.content)) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(n, i + 1, line) for n, body in bodies.items() for i, line in enumerate(body.removesuffix(b"\n").split(b"\n")) if body]
    assert parts > len(bodies)
    assert got == sorted(want)


def test_file_counts_leave_out_files_that_are_no_exports(spark, lines, tmp_path):
    lines.write.parquet(str(tmp_path / "export_lines.parquet"))
    assert [tuple(r) for r in ingest_file_counts(spark, str(tmp_path)).collect()] == [(12, 8, 3, 22)]
    rejected = {r.file_name: (r.reason, r.header, r.lines) for r in ingest_rejected_files(spark, str(tmp_path)).collect()}
    assert rejected == {
        "narrow.csv": ("too few fields", '"FECHA;DESDE"', 2), "lower.csv": ("no layout", H.lower(), 4), "ragged.csv": ("line wider than header", H, 4)
    }
