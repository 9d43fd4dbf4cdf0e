"""Streaming jobs, each run in rounds with a restart in between, against the batch rules."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from helpers import GOLDEN_BATCH, aliases_frame, raw_frame
from pyspark.sql import functions as F

from faregate.operators import clean, normalize
from faregate.plans.ingest_jobs import ingest_exports
from faregate.plans.warehouse import Warehouse, appended_facts, load_incremental
from faregate.sources import exports
from faregate.sources.tables import RAW_COLUMNS
from faregate.streaming import changelog, exports_stream, late_rows, rollup_stream, warehouse_stream, watermark_stream

RAW_ORDER = ["source_file", "received_at", *RAW_COLUMNS]


def _deliveries(spark, text, received_at, source_file):
    raw = raw_frame(spark, text)
    stamped = raw.withColumns(
        {"received_at": F.lit(received_at).cast("timestamp_ntz"), "source_file": F.lit(source_file)}
    )
    return stamped.select(*RAW_ORDER)


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollup_stream_equals_batch_roll_up_across_restarts(spark, scratch):
    lines = GOLDEN_BATCH.strip("\n").splitlines()
    first = _deliveries(spark, "\n".join(lines[:6]), dt.datetime(2024, 2, 1, 1), "a.csv")
    second = _deliveries(spark, "\n".join(lines[3:]), dt.datetime(2024, 2, 2, 1), "b.csv")
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    aliases = aliases_frame(spark)
    for batch in (first, second, None):
        if batch is not None:
            batch.write.mode("append").parquet(landing)
        stream = rollup_stream.read_raw_stream(spark, landing)
        rollup_stream.start_station_slot_rollup(stream, aliases, out, ckpt).awaitTermination()
    want = normalize.normalize_turnstile_counts(first.unionByName(second), aliases)
    assert _same(rollup_stream.current_rollup(spark, out), want)


def _sequential_loads(spark, deliveries, aliases, root):
    wh = Warehouse(spark, os.path.join(root, "wh"))
    wh.setup()
    for i, d in enumerate(deliveries):
        rows = clean.clean_station_slots(normalize.normalize_turnstile_counts(d, aliases))
        load_incremental(wh, rows, os.path.join(root, f"staging_{i}"))
    return appended_facts(wh).drop("id_registro", "id_tiempo", "id_turno", "id_estacion")


def test_warehouse_stream_equals_one_load_per_delivery_in_arrival_order(spark, scratch):
    aliases = aliases_frame(spark)
    # Made-up deliveries: the second re-sends a slot of the first with other counts,
    # the third re-sends a slot of the second and adds a new one.
    d1 = _deliveries(spark, "05/01/2024;08:00:00;08:15:00;LineaD;T1;Callao;10;1;2;13\n"
                     "06/01/2024;05:15:00;05:30:00;LineaC;T4;Retiro;4;0;1;5", dt.datetime(2024, 2, 1), "d1.csv")
    d2 = _deliveries(spark, "05/01/2024;08:00:00;08:15:00;LineaD;T1;Callao;99;0;0;99\n"
                     "07/01/2024;07:45:00;08:00:00;LineaE;T6;independencia.h;8;0;1;9", dt.datetime(2024, 2, 2), "d2.csv")
    d3 = _deliveries(spark, "07/01/2024;07:45:00;08:00:00;LineaE;T6;independencia.h;1;1;1;3\n"
                     "08/01/2024;09:00:00;09:15:00;LineaB;T7;Pueyrredon;4;0;0;4", dt.datetime(2024, 2, 3), "d3.csv")
    want = _sequential_loads(spark, [d1, d2, d3], aliases, os.path.join(scratch, "brute"))

    landing = os.path.join(scratch, "landing")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    # d2 lands before d1 within the first round: one micro-batch holds both.
    for round_rows in (d2.unionByName(d1), d3):
        round_rows.write.mode("append").parquet(landing)
        stream = rollup_stream.read_raw_stream(spark, landing)
        warehouse_stream.start_warehouse_load(
            stream, aliases, wh, os.path.join(scratch, "staging"), os.path.join(scratch, "ckpt")
        ).awaitTermination()
        warehouse_stream.load_arrived(wh, aliases, os.path.join(scratch, "staging"), all_complete=round_rows is d3)
    got = appended_facts(wh).drop("id_registro", "id_tiempo", "id_turno", "id_estacion")
    assert _same(got, want)
    assert got.filter(F.col("nombre_estacion") == "Callao.D").first().pax_total == 13
    assert wh.table("registros").select("id_registro").distinct().count() == 4


def test_a_delivery_in_parts_is_loaded_as_one(spark, scratch):
    aliases = aliases_frame(spark)
    # Made-up deliveries: two turnstiles of one slot land in different files and runs, and so does the next delivery.
    first, second = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    slot = "05/01/2024;08:00:00;08:15:00;LineaD;{};Callao;{};0;0;{}"
    runs = [
        [_deliveries(spark, slot.format("T1", 10, 10), first, "d1.csv"), _deliveries(spark, slot.format("T2", 5, 5), first, "d1.csv")],
        [_deliveries(spark, slot.format("T3", 1, 1), first, "d1.csv"), _deliveries(spark, slot.format("T1", 90, 90), second, "d2.csv")],
        [_deliveries(spark, "06/01/2024;08:00:00;08:15:00;LineaD;T1;Callao;7;0;0;7", second, "d2.csv")],
        [],
    ]
    landing, staging = os.path.join(scratch, "landing"), os.path.join(scratch, "staging")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    stored = []
    for number, parts in enumerate(runs, 1):
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(rollup_stream.RAW_STREAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        warehouse_stream.start_warehouse_load(stream, aliases, wh, staging, os.path.join(scratch, "ckpt")).awaitTermination()
        warehouse_stream.load_arrived(wh, aliases, staging, all_complete=number == len(runs))
        stored.append(sorted((r.fecha.day, r.pax_total) for r in appended_facts(wh).collect()))
    assert stored == [[], [(5, 16)], [(5, 16)], [(5, 16), (6, 7)]]


def test_a_load_does_not_open_batches_that_earlier_loads_have_read(spark, scratch):
    aliases, arrived = aliases_frame(spark), os.path.join(scratch, "arrived")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    # Made-up deliveries, one per day, of which the newest waits for the next load.
    for day in range(1, 4):
        rows = _deliveries(spark, f"0{day}/01/2024;08:00:00;08:15:00;LineaD;T1;Callao;{day};0;0;{day}", dt.datetime(2024, 2, day), "d.csv")
        changelog.write_batch(rows.coalesce(1), arrived, day - 1)
    warehouse_stream.load_arrived(wh, aliases, scratch)
    # Made up for the test: a batch that was read already cannot be read any more.
    for part in Path(changelog.batch_folder(arrived, 1)).glob("part-*"):
        part.write_text("not a table")
    late = _deliveries(spark, "04/01/2024;08:00:00;08:15:00;LineaD;T1;Callao;4;0;0;4", dt.datetime(2024, 2, 4), "d.csv")
    changelog.write_batch(late, arrived, 3)
    warehouse_stream.load_arrived(wh, aliases, scratch)
    warehouse_stream.load_arrived(wh, aliases, scratch, all_complete=True)
    warehouse_stream.load_arrived(wh, aliases, scratch, all_complete=True)  # nothing new has arrived
    assert sorted((r.fecha.day, r.pax_total) for r in appended_facts(wh).collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_late_rows_do_not_depend_on_how_deliveries_are_spread(spark, scratch):
    row = "{};08:00:00;08:15:00; lineaa;T1;Peru;1;0;0;{}"
    days = lambda *texts: "\n".join(row.format(text, 10) for text in texts)
    # Made-up deliveries, the last with two rows and a row without a line that are over 40 days late.
    texts = [days("01/03/2024", "20/03/2024"), days("09/02/2024", "31/12/2023"), days("08/02/2024", "08/02/2024", "09/02/2024", "x")]
    late = _deliveries(spark, days("01/01/2024"), dt.datetime(2024, 4, 3), "c.csv").withColumn("LINEA", F.lit(None).cast("string"))
    parts = [_deliveries(spark, text, dt.datetime(2024, 4, i), "x.csv") for i, text in enumerate(texts, 1)] + [late]
    want = [(dt.date(2023, 12, 31), "LINEAA", 1), (dt.date(2024, 1, 1), None, 1), (dt.date(2024, 2, 8), "LINEAA", 2)]
    for name, order, files in (("all", [0, 1, 2, 3], 10), ("backwards", [3, 2, 1, 0], 1)):
        landing, out, ckpt = (os.path.join(scratch, name, d) for d in ("landing", "out", "ckpt"))
        for i in order:
            parts[i].coalesce(1).write.mode("append").parquet(landing)
            if files == 1:  # stop and start again after every file
                late_rows.start_late_row_counts(rollup_stream.read_raw_stream(spark, landing), out, ckpt).awaitTermination()
        late_rows.start_late_row_counts(rollup_stream.read_raw_stream(spark, landing), out, ckpt).awaitTermination()
        got = late_rows.dropped_rows(spark, out).collect()
        assert sorted((r.window_start.date(), r.linea, r.dropped_rows) for r in got) == want
        assert all(r.window_end - r.window_start == dt.timedelta(days=1) for r in got)


def test_watermark_drops_rows_for_closed_windows(spark, scratch):
    aliases = aliases_frame(spark)
    on_time = "\n".join(f"{d:02d}/01/2024;08:00:00;08:15:00;LineaA;T1;Peru;1;0;0;10" for d in range(1, 21))
    # Made-up late rows: one for a window the watermark has closed, one still open.
    late = "02/01/2024;08:00:00;08:15:00;LineaA;T1;Peru;1;0;0;500\n15/01/2024;09:00:00;09:15:00;LineaA;T1;Peru;1;0;0;7"
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    for text, when in ((on_time, dt.datetime(2024, 2, 1)), (late, dt.datetime(2024, 2, 2))):
        _deliveries(spark, text, when, "x.csv").write.mode("append").parquet(landing)
        stream = rollup_stream.read_raw_stream(spark, landing)
        watermark_stream.start_windowed_totals(stream, aliases, out, ckpt, window="1 day", lateness="7 days").awaitTermination()
    windows = {r.window_start.date(): (r.rows, r.pax_total) for r in watermark_stream.current_windows(spark, out).collect()}
    assert len(windows) == 20
    assert windows[dt.date(2024, 1, 2)] == (1, 10)
    assert windows[dt.date(2024, 1, 15)] == (2, 17)
    assert all(w.window_end.hour == 0 for w in watermark_stream.current_windows(spark, out).collect())


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_export_stream_ingests_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    header = "FECHA;DESDE;HASTA;LINEA;MOLINETE;ESTACION;pax_pagos;pax_pases_pagos;pax_franq;pax_TOTAL"
    row = "05/01/2024;08:00:00;08:15:00;LineaD;T1;{name};10;1;2;13"
    # Made-up export files: UTF-8 with BOM and CRLF, Latin-1, packed, a note and a broken file.
    rounds = [
        {
            "a.csv": b"\xef\xbb\xbf" + f"{header}\r\n{row.format(name='Callao')}\r\n".encode(),
            "b.csv": f"{header}\n{row.format(name='Constitución')}\n".encode("latin-1"),
            "notes.txt": b"not an export\n",
        },
        {
            "c.csv": ('"' + header + '"\n"' + row.format(name="Peru") + '"\n').encode(),
            "d.csv": b"only;two\n1;2\n",
        },
    ]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for files in rounds + [{}]:
        for name, data in files.items():
            _write(landing, name, data)
        stream = exports_stream.read_export_stream(spark, landing)
        exports_stream.start_export_ingest(stream, out, ckpt).awaitTermination()
    got = exports_stream.ingested_rows(spark, out)
    want = ingest_exports(exports.lines_from_files(spark, landing), os.path.join(scratch, "batch")).rows
    assert _same(got, want.select(*exports.ROW_COLUMNS))
    assert sorted(r.ESTACION for r in got.collect()) == ["Callao", "Constitución", "Peru"]
    status = {r.file_name: r.status for r in exports_stream.ingested_manifest(spark, out).collect()}
    assert status == {"a.csv": "loaded", "b.csv": "loaded", "c.csv": "loaded", "d.csv": "rejected", "notes.txt": "skipped"}
