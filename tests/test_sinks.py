"""CSV stage round trip and the month-partitioned clean table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from faregate.plans.stages import clean_rows
from faregate.sources import sinks

SCHEMA = sinks.STAGE_SCHEMA


def _rows(spark, values):
    return spark.createDataFrame(values, SCHEMA)


def test_csv_stage_round_trip_is_exact(spark, small, scratch):
    clean = clean_rows(spark, small).cache()
    # Made-up names that stress the format: accents, dots, inner blanks, quotes and separators.
    odd = _rows(
        spark,
        [
            (dt.date(2024, 3, 1), "08:00:00", "08:15:00", "LINEAB", "Plaza  De Mayo.B", 1, 2, 3, 6),
            (dt.date(2024, 3, 1), "08:00:00", "08:15:00", "LINEAB", 'Estación "Vieja"; Norte', -1, 0, 0, -1),
            (dt.date(2024, 3, 1), "08:00:00", "08:15:00", "LINEAB", " Ñandú ", 0, 0, 0, 0),
        ],
    )
    batch = clean.unionByName(odd)
    target = os.path.join(scratch, "stage")
    sinks.write_csv_stage(batch, target)
    back = sinks.read_csv_stage(spark, target)
    assert back.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    assert back.count() == batch.count()
    assert back.exceptAll(batch).count() == 0 and batch.exceptAll(back).count() == 0


def test_csv_stage_replaces_the_old_stage(spark, scratch):
    target = os.path.join(scratch, "stage")
    first = _rows(spark, [(dt.date(2024, 1, 1), "08:00:00", "08:15:00", "LINEAA", "Peru", 1, 0, 0, 1)])
    second = _rows(spark, [(dt.date(2024, 1, 2), "09:00:00", "09:15:00", "LINEAA", "Peru", 2, 0, 0, 2)])
    sinks.write_csv_stage(first, target)
    sinks.write_csv_stage(second, target)
    assert [r.pax_total for r in sinks.read_csv_stage(spark, target).collect()] == [2]


def test_csv_stage_fails_on_missing_stage_and_bad_values(spark, scratch):
    with pytest.raises(Exception):
        sinks.read_csv_stage(spark, os.path.join(scratch, "absent")).collect()
    bad_date = os.path.join(scratch, "bad_date")
    os.makedirs(bad_date)
    header = "fecha;desde;hasta;linea;estacion;pax_pagos;pax_pases_pagos;pax_franq;pax_total\n"
    # Made-up stage files holding one unconvertible value each.
    with open(os.path.join(bad_date, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(header + "31/02/2024;08:00:00;08:15:00;LINEAA;Peru;1;0;0;1\n")
    with pytest.raises(Exception):
        sinks.read_csv_stage(spark, bad_date).collect()
    bad_count = os.path.join(scratch, "bad_count")
    os.makedirs(bad_count)
    with open(os.path.join(bad_count, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(header + "2024-02-01;08:00:00;08:15:00;LINEAA;Peru;1,5;0;0;1\n")
    with pytest.raises(Exception):
        sinks.read_csv_stage(spark, bad_count).collect()
    bad_time = os.path.join(scratch, "bad_time")
    os.makedirs(bad_time)
    with open(os.path.join(bad_time, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(header + "2024-02-01;8:00;08:15:00;LINEAA;Peru;1;0;0;1\n")
    with pytest.raises(Exception):
        sinks.read_csv_stage(spark, bad_time).collect()


def test_month_partitions_replace_only_the_batch_months(spark, scratch):
    target = os.path.join(scratch, "by_month")
    jan_feb = _rows(
        spark,
        [
            (dt.date(2024, 1, 5), "08:00:00", "08:15:00", "LINEAA", "Peru", 1, 0, 0, 1),
            (dt.date(2024, 2, 5), "08:00:00", "08:15:00", "LINEAA", "Peru", 2, 0, 0, 2),
        ],
    )
    sinks.write_clean_by_month(jan_feb, target)
    feb_again = _rows(
        spark,
        [
            (dt.date(2024, 2, 6), "08:00:00", "08:15:00", "LINEAA", "Peru", 5, 0, 0, 5),
            (dt.date(2024, 2, 7), "08:00:00", "08:15:00", "LINEAA", "Peru", 7, 0, 0, 7),
        ],
    )
    sinks.write_clean_by_month(feb_again, target)
    sinks.write_clean_by_month(feb_again, target)
    totals = {(r.anio, r.mes): (r.rows, r.pax_total) for r in sinks.month_totals(spark, target).collect()}
    assert totals == {(2024, 1): (1, 1), (2024, 2): (2, 12)}
    back = spark.read.parquet(target).filter(F.col("mes") == 2).drop("anio", "mes")
    assert back.exceptAll(feb_again).count() == 0 and feb_again.exceptAll(back).count() == 0
