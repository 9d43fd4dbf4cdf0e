"""Slot anomalies against a brute-force recount, demand clusters, and the forecast's held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from faregate.operators import anomaly
from faregate.plans.stages import clean_rows


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(len(ordered) / 2) - 1]


def _brute_force_anomalies(rows):
    groups = defaultdict(list)
    for r in rows:
        kind = "weekday" if r.fecha.weekday() < 5 else ("saturday" if r.fecha.weekday() == 5 else "sunday")
        groups[(r.linea, r.estacion, kind, r.desde)].append(r)
    out = set()
    for (linea, estacion, kind, desde), members in groups.items():
        values = [m.pax_total for m in members]
        med = _lower_median(values)
        mad = _lower_median([abs(v - med) for v in values])
        if len(members) < 8:
            continue
        for m in members:
            d = abs(m.pax_total - med)
            if d > 5 * mad and d > 20:
                out.add((m.fecha, m.desde, m.hasta, linea, estacion, kind, m.pax_total, med, mad, len(members)))
    return out


def test_anomalies_match_brute_force(spark, small):
    clean = clean_rows(spark, small).cache()
    got = {tuple(r) for r in anomaly.anomalous_slot_counts(clean).collect()}
    assert got == _brute_force_anomalies(clean.collect())
    assert got, "the sample holds outliers"


def test_anomalies_on_made_up_group(spark):
    # Made-up counts: ten ordinary Mondays and one spike in the same slot.
    rows = [(f"2024-01-{d:02d}", 40 + (d % 3)) for d in (1, 8, 15, 22, 29)]
    rows += [(f"2024-02-{d:02d}", 41) for d in (5, 12, 19, 26)]
    rows += [("2024-03-04", 400), ("2024-03-11", 39)]
    df = spark.createDataFrame(
        [(f, "08:00:00", "08:15:00", "LINEAA", "Plaza", 0, 0, 0, v) for f, v in rows],
        "fecha string, desde string, hasta string, linea string, estacion string, "
        "pax_pagos bigint, pax_pases_pagos bigint, pax_franq bigint, pax_total bigint",
    ).withColumn("fecha", F.to_date("fecha"))
    flagged = anomaly.anomalous_slot_counts(df).collect()
    assert [(r.pax_total, r.med, r.group_rows) for r in flagged] == [(400, 41, 11)]


def test_approximate_turnstile_counts_stay_within_bounds(spark, data_dir):
    from faregate.operators import quality
    from faregate.plans.stages import aliases, raw_rows

    folder = f"{data_dir}/sf0.01"
    raw, names = raw_rows(spark, folder), aliases(spark, folder)
    est = quality.approx_distinct_turnstiles(raw, names)
    named = quality.with_station_names(raw, names).filter(
        F.col("linea").isNotNull() & F.col("estacion").isNotNull() & F.col("MOLINETE").isNotNull()
    )
    exact = named.groupBy("linea", "estacion").agg(
        F.count_distinct("MOLINETE").alias("exact"), F.count(F.lit(1)).alias("exact_rows")
    )
    rows = est.join(exact, ["linea", "estacion"], "full").collect()
    assert rows and all(r.rows == r.exact_rows for r in rows)
    for r in rows:
        if r.exact < 20:
            assert abs(r.turnstiles_est - r.exact) <= 1
        else:
            assert abs(r.turnstiles_est - r.exact) <= 0.05 * r.exact


def test_percentiles_heavy_hitters_and_sample_stay_within_bounds(spark, data_dir):
    from collections import Counter

    from faregate.operators import approx

    clean = clean_rows(spark, f"{data_dir}/sf0.01").cache()
    values = defaultdict(list)
    for r in clean.select("linea", "estacion", "pax_total").collect():
        values[(r.linea, r.estacion)].append(r.pax_total)

    for r in approx.slot_demand_percentiles(clean).collect():
        ordered = sorted(values[(r.linea, r.estacion)])
        n = len(ordered)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            if n < 100:
                assert got == ordered[math.ceil(q * n) - 1]
            else:
                ok = [i + 1 for i, v in enumerate(ordered) if v == got]
                assert any(abs(pos / n - q) <= 0.01 for pos in ok)

    totals = {k: sum(v) for k, v in values.items()}
    grand = sum(totals.values())
    reported = {(r.linea, r.estacion): r.est_total for r in approx.heavy_hitter_stations(clean).collect()}
    for k, s in totals.items():
        if s >= 0.025 * grand:
            assert k in reported
        if s < 0.015 * grand:
            assert k not in reported
    assert all(abs(est - totals[k]) <= 0.005 * grand for k, est in reported.items())

    fraction = 0.05
    sample = approx.sample_rows_by_line(clean, fraction=fraction, seed=3).cache()
    again = approx.sample_rows_by_line(clean.repartition(3), fraction=fraction, seed=3)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    assert sample.exceptAll(clean).count() == 0
    assert sample.count() == sample.distinct().count()
    per_line = Counter(r.linea for r in clean.select("linea").collect())
    got_line = Counter(r.linea for r in sample.select("linea").collect())
    for line, n in per_line.items():
        assert abs(got_line[line] - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
