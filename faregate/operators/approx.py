"""Bounded-memory estimates and reproducible samples over clean station-slot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATION = ["linea", "estacion"]
SLOT_KEY = ["fecha", "desde", "hasta", "linea", "estacion"]


def slot_demand_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: exact row count and approximate median and 95th percentile of slot riders.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group (rank error
    about 1/accuracy) and merges sketches map-side, so a station with a large
    share of all rows never gathers its values in one task. Small groups stay
    exact because the sketch keeps every value until it must compress.
    """
    out = clean.groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pax_total", [0.5, 0.95], accuracy).alias("_p"),
    )
    return out.select(*STATION, "n", F.col("_p")[0].cast("bigint").alias("p50"), F.col("_p")[1].cast("bigint").alias("p95"))


def heavy_hitter_stations(clean: DataFrame, share: float = 0.02) -> DataFrame:
    """Stations carrying at least ``share`` of all riders, with their totals.

    One scan: per-station sums are combined map-side (one partial row per
    station per task), so memory is bounded by the number of stations, not rows;
    the network total is a window over that small result.
    """
    totals = clean.groupBy(*STATION).agg(F.coalesce(F.sum("pax_total"), F.lit(0)).cast("bigint").alias("est_total"))
    network = F.sum("est_total").over(Window.partitionBy())
    flagged = totals.withColumn("_network", network)
    return flagged.filter(F.col("est_total") >= F.lit(share) * F.col("_network")).select(*STATION, "est_total")


def sample_rows_by_line(clean: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each clean row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, not a per-partition
    random stream, so the same seed and input give the same sample however
    the data is partitioned, and every line is sampled at the same rate.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in SLOT_KEY], F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    return clean.filter(draw < F.lit(fraction))
