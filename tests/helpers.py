"""Builders for small input tables used across tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregate.sources.tables import RAW_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)

# A made-up batch of raw export rows covering merges, aliases, hours and bad values.
GOLDEN_BATCH = """\
05/01/2024;08:00:00;08:15:00;LineaD;T1;callao;10;1;2;13
05/01/2024;08:00:00;08:15:00; linead ;T2;CALLAO.D;20;0;1;21
5/1/2024;08:00:00;08:15:00;LineaD;T3;Callao;7;0;0;7
05/01/2024;05:15:00;05:30:00;LineaC;T4;Retiro;3;0;0;3
06/01/2024;05:15:00;05:30:00;LineaC;T4;Retiro;4;0;1;5
06/01/2024;23:30:00;23:45:00;LineaE;T5;retiro e;6;1;0;7
07/01/2024;07:30:00;07:45:00;LineaE;T6;Independencia.H;2;0;0;2
07/01/2024;07:45:00;08:00:00;LineaE;T6;independencia.h;8;0;1;9
31/02/2024;08:00:00;08:15:00;LineaB;T7;Pueyrredon;1;0;0;1
05/01/2024;09:00:00;09:15;LineaB;T7;Pueyrredon;4;0;0;4
;08:00:00;08:15:00;LineaB;T7;Pueyrredon;6;0;0;6
01/07/2024;08:00:00;08:15:00;LineaB;T7;Pueyrredon;30;5;5;40
"""

ALIASES = [
    ("Callao", "Callao.D"),
    ("Pueyrredon", "Pueyrredon.B"),
    ("Retiro", "Retiro.C"),
    ("Retiro E", "Retiro.E"),
    ("Independencia", "Independencia.C"),
    ("Independencia.H", "Independencia.E"),
]


def raw_frame(spark: SparkSession, text: str) -> DataFrame:
    rows = [tuple(v if v != "" else None for v in line.split(";")) for line in text.strip("\n").splitlines()]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def aliases_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ALIASES, "alias string, canonical string")
