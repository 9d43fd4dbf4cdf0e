"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the project's tables registered as
views under their own names (``turnstile_counts``, ``station_aliases``,
``wh_tiempo`` ...). They restate the rules plainly, row by row, with windows
where the Spark jobs use aggregations, and serve as an independent check of
the Spark plans in the tests.
"""

from __future__ import annotations

_MARKERS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')"


def _count(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR regexp_replace({col}, '^\\s+|\\s+$', '', 'g') IN {_MARKERS} THEN NULL "
        f"ELSE CAST(CAST(replace(replace({col}, '.', ''), ',', '.') AS DECIMAL(38, 10)) AS BIGINT) END"
    )


def _blank_null(col: str) -> str:
    return f"CASE WHEN regexp_full_match(coalesce({col}, ''), '\\s*') THEN NULL ELSE {col} END"


def _time(col: str) -> str:
    parts = " || ':' || ".join(f"lpad(split_part({col}, ':', {i}), 2, '0')" for i in (1, 2, 3))
    return f"CASE WHEN regexp_full_match({col}, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]') THEN {parts} END"


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


_STATION_STD = (
    "nullif(array_to_string(list_transform(regexp_extract_all(regexp_replace(ESTACION, '^\\s+|\\s+$', '', 'g'), "
    "'\\p{L}+|\\P{L}+'), lambda w: upper(w[1]) || lower(w[2:])), ''), '')"
)
_LINE_STD = "nullif(upper(regexp_replace(LINEA, '^\\s+|\\s+$', '', 'g')), '')"

# Raw rows with normalised names and parsed counts (no roll-up yet).
RAW_NAMED_CTE = f"""raw_named AS (
  SELECT r.source_file, r.MOLINETE AS src_molinete, r.FECHA AS src_fecha, r.DESDE AS src_desde, r.HASTA AS src_hasta,
         r.ESTACION AS src_estacion, {_LINE_STD} AS linea, coalesce(a.canonical, {_STATION_STD}) AS estacion,
         {_count('pax_pagos')} AS n_pagos, {_count('pax_pases_pagos')} AS n_pases,
         {_count('pax_franq')} AS n_franq, {_count('pax_TOTAL')} AS n_total,
         {_blank_null('FECHA')} AS fecha_raw, {_blank_null('DESDE')} AS desde_raw, {_blank_null('HASTA')} AS hasta_raw
  FROM turnstile_counts r LEFT JOIN station_aliases a ON a.alias = {_STATION_STD}
)"""

# Station-slot rows keyed by raw date and slot text.
NORMALIZED_CTE = f"""{RAW_NAMED_CTE},
rolled AS (
  SELECT fecha_raw, desde_raw, hasta_raw, linea, estacion,
         CAST(coalesce(sum(n_pagos), 0) AS BIGINT) AS pax_pagos,
         CAST(coalesce(sum(n_pases), 0) AS BIGINT) AS pax_pases_pagos,
         CAST(coalesce(sum(n_franq), 0) AS BIGINT) AS pax_franq,
         CAST(coalesce(sum(n_total), 0) AS BIGINT) AS pax_total
  FROM raw_named
  WHERE fecha_raw IS NOT NULL AND desde_raw IS NOT NULL AND hasta_raw IS NOT NULL
    AND linea IS NOT NULL AND estacion IS NOT NULL
  GROUP BY fecha_raw, desde_raw, hasta_raw, linea, estacion
),
normalized AS (
  SELECT fecha_raw, desde_raw, hasta_raw, {_date('fecha_raw')} AS fecha, {_time('desde_raw')} AS desde,
         {_time('hasta_raw')} AS hasta, linea, estacion, pax_pagos, pax_pases_pagos, pax_franq, pax_total
  FROM rolled
)"""

_IN_HOURS = (
    "(fecha IS NOT NULL AND desde IS NOT NULL AND desde BETWEEN "
    "CASE WHEN isodow(fecha) <= 5 THEN '05:30:00' WHEN isodow(fecha) = 6 THEN '05:15:00' ELSE '07:45:00' END AND "
    "CASE WHEN isodow(fecha) <= 6 THEN '23:30:00' ELSE '22:30:00' END)"
)

# The clean table, built from the normalised rows.
CLEAN_CTE = f"""{NORMALIZED_CTE},
in_hours AS (SELECT * FROM normalized WHERE {_IN_HOURS}),
firsts AS (
  SELECT * FROM in_hours
  QUALIFY row_number() OVER (PARTITION BY fecha, desde, hasta, linea, estacion ORDER BY fecha_raw, desde_raw, hasta_raw) = 1
),
clean AS (
  SELECT fecha, desde, hasta, linea, estacion, coalesce(pax_pagos, 0) AS pax_pagos,
         coalesce(pax_pases_pagos, 0) AS pax_pases_pagos, coalesce(pax_franq, 0) AS pax_franq,
         coalesce(pax_total, 0) AS pax_total
  FROM firsts WHERE hasta IS NOT NULL
)"""

NORMALIZED_ROWS = f"WITH {NORMALIZED_CTE} SELECT * FROM normalized"

CLEAN_ROWS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

ROWS_IN_OPERATING_HOURS = f"WITH {NORMALIZED_CTE} SELECT * FROM normalized WHERE {_IN_HOURS}"

DISTINCT_TYPED_ROWS = (
    f"WITH {NORMALIZED_CTE} SELECT DISTINCT fecha, desde, hasta, linea, estacion, "
    "pax_pagos, pax_pases_pagos, pax_franq, pax_total FROM normalized"
)

FIRST_ROW_PER_KEY = (
    f"WITH {NORMALIZED_CTE} SELECT * FROM normalized QUALIFY row_number() OVER "
    "(PARTITION BY fecha, desde, hasta, linea, estacion ORDER BY fecha_raw, desde_raw, hasta_raw) = 1"
)

NULL_COUNTS_FILLED = f"""WITH {NORMALIZED_CTE}
SELECT fecha_raw, desde_raw, hasta_raw, fecha, desde, hasta, linea, estacion,
       coalesce(pax_pagos, 0) AS pax_pagos, coalesce(pax_pases_pagos, 0) AS pax_pases_pagos,
       coalesce(pax_franq, 0) AS pax_franq, coalesce(pax_total, 0) AS pax_total
FROM normalized WHERE fecha IS NOT NULL AND desde IS NOT NULL AND hasta IS NOT NULL"""

CLEANING_AUDIT = f"""WITH {NORMALIZED_CTE},
tagged AS (SELECT *, {_IN_HOURS} AS ok FROM normalized),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY ok, fecha, desde, hasta, linea, estacion, pax_pagos, pax_pases_pagos, pax_franq, pax_total
                       ORDER BY fecha_raw, desde_raw, hasta_raw) AS rn_row,
    row_number() OVER (PARTITION BY ok, fecha, desde, hasta, linea, estacion ORDER BY fecha_raw, desde_raw, hasta_raw) AS rn_key
  FROM tagged
),
reasons AS (
  SELECT *, CASE WHEN NOT ok THEN 'outside_hours' WHEN rn_row > 1 THEN 'duplicate_row'
                 WHEN rn_key > 1 THEN 'duplicate_key' WHEN hasta IS NULL THEN 'null_value' ELSE 'kept' END AS reason
  FROM ranked
)
SELECT k.reason, CAST(count(x.reason) AS BIGINT) AS rows, CAST(coalesce(sum(x.pax_total), 0) AS BIGINT) AS pax_total,
       CAST(coalesce(sum(CAST(x.pax_pagos IS NULL AS INT) + CAST(x.pax_pases_pagos IS NULL AS INT)
                         + CAST(x.pax_franq IS NULL AS INT) + CAST(x.pax_total IS NULL AS INT)), 0) AS BIGINT) AS null_counts
FROM (VALUES ('outside_hours'), ('duplicate_row'), ('duplicate_key'), ('null_value'), ('kept')) k(reason)
LEFT JOIN reasons x ON x.reason = k.reason
GROUP BY k.reason"""

PROFILE_SUMMARY = f"""WITH {NORMALIZED_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(9 AS INT) AS columns,
  CAST(sum(CAST(fecha IS NULL AS INT) + CAST(desde IS NULL AS INT) + CAST(hasta IS NULL AS INT)
      + CAST(linea IS NULL AS INT) + CAST(estacion IS NULL AS INT) + CAST(pax_pagos IS NULL AS INT)
      + CAST(pax_pases_pagos IS NULL AS INT) + CAST(pax_franq IS NULL AS INT) + CAST(pax_total IS NULL AS INT)) AS BIGINT) AS null_cells,
  CAST(count(*) - count(DISTINCT (fecha, desde, hasta, linea, estacion, pax_pagos, pax_pases_pagos, pax_franq, pax_total)) AS BIGINT) AS duplicate_rows,
  CAST(count(*) - count(DISTINCT (fecha, desde, hasta, linea, estacion)) AS BIGINT) AS duplicate_keys
FROM normalized"""

BUSIEST_STATIONS = f"""WITH {CLEAN_CTE},
totals AS (SELECT linea, estacion, CAST(sum(pax_total) AS BIGINT) AS pax_total FROM clean GROUP BY linea, estacion)
SELECT CAST(row_number() OVER (ORDER BY pax_total DESC, linea, estacion) AS INT) AS rank, linea, estacion, pax_total
FROM totals QUALIFY rank <= 10"""

ROLLUP_AFTER_PARSING = f"""WITH {RAW_NAMED_CTE},
typed AS (SELECT *, {_date('src_fecha')} AS fecha, {_time('src_desde')} AS desde, {_time('src_hasta')} AS hasta FROM raw_named)
SELECT fecha, desde, hasta, linea, estacion,
       CAST(coalesce(sum(n_pagos), 0) AS BIGINT) AS pax_pagos, CAST(coalesce(sum(n_pases), 0) AS BIGINT) AS pax_pases_pagos,
       CAST(coalesce(sum(n_franq), 0) AS BIGINT) AS pax_franq, CAST(coalesce(sum(n_total), 0) AS BIGINT) AS pax_total,
       CAST(count(*) AS BIGINT) AS raw_rows
FROM typed
WHERE fecha IS NOT NULL AND desde IS NOT NULL AND hasta IS NOT NULL AND linea IS NOT NULL AND estacion IS NOT NULL
GROUP BY fecha, desde, hasta, linea, estacion"""

WEEKDAY_WEEKEND_DEMAND = f"""WITH {CLEAN_CTE},
typed AS (SELECT *, CASE WHEN isodow(fecha) <= 5 THEN 'weekday' WHEN isodow(fecha) = 6 THEN 'saturday' ELSE 'sunday' END AS day_type FROM clean)
SELECT linea, estacion, day_type, CAST(count(DISTINCT fecha) AS BIGINT) AS days, CAST(sum(pax_total) AS BIGINT) AS pax_total,
       sum(pax_total) / count(DISTINCT fecha) AS avg_per_day
FROM typed GROUP BY linea, estacion, day_type"""

DEMAND_HEATMAP = f"""WITH {CLEAN_CTE},
days AS (SELECT CAST(isodow(fecha) AS INT) AS weekday, count(DISTINCT fecha) AS days FROM clean GROUP BY 1),
cells AS (SELECT CAST(isodow(fecha) AS INT) AS weekday, desde, sum(pax_total) AS pax_total FROM clean GROUP BY 1, 2)
SELECT c.weekday, c.desde, CAST(c.pax_total AS BIGINT) AS pax_total, CAST(d.days AS BIGINT) AS days, c.pax_total / d.days AS avg_per_day
FROM cells c JOIN days d USING (weekday)"""

PEAK_SLOT_PER_STATION = f"""WITH {CLEAN_CTE},
slots AS (SELECT linea, estacion, desde, sum(pax_total) AS slot_total FROM clean GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, sum(slot_total) OVER (PARTITION BY linea, estacion) AS station_total,
         row_number() OVER (PARTITION BY linea, estacion ORDER BY slot_total DESC, desde) AS rn
  FROM slots
)
SELECT linea, estacion, desde AS peak_desde, CAST(slot_total AS BIGINT) AS peak_total, CAST(station_total AS BIGINT) AS station_total,
       CASE WHEN station_total <> 0 THEN slot_total / station_total END AS peak_share
FROM ranked WHERE rn = 1"""

STATION_HOURLY_PROFILE = f"""WITH {CLEAN_CTE},
hours AS (SELECT linea, estacion, CAST(substr(desde, 1, 2) AS INT) AS hour, sum(pax_total) AS pax_total FROM clean GROUP BY 1, 2, 3)
SELECT linea, estacion, hour, CAST(pax_total AS BIGINT) AS pax_total,
       CASE WHEN sum(pax_total) OVER (PARTITION BY linea, estacion) <> 0
            THEN pax_total / sum(pax_total) OVER (PARTITION BY linea, estacion) END AS share
FROM hours"""

FARE_MIX_BY_STATION = f"""WITH {CLEAN_CTE},
sums AS (SELECT linea, estacion, sum(pax_pagos) AS a, sum(pax_pases_pagos) AS b, sum(pax_franq) AS c, sum(pax_total) AS t
         FROM clean GROUP BY 1, 2)
SELECT linea, estacion, CAST(a AS BIGINT) AS pax_pagos, CAST(b AS BIGINT) AS pax_pases_pagos, CAST(c AS BIGINT) AS pax_franq,
       CAST(t AS BIGINT) AS pax_total,
       CASE WHEN a + b + c <> 0 THEN a / (a + b + c) END AS pagos_share,
       CASE WHEN a + b + c <> 0 THEN b / (a + b + c) END AS pases_share,
       CASE WHEN a + b + c <> 0 THEN c / (a + b + c) END AS franq_share,
       CAST(t - (a + b + c) AS BIGINT) AS total_gap
FROM sums"""

SLOT_COMPLETENESS = f"""WITH {CLEAN_CTE},
days AS (SELECT fecha, linea, estacion, count(DISTINCT desde) AS present, sum(pax_total) AS pax_total FROM clean GROUP BY 1, 2, 3)
SELECT fecha, linea, estacion, CAST(present AS INT) AS slots_present,
       CAST(CASE WHEN isodow(fecha) <= 5 THEN 73 WHEN isodow(fecha) = 6 THEN 74 ELSE 60 END AS INT) AS slots_expected,
       present / CASE WHEN isodow(fecha) <= 5 THEN 73 WHEN isodow(fecha) = 6 THEN 74 ELSE 60 END AS completeness,
       CAST(pax_total AS BIGINT) AS pax_total
FROM days"""

DATE_COVERAGE_GAPS = f"""WITH {CLEAN_CTE},
spans AS (SELECT linea, min(fecha) AS lo, max(fecha) AS hi FROM clean GROUP BY linea),
calendar AS (SELECT linea, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fecha FROM spans)
SELECT c.linea, c.fecha, CAST(isodow(c.fecha) AS INT) AS weekday
FROM calendar c WHERE NOT EXISTS (SELECT 1 FROM clean k WHERE k.linea = c.linea AND k.fecha = c.fecha)"""

MONTHLY_LINE_TREND = f"""WITH {CLEAN_CTE},
monthly AS (SELECT linea, CAST(date_trunc('month', fecha) AS DATE) AS month, sum(pax_total) AS pax_total FROM clean GROUP BY 1, 2)
SELECT m.linea, m.month, CAST(m.pax_total AS BIGINT) AS pax_total, CAST(p.pax_total AS BIGINT) AS prev_total,
       CAST(m.pax_total - p.pax_total AS BIGINT) AS change,
       CASE WHEN p.pax_total <> 0 THEN (m.pax_total - p.pax_total) / p.pax_total END AS change_pct
FROM monthly m LEFT JOIN monthly p ON p.linea = m.linea AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

ROLLING_7DAY_STATION_TOTALS = f"""WITH {CLEAN_CTE},
daily AS (SELECT linea, estacion, fecha, sum(pax_total) AS daily FROM clean GROUP BY 1, 2, 3)
SELECT d.linea, d.estacion, d.fecha, CAST(d.daily AS BIGINT) AS daily, CAST(sum(w.daily) AS BIGINT) AS total_7d,
       sum(w.daily) / 7.0 AS avg_7d, CAST(count(*) AS INT) AS days_7d
FROM daily d JOIN daily w ON w.linea = d.linea AND w.estacion = d.estacion AND w.fecha BETWEEN d.fecha - 6 AND d.fecha
GROUP BY d.linea, d.estacion, d.fecha, d.daily"""

STATION_RANK_BY_MONTH = f"""WITH {CLEAN_CTE},
monthly AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, linea, estacion, sum(pax_total) AS pax_total FROM clean GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY pax_total DESC) AS INT) AS rank FROM monthly)
SELECT r.month, r.linea, r.estacion, CAST(r.pax_total AS BIGINT) AS pax_total, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.linea = r.linea AND p.estacion = r.estacion AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)"""

CUMULATIVE_RIDERSHIP_BY_LINE = f"""WITH {CLEAN_CTE},
daily AS (SELECT linea, fecha, sum(pax_total) AS daily FROM clean GROUP BY 1, 2)
SELECT linea, fecha, CAST(daily AS BIGINT) AS daily,
       CAST(sum(daily) OVER (PARTITION BY linea ORDER BY fecha) AS BIGINT) AS running_total,
       CAST(row_number() OVER (PARTITION BY linea ORDER BY fecha) AS INT) AS day_number
FROM daily"""

STATION_SHARE_OF_LINE = f"""WITH {CLEAN_CTE},
totals AS (SELECT linea, estacion, sum(pax_total) AS pax_total FROM clean GROUP BY 1, 2)
SELECT linea, estacion, CAST(pax_total AS BIGINT) AS pax_total,
       CAST(sum(pax_total) OVER (PARTITION BY linea) AS BIGINT) AS line_total,
       CASE WHEN sum(pax_total) OVER (PARTITION BY linea) <> 0 THEN pax_total / sum(pax_total) OVER (PARTITION BY linea) END AS share,
       CAST(rank() OVER (PARTITION BY linea ORDER BY pax_total DESC) AS INT) AS rank_in_line
FROM totals"""

PEAK_HOUR_FACTOR = f"""WITH {CLEAN_CTE},
hourly AS (SELECT linea, estacion, fecha, CAST(substr(desde, 1, 2) AS INT) AS hour, sum(pax_total) AS hour_total,
                  max(pax_total) AS slot_max FROM clean GROUP BY 1, 2, 3, 4),
best AS (SELECT * FROM hourly QUALIFY row_number() OVER (PARTITION BY linea, estacion, fecha ORDER BY hour_total DESC, hour) = 1)
SELECT linea, estacion, fecha, hour AS peak_hour, CAST(hour_total AS BIGINT) AS peak_hour_total, CAST(slot_max AS BIGINT) AS peak_slot_total,
       CASE WHEN slot_max > 0 THEN hour_total / (4.0 * slot_max) END AS phf
FROM best"""

DAILY_NETWORK_TOTALS = f"""WITH {CLEAN_CTE}
SELECT fecha, CAST(isodow(fecha) AS INT) AS weekday, CAST(count(DISTINCT (linea, estacion)) AS BIGINT) AS stations,
       CAST(count(*) AS BIGINT) AS slot_rows, CAST(sum(pax_pagos) AS BIGINT) AS pax_pagos,
       CAST(sum(pax_pases_pagos) AS BIGINT) AS pax_pases_pagos, CAST(sum(pax_franq) AS BIGINT) AS pax_franq,
       CAST(sum(pax_total) AS BIGINT) AS pax_total
FROM clean GROUP BY fecha"""

BUSIEST_DAY_PER_STATION = f"""WITH {CLEAN_CTE},
daily AS (SELECT linea, estacion, fecha, sum(pax_total) AS daily FROM clean GROUP BY 1, 2, 3),
stats AS (SELECT linea, estacion, count(*) AS days, sum(daily) / count(*) AS avg_daily FROM daily GROUP BY 1, 2),
best AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY linea, estacion ORDER BY daily DESC, fecha) = 1)
SELECT b.linea, b.estacion, b.fecha AS best_date, CAST(b.daily AS BIGINT) AS best_total, CAST(s.days AS BIGINT) AS days,
       CAST(s.avg_daily AS DOUBLE) AS avg_daily, CASE WHEN s.avg_daily <> 0 THEN b.daily / s.avg_daily END AS ratio
FROM best b JOIN stats s USING (linea, estacion)"""

STATION_FIRST_LAST_SEEN = f"""WITH {CLEAN_CTE}
SELECT linea, estacion, min(fecha) AS first_date, max(fecha) AS last_date, CAST(count(DISTINCT fecha) AS BIGINT) AS active_days,
       CAST(date_diff('day', min(fecha), max(fecha)) + 1 AS INT) AS span_days,
       count(DISTINCT fecha) / (date_diff('day', min(fecha), max(fecha)) + 1) AS coverage,
       CAST(sum(pax_total) AS BIGINT) AS pax_total
FROM clean GROUP BY linea, estacion"""

NEGATIVE_COUNT_ROWS = f"""WITH {CLEAN_CTE}
SELECT *, CAST(CAST(pax_pagos < 0 AS INT) + CAST(pax_pases_pagos < 0 AS INT) + CAST(pax_franq < 0 AS INT)
               + CAST(pax_total < 0 AS INT) AS INT) AS negative_fields
FROM clean WHERE pax_pagos < 0 OR pax_pases_pagos < 0 OR pax_franq < 0 OR pax_total < 0"""

LOAD_QUARANTINE_ROWS = f"""WITH {CLEAN_CTE}
SELECT *, CASE WHEN length(linea) > 10 AND length(estacion) > 100 THEN 'both' WHEN length(linea) > 10 THEN 'linea' ELSE 'estacion' END AS reason
FROM clean WHERE length(linea) > 10 OR length(estacion) > 100"""

FACT_RECONCILIATION = f"""WITH {CLEAN_CTE},
c AS (SELECT fecha, count(*) AS n, sum(pax_total) AS t FROM clean GROUP BY fecha),
s AS (SELECT t.fecha, count(*) AS n, sum(r.pax_total) AS t FROM wh_registros r JOIN wh_tiempo t USING (id_tiempo) GROUP BY t.fecha)
SELECT coalesce(c.fecha, s.fecha) AS fecha, CAST(coalesce(c.n, 0) AS BIGINT) AS clean_rows, CAST(coalesce(c.t, 0) AS BIGINT) AS clean_total,
       CAST(coalesce(s.n, 0) AS BIGINT) AS stored_rows, CAST(coalesce(s.t, 0) AS BIGINT) AS stored_total,
       CAST(coalesce(c.t, 0) - coalesce(s.t, 0) AS BIGINT) AS difference
FROM c FULL OUTER JOIN s ON c.fecha = s.fecha"""

PENDING_CORRECTIONS = f"""WITH {CLEAN_CTE}
SELECT k.fecha, k.desde, k.hasta, k.linea, k.estacion, r.id_registro,
       r.pax_pagos AS stored_pagos, r.pax_pases_pagos AS stored_pases_pagos, r.pax_franq AS stored_franq, r.pax_total AS stored_total,
       k.pax_pagos AS batch_pagos, k.pax_pases_pagos AS batch_pases_pagos, k.pax_franq AS batch_franq, k.pax_total AS batch_total
FROM clean k
JOIN wh_tiempo t ON t.fecha = k.fecha
JOIN wh_turno s ON s.desde = k.desde AND s.hasta = k.hasta
JOIN wh_estacion e ON e.linea_subte = k.linea AND e.nombre_estacion = k.estacion
JOIN wh_registros r ON r.id_tiempo = t.id_tiempo AND r.id_turno = s.id_turno AND r.id_estacion = e.id_estacion
WHERE r.pax_pagos IS DISTINCT FROM k.pax_pagos OR r.pax_pases_pagos IS DISTINCT FROM k.pax_pases_pagos
   OR r.pax_franq IS DISTINCT FROM k.pax_franq OR r.pax_total IS DISTINCT FROM k.pax_total"""

DUPLICATE_DELIVERIES = f"""SELECT FECHA, DESDE, HASTA, LINEA, MOLINETE, ESTACION, pax_pagos, pax_pases_pagos, pax_franq, pax_TOTAL,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST((count(*) - 1) * any_value({_count('pax_TOTAL')}) AS BIGINT) AS surplus_total
FROM turnstile_counts
GROUP BY FECHA, DESDE, HASTA, LINEA, MOLINETE, ESTACION, pax_pagos, pax_pases_pagos, pax_franq, pax_TOTAL
HAVING count(*) > 1"""

COUNT_TOTAL_MISMATCH = f"""WITH parsed AS (
  SELECT source_file, {_count('pax_pagos')} AS a, {_count('pax_pases_pagos')} AS b, {_count('pax_franq')} AS c,
         {_count('pax_TOTAL')} AS t FROM turnstile_counts),
checked AS (SELECT *, (a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND t IS NOT NULL) AS ok FROM parsed)
SELECT source_file, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE ok AND t <> a + b + c) AS BIGINT) AS mismatched_rows,
       CAST(coalesce(sum(t - (a + b + c)) FILTER (WHERE ok AND t <> a + b + c), 0) AS BIGINT) AS net_difference,
       CAST(count(*) FILTER (WHERE ok AND least(a, b, c, t) < 0) AS BIGINT) AS negative_rows
FROM checked GROUP BY source_file"""

LATE_ARRIVALS = f"""WITH dated AS (
  SELECT source_file, received_at, {_date('FECHA')} AS fecha FROM turnstile_counts),
lag AS (SELECT *, date_diff('day', fecha, CAST(received_at AS DATE)) AS days_late FROM dated)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(fecha) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE days_late > 40) AS BIGINT) AS late_rows, CAST(max(days_late) AS INT) AS max_days_late,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM lag GROUP BY source_file"""

STANDARDIZED_TEXT = f"""SELECT LINEA AS linea_raw, ESTACION AS estacion_raw, {_LINE_STD} AS linea, {_STATION_STD} AS estacion,
       CAST(count(*) AS BIGINT) AS rows
FROM turnstile_counts GROUP BY LINEA, ESTACION"""

PARSED_DATES_TIMES = f"""WITH long AS (
  SELECT 'FECHA' AS column_name, FECHA AS raw_text FROM turnstile_counts
  UNION ALL SELECT 'DESDE', DESDE FROM turnstile_counts
  UNION ALL SELECT 'HASTA', HASTA FROM turnstile_counts)
SELECT column_name, raw_text,
       CASE WHEN column_name = 'FECHA' THEN strftime({_date('raw_text')}, '%Y-%m-%d') ELSE {_time('raw_text')} END AS parsed,
       CAST(count(*) AS BIGINT) AS rows
FROM long GROUP BY column_name, raw_text"""

PARSED_LOCALE_COUNTS = f"""WITH long AS (
  SELECT 'pax_pagos' AS column_name, pax_pagos AS count_text FROM turnstile_counts
  UNION ALL SELECT 'pax_pases_pagos', pax_pases_pagos FROM turnstile_counts
  UNION ALL SELECT 'pax_franq', pax_franq FROM turnstile_counts
  UNION ALL SELECT 'pax_TOTAL', pax_TOTAL FROM turnstile_counts)
SELECT column_name, count_text, {_count('count_text')} AS value, CAST(count(*) AS BIGINT) AS rows
FROM long GROUP BY column_name, count_text"""

STAR_VIEW = """SELECT r.id_registro, t.fecha, t.dia, t.mes, t.trimestre, t.semestre, t.anio, s.desde, s.hasta,
       e.linea_subte, e.nombre_estacion, e.latitud, e.longitud, r.pax_pagos, r.pax_pases_pagos, r.pax_franq, r.pax_total
FROM wh_registros r JOIN wh_tiempo t USING (id_tiempo) JOIN wh_turno s USING (id_turno) JOIN wh_estacion e USING (id_estacion)"""

STATION_VARIANTS = f"""WITH {RAW_NAMED_CTE},
spellings AS (SELECT linea, estacion, src_estacion AS estacion_raw, count(*) AS rows FROM raw_named
              WHERE linea IS NOT NULL AND estacion IS NOT NULL GROUP BY 1, 2, 3)
SELECT linea, estacion, estacion_raw, CAST(rows AS BIGINT) AS rows, rows / sum(rows) OVER (PARTITION BY linea, estacion) AS share,
       CAST(row_number() OVER (PARTITION BY linea, estacion ORDER BY rows DESC, estacion_raw) AS INT) AS spelling_rank
FROM spellings"""

_RAW_COLUMNS = ["FECHA", "DESDE", "HASTA", "LINEA", "MOLINETE", "ESTACION", "pax_pagos", "pax_pases_pagos", "pax_franq", "pax_TOTAL"]

VALUE_FREQUENCIES = (
    "WITH long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM turnstile_counts" for c in _RAW_COLUMNS)
    + """),
counted AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS FIRST) AS rank,
         count(value) OVER (PARTITION BY column_name) AS distinct_values
  FROM counted
)
SELECT column_name, CAST(rank AS INT) AS rank, value, CAST(rows AS BIGINT) AS rows, CAST(distinct_values AS BIGINT) AS distinct_values
FROM ranked WHERE rank <= 20"""
)

_TYPED_NINE = [
    ("fecha", "date"), ("desde", "string"), ("hasta", "string"), ("linea", "string"), ("estacion", "string"),
    ("pax_pagos", "bigint"), ("pax_pases_pagos", "bigint"), ("pax_franq", "bigint"), ("pax_total", "bigint"),
]

PROFILE_COLUMNS = (
    f"WITH {NORMALIZED_CTE}, long AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST({c} AS VARCHAR) AS v FROM normalized" for c, t in _TYPED_NINE
    )
    + """)
SELECT column_name, data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(v) AS BIGINT) AS null_count,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE ((20000 * (count(*) - count(v)) + count(*)) // (2 * count(*))) / 100.0 END AS DOUBLE) AS null_pct,
       CASE WHEN count(*) = count(v) THEN 'OK' ELSE 'ERROR' END AS status, CAST(count(DISTINCT v) AS BIGINT) AS distinct_count
FROM long GROUP BY column_name, data_type"""
)

TURNSTILE_ACTIVITY = f"""WITH {RAW_NAMED_CTE},
r AS (SELECT src_molinete AS MOLINETE, linea, estacion, {_date('fecha_raw')} AS fecha, n_total FROM raw_named WHERE src_molinete IS NOT NULL),
agg AS (
  SELECT MOLINETE, count(*) AS rows, count(DISTINCT fecha) AS active_days, min(fecha) AS first_date, max(fecha) AS last_date,
         coalesce(sum(n_total), 0) AS pax_total,
         count(DISTINCT CASE WHEN linea IS NOT NULL AND estacion IS NOT NULL THEN linea || chr(0) || estacion END) AS stations_seen
  FROM r GROUP BY MOLINETE
),
pairs AS (SELECT MOLINETE, linea, estacion, count(*) AS n FROM r WHERE linea IS NOT NULL AND estacion IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY MOLINETE ORDER BY n DESC, linea, estacion) = 1)
SELECT a.MOLINETE, t.linea, t.estacion, CAST(a.stations_seen AS INT) AS stations_seen, CAST(a.rows AS BIGINT) AS rows,
       CAST(a.active_days AS BIGINT) AS active_days, a.first_date, a.last_date, CAST(a.pax_total AS BIGINT) AS pax_total
FROM agg a LEFT JOIN top t ON t.MOLINETE = a.MOLINETE"""

IDLE_TURNSTILES = f"""WITH {RAW_NAMED_CTE},
r AS (SELECT src_molinete AS MOLINETE, linea, estacion, {_date('fecha_raw')} AS fecha, {_time('desde_raw')} AS desde,
             coalesce(n_total, 0) AS t FROM raw_named),
kept AS (SELECT * FROM r WHERE {_IN_HOURS} AND MOLINETE IS NOT NULL AND linea IS NOT NULL AND estacion IS NOT NULL),
per_turnstile AS (SELECT MOLINETE, fecha, linea, estacion, count(*) AS slots_reported, sum(t) AS total FROM kept GROUP BY ALL),
per_station AS (SELECT linea, estacion, fecha, sum(t) AS station_total FROM kept GROUP BY ALL)
SELECT p.MOLINETE, p.fecha, p.linea, p.estacion, CAST(p.slots_reported AS BIGINT) AS slots_reported,
       CAST(s.station_total AS BIGINT) AS station_total
FROM per_turnstile p JOIN per_station s ON s.linea = p.linea AND s.estacion = p.estacion AND s.fecha = p.fecha
WHERE p.total = 0 AND s.station_total > 0"""

ANOMALOUS_SLOT_COUNTS = f"""WITH {CLEAN_CTE},
typed AS (
  SELECT *, CASE WHEN isodow(fecha) <= 5 THEN 'weekday' WHEN isodow(fecha) = 6 THEN 'saturday' ELSE 'sunday' END AS day_type
  FROM clean
),
g AS (SELECT linea, estacion, day_type, desde, count(*) AS n, list_sort(list(pax_total)) AS vals FROM typed GROUP BY ALL),
m AS (SELECT *, vals[CAST(ceil(n / 2.0) AS BIGINT)] AS med FROM g),
d AS (SELECT *, list_sort(list_transform(vals, lambda x: abs(x - med)))[CAST(ceil(n / 2.0) AS BIGINT)] AS mad FROM m)
SELECT t.fecha, t.desde, t.hasta, t.linea, t.estacion, t.day_type, t.pax_total, CAST(d.med AS BIGINT) AS med,
       CAST(d.mad AS BIGINT) AS mad, CAST(d.n AS BIGINT) AS group_rows
FROM typed t JOIN d ON d.linea = t.linea AND d.estacion = t.estacion AND d.day_type = t.day_type AND d.desde = t.desde
WHERE d.n >= 8 AND abs(t.pax_total - d.med) > 5 * d.mad AND abs(t.pax_total - d.med) > 20"""

CLEAN_MONTH_TOTALS = f"""WITH {CLEAN_CTE}
SELECT CAST(year(fecha) AS INT) AS anio, CAST(month(fecha) AS INT) AS mes, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(pax_total) AS BIGINT) AS pax_total
FROM clean GROUP BY ALL"""

PASSENGER_BALANCE = f"""WITH audit AS ({CLEANING_AUDIT}),
raw_side AS (
  WITH {RAW_NAMED_CTE}
  SELECT count(*) AS raw_rows, coalesce(sum(coalesce(n_total, 0)), 0) AS raw_total,
         count(*) FILTER (WHERE nk) AS null_rows, coalesce(sum(coalesce(n_total, 0)) FILTER (WHERE nk), 0) AS null_total
  FROM (SELECT *, (fecha_raw IS NULL OR desde_raw IS NULL OR hasta_raw IS NULL OR linea IS NULL OR estacion IS NULL) AS nk
        FROM raw_named)
),
stages AS (
  SELECT 'raw' AS stage, raw_rows AS rows, raw_total AS pax_total FROM raw_side
  UNION ALL SELECT 'null_key', null_rows, null_total FROM raw_side
  UNION ALL SELECT reason, rows, pax_total FROM audit
)
SELECT stage, CAST(rows AS BIGINT) AS rows, CAST(pax_total AS BIGINT) AS pax_total,
       (sum(CASE WHEN stage = 'raw' THEN pax_total END) OVER ()) = (sum(CASE WHEN stage <> 'raw' THEN pax_total END) OVER ()) AS balanced
FROM stages"""

NORMALIZED_STATION_NAMES = f"""WITH spellings AS (SELECT ESTACION AS estacion_raw, count(*) AS rows FROM turnstile_counts GROUP BY 1),
std AS (SELECT estacion_raw, rows, {_STATION_STD.replace('ESTACION', 'estacion_raw')} AS standardized FROM spellings)
SELECT s.estacion_raw, s.standardized, coalesce(a.canonical, s.standardized) AS estacion,
       CASE WHEN s.standardized IS NULL THEN NULL ELSE a.canonical IS NOT NULL END AS aliased, CAST(s.rows AS BIGINT) AS rows
FROM std s LEFT JOIN station_aliases a ON a.alias = s.standardized"""

STATION_NAME_COLLISIONS = f"""WITH {CLEAN_CTE},
stations AS (SELECT linea, estacion, CAST(sum(pax_total) AS BIGINT) AS pax_total FROM clean GROUP BY linea, estacion),
folded AS (
  SELECT *, regexp_replace(regexp_replace(lower(strip_accents(estacion)), '\\s+', ' ', 'g'), '\\.\\pL$', '') AS folded
  FROM stations
)
SELECT linea, folded, estacion, CAST(count(*) OVER (PARTITION BY linea, folded) AS INT) AS members, pax_total
FROM folded QUALIFY members > 1"""

# Facts of the warehouse after loading the clean rows: stored facts joined to
# their dimensions, plus the loadable clean rows whose id triple is not stored.
LOADED_STAR_CTE = f"""{CLEAN_CTE},
batch AS (SELECT * FROM clean WHERE length(linea) <= 10 AND length(estacion) <= 100),
stored_w AS (
  SELECT t.anio, t.semestre, t.trimestre, t.mes, t.dia, s.desde, s.hasta, e.linea_subte, e.nombre_estacion,
         r.pax_pagos, r.pax_pases_pagos, r.pax_franq, r.pax_total
  FROM wh_registros r JOIN wh_tiempo t ON t.id_tiempo = r.id_tiempo JOIN wh_turno s ON s.id_turno = r.id_turno
  JOIN wh_estacion e ON e.id_estacion = r.id_estacion
),
resolved AS (
  SELECT b.*, t.id_tiempo, s.id_turno, e.id_estacion
  FROM batch b LEFT JOIN wh_tiempo t ON t.fecha = b.fecha LEFT JOIN wh_turno s ON s.desde = b.desde AND s.hasta = b.hasta
  LEFT JOIN wh_estacion e ON e.linea_subte = b.linea AND e.nombre_estacion = b.estacion
),
new_w AS (
  SELECT CAST(year(fecha) AS INT) AS anio, CASE WHEN month(fecha) <= 6 THEN 1 ELSE 2 END AS semestre,
         CAST(quarter(fecha) AS INT) AS trimestre, CAST(month(fecha) AS INT) AS mes, CAST(day(fecha) AS INT) AS dia,
         desde, hasta, linea AS linea_subte, estacion AS nombre_estacion, pax_pagos, pax_pases_pagos, pax_franq, pax_total
  FROM resolved x
  WHERE NOT EXISTS (SELECT 1 FROM wh_registros r
                    WHERE r.id_tiempo = x.id_tiempo AND r.id_turno = x.id_turno AND r.id_estacion = x.id_estacion)
),
w AS (SELECT * FROM stored_w UNION ALL SELECT * FROM new_w)"""

_W_SUMS = (
    "CAST(coalesce(sum(pax_pagos), 0) AS BIGINT) AS pax_pagos, CAST(coalesce(sum(pax_pases_pagos), 0) AS BIGINT) AS pax_pases_pagos, "
    "CAST(coalesce(sum(pax_franq), 0) AS BIGINT) AS pax_franq, CAST(coalesce(sum(pax_total), 0) AS BIGINT) AS pax_total"
)

WAREHOUSE_TOP_STATIONS = f"""WITH {LOADED_STAR_CTE},
totals AS (SELECT linea_subte, nombre_estacion, {_W_SUMS} FROM w GROUP BY linea_subte, nombre_estacion)
SELECT CAST(row_number() OVER (ORDER BY pax_total DESC, linea_subte, nombre_estacion) AS INT) AS rank,
       linea_subte, nombre_estacion, pax_pagos, pax_pases_pagos, pax_franq, pax_total
FROM totals QUALIFY rank <= 10"""

WAREHOUSE_DEMAND_BY_SLOT = f"""WITH {LOADED_STAR_CTE},
slots AS (SELECT desde, hasta, CAST(count(*) AS BIGINT) AS facts, {_W_SUMS} FROM w GROUP BY desde, hasta)
SELECT *, CASE WHEN sum(pax_total) OVER () <> 0 THEN pax_total / sum(pax_total) OVER () END AS share FROM slots"""

WAREHOUSE_LINE_COMPARISON = f"""WITH {LOADED_STAR_CTE},
lines AS (SELECT linea_subte, CAST(count(DISTINCT nombre_estacion) AS BIGINT) AS stations, {_W_SUMS} FROM w GROUP BY linea_subte)
SELECT *, CASE WHEN sum(pax_total) OVER () <> 0 THEN pax_total / sum(pax_total) OVER () END AS share,
       CAST(rank() OVER (ORDER BY pax_total DESC) AS INT) AS rank
FROM lines"""

WAREHOUSE_RIDERSHIP_OVER_TIME = f"""WITH {LOADED_STAR_CTE}
SELECT CASE grouping(anio, semestre, trimestre, mes, dia) WHEN 31 THEN 'all' WHEN 15 THEN 'year' WHEN 7 THEN 'half'
            WHEN 3 THEN 'quarter' WHEN 1 THEN 'month' ELSE 'day' END AS level,
       CAST(anio AS INT) AS anio, CAST(semestre AS INT) AS semestre, CAST(trimestre AS INT) AS trimestre,
       CAST(mes AS INT) AS mes, CAST(dia AS INT) AS dia, CAST(count(*) AS BIGINT) AS facts, {_W_SUMS}
FROM w GROUP BY ROLLUP (anio, semestre, trimestre, mes, dia)"""

WAREHOUSE_STATION_MAP_POINTS = f"""WITH {LOADED_STAR_CTE},
stations AS (
  SELECT linea_subte, nombre_estacion, latitud, longitud FROM wh_estacion
  UNION ALL
  SELECT DISTINCT linea, estacion, CAST(NULL AS DECIMAL(9, 6)), CAST(NULL AS DECIMAL(9, 6)) FROM resolved WHERE id_estacion IS NULL
),
per_station AS (SELECT linea_subte, nombre_estacion, count(*) AS facts, sum(pax_total) AS pax_total FROM w GROUP BY ALL)
SELECT s.linea_subte, s.nombre_estacion, s.latitud, s.longitud, CAST(coalesce(p.facts, 0) AS BIGINT) AS facts,
       CAST(coalesce(p.pax_total, 0) AS BIGINT) AS pax_total
FROM stations s LEFT JOIN per_station p ON p.linea_subte = s.linea_subte AND p.nombre_estacion = s.nombre_estacion"""

COORDINATE_ISSUES = f"""WITH {CLEAN_CTE},
known AS (SELECT linea_subte AS linea, nombre_estacion AS estacion FROM wh_estacion
          UNION SELECT linea, estacion FROM clean),
positions AS (SELECT linea, estacion, count(*) AS positions
              FROM (SELECT DISTINCT linea, estacion, latitud, longitud FROM station_coordinates) GROUP BY 1, 2)
SELECT p.linea, p.estacion, CAST(p.positions AS INT) AS positions, k.linea IS NOT NULL AS matched
FROM positions p LEFT JOIN known k ON p.linea = k.linea AND p.estacion = k.estacion
WHERE k.linea IS NULL OR p.positions > 1"""

# Rows later than 40 days behind the latest slot of all earlier deliveries.
LATE_WINDOW_DROPS = f"""WITH timed AS (
  SELECT received_at, {_LINE_STD} AS linea, {_date('FECHA')} AS fecha, {_date('FECHA')} + CAST({_time('DESDE')} AS TIME) AS slot FROM turnstile_counts
),
watermarks AS (
  SELECT received_at, max(max(slot)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 40 DAY AS watermark
  FROM timed GROUP BY received_at
)
SELECT CAST(fecha AS TIMESTAMP) AS window_start, fecha + INTERVAL 1 DAY AS window_end, linea, count(*) AS dropped_rows
FROM timed JOIN watermarks USING (received_at) WHERE slot IS NOT NULL AND fecha + INTERVAL 1 DAY <= watermark GROUP BY ALL"""

# The state of every slot at every delivery that touched it, taken afresh from the latest delivery of each turnstile.
STATION_SLOT_HISTORY = f"""WITH {RAW_NAMED_CTE.replace("r.source_file,", "r.source_file, r.received_at,")},
typed AS (
  SELECT DISTINCT {_date('fecha_raw')} AS fecha, {_time('desde_raw')} AS desde, {_time('hasta_raw')} AS hasta, linea, estacion,
         src_molinete AS m, received_at AS t, n_pagos, n_pases, n_franq, n_total
  FROM raw_named
),
deliveries AS (
  SELECT fecha, desde, hasta, linea, estacion, m, t, coalesce(sum(n_pagos), 0) AS a, coalesce(sum(n_pases), 0) AS b,
         coalesce(sum(n_franq), 0) AS c, coalesce(sum(n_total), 0) AS d
  FROM typed WHERE fecha IS NOT NULL AND desde IS NOT NULL AND hasta IS NOT NULL AND linea IS NOT NULL AND estacion IS NOT NULL GROUP BY ALL
),
moments AS (SELECT DISTINCT fecha, desde, hasta, linea, estacion, t AS moment FROM deliveries),
current AS (
  SELECT x.*, m, a, b, c, d FROM moments x JOIN deliveries y USING (fecha, desde, hasta, linea, estacion) WHERE y.t <= x.moment
  QUALIFY row_number() OVER (PARTITION BY fecha, desde, hasta, linea, estacion, x.moment, m ORDER BY y.t DESC) = 1
),
states AS (
  SELECT fecha, desde, hasta, linea, estacion, moment, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d FROM current GROUP BY ALL
),
changes AS (
  SELECT * FROM states
  QUALIFY (a, b, c, d) IS DISTINCT FROM lag((a, b, c, d)) OVER (PARTITION BY fecha, desde, hasta, linea, estacion ORDER BY moment)
)
SELECT fecha, desde, hasta, linea, estacion, moment AS valid_from, lead(moment) OVER w AS valid_to, CAST(row_number() OVER w AS INT) AS version,
       CAST(a AS BIGINT) AS pax_pagos, CAST(b AS BIGINT) AS pax_pases_pagos, CAST(c AS BIGINT) AS pax_franq, CAST(d AS BIGINT) AS pax_total
FROM changes WINDOW w AS (PARTITION BY fecha, desde, hasta, linea, estacion ORDER BY moment)"""

UNCOUNTED_RIDERS = f"""WITH {RAW_NAMED_CTE.replace("turnstile_counts", "turnstile_readings")},
r AS (SELECT src_molinete AS m, linea, estacion, {_date('fecha_raw')} AS fecha, {_time('desde_raw')} AS desde, coalesce(n_total, 0) AS t FROM raw_named),
kept AS (SELECT * FROM r WHERE {_IN_HOURS} AND m IS NOT NULL AND linea IS NOT NULL AND estacion IS NOT NULL),
days AS (
  SELECT m, linea, estacion, fecha, greatest(isodow(fecha), 5) AS kind, sum(t) AS total, sum(sum(t)) OVER (PARTITION BY linea, estacion, fecha) > 0 AS served
  FROM kept GROUP BY m, linea, estacion, fecha
),
filled AS (
  SELECT *, served AND total = 0 AS idle,
         avg(total) FILTER (served AND total <> 0) OVER (PARTITION BY m, linea, estacion, kind) AS usual
  FROM days
),
months AS (
  SELECT linea, estacion, CAST(date_trunc('month', fecha) AS DATE) AS month, CAST(sum(total) AS BIGINT) AS counted, count(*) FILTER (idle) AS idle_days,
         count(*) FILTER (idle AND usual IS NULL) AS unestimated_days, coalesce(sum(usual) FILTER (idle), 0) AS uncounted
  FROM filled GROUP BY ALL
)
SELECT *, counted + uncounted AS corrected FROM months"""

MERGED_STATION_FACTS = f"""WITH {LOADED_STAR_CTE},
names AS (SELECT linea_subte, nombre_estacion FROM w UNION SELECT linea_subte, nombre_estacion FROM wh_estacion),
folded AS (
  SELECT n.*, e.id_estacion, regexp_replace(regexp_replace(lower(strip_accents(n.nombre_estacion)), '\\s+', ' ', 'g'), '\\.\\pL$', '') AS folded
  FROM names n LEFT JOIN wh_estacion e USING (linea_subte, nombre_estacion)
),
groups AS (
  SELECT linea_subte, nombre_estacion AS spelling, first_value(nombre_estacion) OVER g AS kept
  FROM folded WINDOW g AS (PARTITION BY linea_subte, folded ORDER BY id_estacion NULLS LAST, nombre_estacion)
  QUALIFY count(*) OVER (PARTITION BY linea_subte, folded) > 1
)
SELECT g.linea_subte, g.kept AS nombre_estacion, make_date(anio, mes, dia) AS fecha, desde, hasta, {_W_SUMS}, count(*) AS merged_facts
FROM w JOIN groups g ON g.linea_subte = w.linea_subte AND g.spelling = w.nombre_estacion GROUP BY ALL"""

LINE_LOAD_FACTORS = f"""WITH {LOADED_STAR_CTE},
slots AS (SELECT linea_subte, make_date(anio, mes, dia) AS fecha, desde, sum(pax_total) AS riders FROM w GROUP BY ALL),
dated AS (
  SELECT s.*, coalesce(
    (SELECT arg_max(tipo_dia, publicado) FROM holidays h WHERE h.fecha = s.fecha AND h.linea = s.linea_subte),
    (SELECT arg_max(tipo_dia, publicado) FROM holidays h WHERE h.fecha = s.fecha AND h.linea = 'RED'),
    CASE isodow(fecha) WHEN 6 THEN 'sabado' WHEN 7 THEN 'domingo' ELSE 'habil' END) AS tipo_dia,
    (SELECT max(vigente_desde) FROM line_capacity c WHERE c.linea = s.linea_subte AND c.vigente_desde <= s.fecha) AS version
  FROM slots s
),
offered AS (
  SELECT d.*, CASE WHEN trenes * coches * plazas_coche > 0 THEN CAST(trenes * coches * plazas_coche AS BIGINT) END AS p
  FROM dated d LEFT JOIN line_capacity c ON c.linea = d.linea_subte AND c.vigente_desde = d.version AND c.tipo_dia = d.tipo_dia AND c.desde = d.desde
)
SELECT linea_subte, tipo_dia, desde, count(p) AS days, CAST(coalesce(sum(riders) FILTER (p IS NOT NULL), 0) AS BIGINT) AS pax_total,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS places, sum(riders) FILTER (p IS NOT NULL) / sum(p) AS load_factor, max(riders / p) AS peak_load_factor,
       CAST(coalesce(sum(riders) FILTER (p IS NULL), 0) AS BIGINT) AS pax_uncovered
FROM offered GROUP BY ALL"""
