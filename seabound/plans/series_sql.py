"""DuckDB SQL stating what some per-series jobs return, over the same input tables as views.

Each constant is a complete query, used as an independent check of the
Spark job of the same name. The measurement columns are those of the sample
table the library is run on: ten scalar columns and two current-profile
arrays.
"""

SCALAR_COLUMNS = (
    "sea_water_temperature",
    "sea_water_electrical_conductivity",
    "sea_water_practical_salinity",
    "sea_water_pressure",
    "int_ctd_pressure",
    "corrected_dissolved_oxygen",
    "fluorometric_chlorophyll_a",
    "optical_backscatter",
    "pco2_seawater",
    "nitrate_concentration",
)
ARRAY_COLUMNS = ("eastward_seawater_velocity", "northward_seawater_velocity")


def _unpivot() -> str:
    scalars = [
        f"SELECT sample_id, ref_des, time, '{c}' AS parameter, CAST(NULL AS INTEGER) AS depth_idx, "
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS value FROM sensor_samples"
        for c in SCALAR_COLUMNS
    ]
    arrays = [
        f"SELECT sample_id, ref_des, time, '{c}' AS parameter, CAST(i - 1 AS INTEGER) AS depth_idx, "
        f"CASE WHEN isnan({c}[i]) THEN NULL ELSE {c}[i] END AS value "
        f"FROM (SELECT *, unnest(generate_series(1, len({c}))) AS i FROM sensor_samples WHERE len({c}) > 0)"
        for c in ARRAY_COLUMNS
    ]
    return "\n    UNION ALL ".join(scalars + arrays)


# Long observations of catalogued variables, and each variable's class limits
# (first class in table order whose alias list names it).
LONG_CTE = f"""
WITH catalogued AS (
    SELECT ref_des, trim(v) AS parameter
    FROM (SELECT ref_des, unnest(regexp_extract_all(variables, '''([^'']*)''', 1)) AS v FROM instrument_catalog)
),
wide_long AS (
    {_unpivot()}
),
long AS (
    SELECT w.* FROM wide_long w JOIN catalogued c ON w.ref_des = c.ref_des AND w.parameter = c.parameter
),
classes AS (
    SELECT data_parameter, row_number() OVER () - 1 AS class_order,
           CAST(trim(string_split(trim(limits, '[] '), ',')[1]) AS DOUBLE) AS limit_lo,
           CAST(trim(string_split(trim(limits, '[] '), ',')[2]) AS DOUBLE) AS limit_hi,
           variables
    FROM parameter_classes
),
aliases AS (
    SELECT data_parameter, class_order, limit_lo, limit_hi,
           trim(unnest(regexp_extract_all(variables, '''([^'']*)''', 1))) AS alias
    FROM classes
),
limits AS (
    SELECT c.ref_des, c.parameter, arg_min(a.limit_lo, a.class_order) AS limit_lo,
           arg_min(a.limit_hi, a.class_order) AS limit_hi
    FROM catalogued c JOIN aliases a ON a.alias = c.parameter
    GROUP BY c.ref_des, c.parameter
),
inlimit AS (
    SELECT l.ref_des, l.parameter, l.time,
           CASE WHEN l.value > m.limit_lo AND l.value < m.limit_hi THEN l.value END AS v
    FROM long l JOIN limits m ON l.ref_des = m.ref_des AND l.parameter = m.parameter
)
"""

SERIES_COUNTS_SQL = (
    LONG_CTE
    + """
SELECT ref_des, parameter, count(*) AS n_rows,
       count(*) FILTER (WHERE time IS NOT NULL AND value IS NOT NULL) AS n_valid,
       min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (WHERE time IS NOT NULL AND value IS NOT NULL) = 0 AS empty
FROM long GROUP BY ref_des, parameter
"""
)

SIGMA_RANGE_SQL = (
    LONG_CTE
    + """
SELECT ref_des, parameter, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS std,
       avg(v) - 3 * stddev_pop(v) AS lower, avg(v) + 3 * stddev_pop(v) AS upper
FROM inlimit GROUP BY ref_des, parameter
"""
)

PERCENTILE_RANGE_SQL = (
    LONG_CTE
    + """
SELECT ref_des, parameter, count(v) AS n,
       quantile_cont(v, 0.0015) AS p_lo, quantile_cont(v, 0.9985) AS p_hi
FROM inlimit GROUP BY ref_des, parameter
"""
)

COMPLETE_MONTHS_SQL = (
    LONG_CTE
    + """,
usable AS (SELECT * FROM long WHERE time IS NOT NULL AND value IS NOT NULL),
series AS (SELECT DISTINCT ref_des, parameter FROM usable),
months AS (SELECT unnest(generate_series(1, 12)) AS month),
stats AS (
    SELECT ref_des, parameter, CAST(month(time) AS INTEGER) AS month, count(*) AS n, avg(value) AS mean
    FROM usable GROUP BY ALL
)
SELECT s.ref_des, s.parameter, CAST(m.month AS INTEGER) AS month, coalesce(t.n, 0) AS n, t.mean
FROM series s CROSS JOIN months m
LEFT JOIN stats t ON t.ref_des = s.ref_des AND t.parameter = s.parameter AND t.month = m.month
"""
)

ORACLES = {
    "series_counts": SERIES_COUNTS_SQL,
    "sigma_range": SIGMA_RANGE_SQL,
    "percentile_range": PERCENTILE_RANGE_SQL,
    "complete_months": COMPLETE_MONTHS_SQL,
}
