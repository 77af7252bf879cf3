"""DuckDB SQL stating what the reports return, used to test them.

Each constant is a standalone query over the raw tables registered as
views under their own names (``ny_fire_incidents``, ``sf_fire_calls``,
``ny_traffic_counts``, ``ny_firehouses``, ``sf_fire_stations``). The SQL is
written independently of the Spark plans, directly from each report's
definition, so that agreement is evidence of correctness.
"""

from __future__ import annotations

from sirenstat import profiles


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _parse(col: str, city: str) -> str:
    """Strict two-digit 12-hour parse of a time text; NULL otherwise."""
    if city == "ny":
        rx, fmt = r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M", "%m/%d/%Y %I:%M:%S %p"
    else:
        rx, fmt = r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M", "%Y/%m/%d %I:%M:%S %p"
    return f"(CASE WHEN regexp_full_match({col}, '{rx}') THEN try_strptime({col}, '{fmt}') END)"


BOROUGHS = _quoted(profiles.NY_BOROUGH_LABELS)
CRITICAL = _quoted(profiles.CRITICAL_ALARM_LABELS)
RECOGNISED = _quoted(profiles.RECOGNISED_ALARM_LABELS)
ALARM_GROUP = (
    f"CASE WHEN highest_level_desc IN ({_quoted(profiles.INITIAL_ALARM_LABELS)}) THEN 'Initial Alarm' "
    f"WHEN highest_level_desc IN ({_quoted(profiles.STANDARD_ALARM_LABELS)}) THEN 'Standard Alarm' "
    f"WHEN highest_level_desc IN ({CRITICAL}) THEN 'Critical Alarm' ELSE 'Unclassified Alarm' END"
)

_DURATIONS = """date_diff('second', alarm_ts, arrival_ts) AS response_s,
    date_diff('second', arrival_ts, close_ts) AS handling_s,
    date_diff('second', alarm_ts, close_ts) AS total_s,
    CAST(year(alarm_ts) AS INTEGER) AS year"""

# New York rows with parsed times and durations.
NY_TIMES_CTE = f"""ny_t AS (
  SELECT *, {_DURATIONS} FROM (
    SELECT *, {_parse('incident_date_time', 'ny')} AS alarm_ts,
      {_parse('arrival_date_time', 'ny')} AS arrival_ts,
      {_parse('last_unit_cleared_date_time', 'ny')} AS close_ts
    FROM ny_fire_incidents))"""

# San Francisco rows with parsed times and durations.
SF_TIMES_CTE = f"""sf_t AS (
  SELECT *, {_DURATIONS} FROM (
    SELECT *, {_parse('alarm_dttm', 'sf')} AS alarm_ts,
      {_parse('arrival_dttm', 'sf')} AS arrival_ts,
      {_parse('close_dttm', 'sf')} AS close_ts
    FROM sf_fire_calls))"""


def _fenced(source: str, column: str, name: str) -> str:
    return f"""{name}_f AS (
  SELECT quantile_disc({column}, 0.25) AS q1, quantile_disc({column}, 0.75) AS q3 FROM {source}),
{name} AS (
  SELECT s.* FROM {source} s, {name}_f f
  WHERE s.{column} BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1))"""


# New York borough-study population: pre-trim rows, then the response trim.
NY_CLEAN_CTE = f"""{NY_TIMES_CTE},
ny_pre AS (
  SELECT *, regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough, {ALARM_GROUP} AS alarm_group
  FROM ny_t
  WHERE borough_desc IN ({BOROUGHS}) AND im_incident_key IS NOT NULL AND incident_type_desc IS NOT NULL
    AND incident_date_time IS NOT NULL AND arrival_date_time IS NOT NULL
    AND last_unit_cleared_date_time IS NOT NULL AND highest_level_desc IS NOT NULL
    AND year BETWEEN 2013 AND 2023 AND response_s IS NOT NULL),
{_fenced('ny_pre', 'response_s', 'ny_clean')}"""

# San Francisco ZIP-study population: positive durations, two sequential trims.
SF_TRIMMED_CTE = f"""{SF_TIMES_CTE},
sf_pos AS (SELECT * FROM sf_t WHERE response_s > 0 AND handling_s > 0),
{_fenced('sf_pos', 'response_s', 'sf_trim1')},
{_fenced('sf_trim1', 'handling_s', 'sf_trim2')}"""

# New York rows under the same positive-duration, sequential-trim policy.
NY_TRIMMED_CTE = f"""{NY_TIMES_CTE},
ny_pos AS (SELECT * FROM ny_t WHERE response_s > 0 AND handling_s > 0),
{_fenced('ny_pos', 'response_s', 'ny_trim1')},
{_fenced('ny_trim1', 'handling_s', 'ny_trim2')}"""

TRAFFIC_YEARLY_CTE = """traffic_y AS (
  SELECT boro AS borough, yr AS year, CAST(sum(vol) AS BIGINT) AS traffic_volume
  FROM ny_traffic_counts WHERE yr BETWEEN 2013 AND 2023 GROUP BY boro, yr)"""

_ZIP_STATS = """avg(response_s) AS mean_response_s, stddev_samp(response_s) AS stddev_response_s,
    avg(handling_s) AS mean_handling_s, stddev_samp(handling_s) AS stddev_handling_s"""

NY_STATIONS_CTE = """ny_st AS (
  SELECT postcode AS zip_code, count(postcode) AS station_count,
    avg(longitude) AS longitude, avg(latitude) AS latitude
  FROM ny_firehouses GROUP BY postcode)"""

SF_STATIONS_CTE = """sf_st AS (
  SELECT CAST(zipcode AS VARCHAR) AS zip_code, count(*) AS station_count
  FROM sf_fire_stations GROUP BY zipcode)"""

ZIP_OUT = """coalesce(s.zip_code, t.zip_code) AS zip_code, mean_response_s, stddev_response_s,
  mean_handling_s, stddev_handling_s, incident_count, station_count"""

NY_ZIP_UNTRIMMED_CTE = f"""{NY_TIMES_CTE}, {NY_STATIONS_CTE},
ny_zs AS (
  SELECT zip_code, {_ZIP_STATS}, count(im_incident_key) AS incident_count
  FROM ny_t WHERE zip_code IS NOT NULL AND response_s IS NOT NULL AND handling_s IS NOT NULL
  GROUP BY zip_code HAVING count(im_incident_key) >= 1000),
ny_zip AS (
  SELECT {ZIP_OUT}, t.longitude, t.latitude
  FROM ny_zs s FULL OUTER JOIN ny_st t ON s.zip_code = t.zip_code)"""

SF_ZIP_TRIMMED_CTE = f"""{SF_TRIMMED_CTE}, {SF_STATIONS_CTE},
sf_zs AS (
  SELECT zipcode AS zip_code, {_ZIP_STATS}, count(*) AS incident_count,
    avg(longitude) AS longitude, avg(latitude) AS latitude
  FROM sf_trim2 WHERE zipcode IS NOT NULL GROUP BY zipcode HAVING count(*) > 1000),
sf_zip AS (
  SELECT {ZIP_OUT}, s.longitude, s.latitude
  FROM sf_zs s FULL OUTER JOIN sf_st t ON s.zip_code = t.zip_code)"""

CROSS_CITY_CTE = f"""{NY_ZIP_UNTRIMMED_CTE}, {SF_ZIP_TRIMMED_CTE},
stacked AS (
  SELECT 'New York' AS city, * FROM ny_zip
  UNION ALL SELECT 'San Francisco' AS city, * FROM sf_zip),
mappable AS (
  SELECT * FROM stacked WHERE longitude IS NOT NULL AND NOT isnan(longitude)
    AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND mean_response_s IS NOT NULL AND NOT isnan(mean_response_s) AND incident_count IS NOT NULL)"""

ZIP_COLS = ("zip_code, mean_response_s, stddev_response_s, mean_handling_s, stddev_handling_s, "
            "incident_count, station_count")

# ------------------------------------------------------------------ borough
BOROUGH_RESPONSE_REPORT_SQL = f"""WITH {NY_CLEAN_CTE},
st AS (SELECT borough AS b, count(*) AS station_count FROM ny_firehouses GROUP BY borough)
SELECT borough, avg(response_s) AS mean_response_s, stddev_samp(response_s) AS stddev_response_s,
  any_value(station_count) AS station_count
FROM ny_clean LEFT JOIN st ON borough = b GROUP BY borough ORDER BY borough"""

YEARLY_ALARM_TREND_SQL = f"""WITH {NY_CLEAN_CTE}
SELECT year,
  avg(response_s) FILTER (WHERE alarm_group = 'Initial Alarm') AS initial_mean_s,
  stddev_samp(response_s) FILTER (WHERE alarm_group = 'Initial Alarm') AS initial_stddev_s,
  avg(response_s) FILTER (WHERE alarm_group = 'Standard Alarm') AS standard_mean_s,
  stddev_samp(response_s) FILTER (WHERE alarm_group = 'Standard Alarm') AS standard_stddev_s,
  avg(response_s) FILTER (WHERE alarm_group = 'Critical Alarm') AS critical_mean_s,
  stddev_samp(response_s) FILTER (WHERE alarm_group = 'Critical Alarm') AS critical_stddev_s
FROM ny_clean GROUP BY year ORDER BY year"""

BOROUGH_YEAR_TRAFFIC_SQL = f"""WITH {TRAFFIC_YEARLY_CTE} SELECT * FROM traffic_y"""

BOROUGH_YEAR_ALARM_TRAFFIC_SQL = f"""WITH {NY_CLEAN_CTE}, {TRAFFIC_YEARLY_CTE},
p AS (
  SELECT borough, year,
    avg(response_s) FILTER (WHERE alarm_group = 'Initial Alarm') AS initial_mean_s,
    stddev_samp(response_s) FILTER (WHERE alarm_group = 'Initial Alarm') AS initial_stddev_s,
    avg(response_s) FILTER (WHERE alarm_group = 'Standard Alarm') AS standard_mean_s,
    stddev_samp(response_s) FILTER (WHERE alarm_group = 'Standard Alarm') AS standard_stddev_s,
    avg(response_s) FILTER (WHERE alarm_group = 'Critical Alarm') AS critical_mean_s,
    stddev_samp(response_s) FILTER (WHERE alarm_group = 'Critical Alarm') AS critical_stddev_s
  FROM ny_clean GROUP BY borough, year)
SELECT p.*, t.traffic_volume FROM p LEFT JOIN traffic_y t USING (borough, year)"""

BOROUGH_REPORTS_RUN_SQL = f"""WITH {NY_CLEAN_CTE}, {TRAFFIC_YEARLY_CTE}
SELECT 'borough_response' AS report, count(DISTINCT borough) AS row_count FROM ny_clean
UNION ALL SELECT 'borough_year_traffic', count(*) FROM traffic_y
UNION ALL SELECT 'yearly_alarm_trend', count(DISTINCT year) FROM ny_clean"""

RESPONSE_FENCES_SQL = f"""WITH {NY_CLEAN_CTE}
SELECT count(response_s) AS n, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3,
  CAST(q3 - q1 AS DOUBLE) AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM ny_clean) AS kept
FROM ny_pre, ny_clean_f GROUP BY q1, q3"""

BOROUGH_ALARM_STATS_SQL = f"""WITH {NY_CLEAN_CTE}
SELECT borough, alarm_group, count(*) AS incidents, avg(response_s) AS mean_response_s,
  stddev_samp(response_s) AS stddev_response_s FROM ny_clean GROUP BY borough, alarm_group"""

BOROUGH_TOTAL_TIME_STATS_SQL = f"""WITH {NY_CLEAN_CTE}
SELECT borough, count(*) AS incidents, count(close_ts) AS closed,
  avg(handling_s) AS mean_handling_s, stddev_samp(handling_s) AS stddev_handling_s,
  avg(total_s) AS mean_total_s, stddev_samp(total_s) AS stddev_total_s
FROM ny_clean GROUP BY borough"""

ALARM_GROUP_HANDLING_STATS_SQL = f"""WITH {NY_CLEAN_CTE}
SELECT alarm_group, year, count(*) AS incidents, avg(handling_s) AS mean_handling_s,
  stddev_samp(handling_s) AS stddev_handling_s, max(handling_s) AS max_handling_s
FROM ny_clean WHERE close_ts IS NOT NULL GROUP BY alarm_group, year"""

BOROUGH_MONTHLY_RESPONSE_SQL = f"""WITH {NY_CLEAN_CTE}
SELECT borough, CAST(date_trunc('month', alarm_ts) AS DATE) AS month, count(*) AS incidents,
  avg(response_s) AS mean_response_s, stddev_samp(response_s) AS stddev_response_s
FROM ny_clean GROUP BY ALL"""

HOURLY_RESPONSE_PROFILE_SQL = f"""WITH {NY_CLEAN_CTE}
SELECT borough, CAST(hour(alarm_ts) AS INTEGER) AS hour, count(*) AS incidents,
  avg(response_s) AS mean_response_s, CAST(quantile_disc(response_s, 0.5) AS BIGINT) AS p50_s
FROM ny_clean GROUP BY ALL"""

BOROUGH_YOY_CHANGE_SQL = f"""WITH {NY_CLEAN_CTE},
y AS (SELECT borough, year, avg(response_s) AS m FROM ny_clean GROUP BY borough, year)
SELECT a.borough, a.year, a.m AS mean_response_s, b.m AS prev_mean_s, a.m - b.m AS change_s,
  CASE WHEN b.m <> 0 THEN 100 * (a.m - b.m) / b.m END AS change_pct
FROM y a LEFT JOIN y b ON a.borough = b.borough AND b.year = a.year - 1"""

BOROUGH_ROLLING_28D_SQL = f"""WITH {NY_CLEAN_CTE},
d AS (SELECT DISTINCT borough, CAST(alarm_ts AS DATE) AS day FROM ny_clean)
SELECT d.borough, d.day, count(*) AS window_incidents, avg(c.response_s) AS rolling_mean_s
FROM d JOIN ny_clean c ON c.borough = d.borough
  AND CAST(c.alarm_ts AS DATE) BETWEEN d.day - INTERVAL 27 DAY AND d.day
GROUP BY d.borough, d.day"""

CRITICAL_ALARM_SHARE_BY_YEAR_SQL = f"""WITH {NY_TIMES_CTE}
SELECT regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough, year, count(*) AS incidents,
  count(*) FILTER (WHERE highest_level_desc IN ({CRITICAL})) AS critical,
  count(*) FILTER (WHERE highest_level_desc IN ({CRITICAL})) / count(*) AS critical_share
FROM ny_t WHERE borough_desc IN ({BOROUGHS}) AND year BETWEEN 2013 AND 2023 GROUP BY ALL"""

BOROUGH_YEAR_RESPONSE_VS_TRAFFIC_SQL = f"""WITH {NY_CLEAN_CTE}, {TRAFFIC_YEARLY_CTE},
s AS (SELECT borough, year, count(*) AS incidents, avg(response_s) AS mean_response_s,
  stddev_samp(response_s) AS stddev_response_s FROM ny_clean GROUP BY borough, year)
SELECT s.*, t.traffic_volume,
  CASE WHEN t.traffic_volume <> 0 THEN s.incidents * 1e6 / t.traffic_volume END AS responses_per_million_vehicles
FROM s LEFT JOIN traffic_y t USING (borough, year)"""

TRAFFIC_RESPONSE_CORRELATION_SQL = f"""WITH {NY_CLEAN_CTE}, {TRAFFIC_YEARLY_CTE},
y AS (SELECT borough, year, avg(response_s) AS m FROM ny_clean GROUP BY borough, year),
p AS (SELECT y.borough, y.m, CAST(t.traffic_volume AS DOUBLE) AS v FROM y
  LEFT JOIN traffic_y t ON t.borough = y.borough AND t.year = y.year AND t.traffic_volume IS NOT NULL)
SELECT borough, count(v) AS years,
  CASE WHEN count(v) >= 3 AND stddev_pop(v) > 0 AND stddev_pop(CASE WHEN v IS NOT NULL THEN m END) > 0
    THEN corr(v, CASE WHEN v IS NOT NULL THEN m END) END AS pearson_r
FROM p GROUP BY borough"""

INCIDENT_TYPE_MIX_SQL = f"""WITH c AS (
  SELECT regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough, incident_type_desc AS incident_type,
    count(*) AS rows FROM ny_fire_incidents WHERE borough_desc IN ({BOROUGHS}) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY rows DESC, incident_type ASC NULLS LAST)
  AS INTEGER) AS rank, sum(rows) OVER (PARTITION BY borough) AS total FROM c)
SELECT borough, rank, incident_type, rows, rows / total AS share FROM r WHERE rank <= 5"""

# ------------------------------------------------------------------ traffic
_TRAFFIC_DISTINCT = "SELECT DISTINCT * FROM ny_traffic_counts"
_CANON_BORO = ("CASE " + " ".join(
    f"WHEN lower(trim(boro)) = '{n.lower()}' THEN '{n}'" for n in profiles.BOROUGH_NAMES) + " ELSE boro END")

TRAFFIC_COUNTS_CLEAN_LOAD_SQL = f"""WITH t AS ({_TRAFFIC_DISTINCT})
SELECT request_id, segment_id, direction,
  make_timestamp(yr, m, d, hh, mm, 0) AS interval_start, {_CANON_BORO} AS borough, vol
FROM t WHERE vol IS NOT NULL AND vol >= 0 AND m BETWEEN 1 AND 12 AND hh BETWEEN 0 AND 23
  AND mm IN (0, 15, 30, 45) AND d BETWEEN 1 AND 31
  AND try_strptime(printf('%04d-%02d-%02d', yr, m, d), '%Y-%m-%d') IS NOT NULL"""

SEGMENT_DAILY_VOLUME_CTE = f"""t AS ({_TRAFFIC_DISTINCT}),
daily AS (
  SELECT segment_id, direction, make_date(yr, m, d) AS day, CAST(sum(vol) AS BIGINT) AS volume,
    count(DISTINCT hh * 100 + mm) AS intervals
  FROM t WHERE vol IS NOT NULL GROUP BY segment_id, direction, yr, m, d)"""

TRAFFIC_SEGMENT_DAILY_VOLUME_SQL = f"""WITH {SEGMENT_DAILY_VOLUME_CTE}
SELECT *, intervals = 96 AS complete FROM daily"""

TRAFFIC_BOROUGH_PEAK_HOUR_SQL = f"""WITH t AS (
  SELECT *, {_CANON_BORO} AS borough FROM ({_TRAFFIC_DISTINCT}) WHERE vol IS NOT NULL AND boro IS NOT NULL),
h AS (SELECT borough, yr, hh, avg(vol) AS avg_vol, count(*) AS n FROM t GROUP BY borough, yr, hh),
r AS (SELECT *, row_number() OVER (PARTITION BY borough, yr ORDER BY avg_vol DESC, hh ASC) AS rk,
  sum(n) OVER (PARTITION BY borough, yr) AS rows FROM h)
SELECT borough, yr AS year, hh AS peak_hour, avg_vol AS peak_avg_vol, CAST(rows AS BIGINT) AS rows
FROM r WHERE rk = 1"""

TRAFFIC_BOROUGH_MONTH_VOLUME_SQL = f"""WITH t AS (
  SELECT *, {_CANON_BORO} AS borough FROM ({_TRAFFIC_DISTINCT}) WHERE vol IS NOT NULL AND boro IS NOT NULL)
SELECT borough, yr AS year, m AS month, CAST(sum(vol) AS BIGINT) AS volume,
  count(DISTINCT segment_id) AS segments, count(DISTINCT request_id) AS studies
FROM t GROUP BY borough, yr, m"""

TRAFFIC_INCOMPLETE_STUDY_DAYS_SQL = f"""WITH t AS ({_TRAFFIC_DISTINCT}),
s AS (SELECT request_id, make_date(yr, m, d) AS day, count(DISTINCT hh * 100 + mm) AS intervals,
  count(DISTINCT CASE WHEN vol IS NULL THEN hh * 100 + mm END) AS null_volumes
  FROM t GROUP BY request_id, yr, m, d)
SELECT request_id, day, intervals, 96 - intervals AS missing, null_volumes FROM s WHERE intervals < 96"""

TRAFFIC_SEGMENT_TOP_VOLUME_SQL = f"""WITH {SEGMENT_DAILY_VOLUME_CTE},
pd AS (SELECT segment_id, day, sum(volume) AS volume FROM daily WHERE intervals = 96 GROUP BY segment_id, day),
seg AS (SELECT segment_id, avg(volume) AS avg_daily_volume, count(*) AS days FROM pd GROUP BY segment_id)
SELECT CAST(row_number() OVER (ORDER BY avg_daily_volume DESC, segment_id) AS INTEGER) AS rank, *
FROM seg ORDER BY avg_daily_volume DESC, segment_id LIMIT 20"""

# ------------------------------------------------------------------ per-ZIP
ZIP_RESPONSE_UNTRIMMED_SQL = f"""WITH {NY_ZIP_UNTRIMMED_CTE} SELECT {ZIP_COLS} FROM ny_zip"""

SF_ZIP_RESPONSE_TRIMMED_SQL = f"""WITH {SF_ZIP_TRIMMED_CTE} SELECT {ZIP_COLS} FROM sf_zip"""

NY_ZIP_RESPONSE_TRIMMED_SQL = f"""WITH {NY_TRIMMED_CTE}, {NY_STATIONS_CTE},
s AS (SELECT zip_code, {_ZIP_STATS}, count(*) AS incident_count FROM ny_trim2
  WHERE zip_code IS NOT NULL GROUP BY zip_code HAVING count(*) > 1000)
SELECT {ZIP_OUT} FROM s FULL OUTER JOIN ny_st t ON s.zip_code = t.zip_code"""

SF_ZIP_RESPONSE_UNTRIMMED_SQL = f"""WITH {SF_TIMES_CTE}, {SF_STATIONS_CTE},
s AS (SELECT zipcode AS zip_code, {_ZIP_STATS}, count(id) AS incident_count FROM sf_t
  WHERE zipcode IS NOT NULL AND response_s IS NOT NULL AND handling_s IS NOT NULL
  GROUP BY zipcode HAVING count(id) >= 1000)
SELECT {ZIP_OUT} FROM s FULL OUTER JOIN sf_st t ON s.zip_code = t.zip_code"""

SF_CROSS_ZIP_SUMMARY_SQL = f"""WITH {SF_ZIP_TRIMMED_CTE}
SELECT avg(mean_response_s) AS mean_of_zip_means_s, stddev_samp(mean_response_s) AS stddev_of_zip_means_s
FROM sf_zip"""

ZIP_PREVIEW_HEAD_SQL = f"""WITH {NY_ZIP_UNTRIMMED_CTE}
SELECT {ZIP_COLS} FROM ny_zip ORDER BY zip_code ASC NULLS FIRST LIMIT 20"""

SLOWEST_ZIPS_TOP10_SQL = f"""WITH {NY_ZIP_UNTRIMMED_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_response_s DESC, zip_code) AS INTEGER) AS rank,
  zip_code, mean_response_s, incident_count, station_count
FROM ny_zip WHERE mean_response_s IS NOT NULL ORDER BY mean_response_s DESC, zip_code LIMIT 10"""

ZIP_INCIDENTS_PER_STATION_SQL = f"""WITH {NY_TIMES_CTE},
i AS (SELECT zip_code, count(*) AS incidents, avg(response_s) AS mean_response_s FROM ny_t
  WHERE zip_code IS NOT NULL AND alarm_ts IS NOT NULL GROUP BY zip_code),
s AS (SELECT postcode, count(*) AS station_count FROM ny_firehouses WHERE postcode IS NOT NULL GROUP BY postcode)
SELECT zip_code, incidents, station_count, incidents / station_count AS incidents_per_station, mean_response_s
FROM i JOIN s ON zip_code = postcode"""

ZIP_RESPONSE_PERCENTILES_SQL = f"""WITH {NY_TIMES_CTE}
SELECT zip_code, count(*) AS n, CAST(quantile_disc(response_s, 0.5) AS BIGINT) AS p50_s,
  CAST(quantile_disc(response_s, 0.9) AS BIGINT) AS p90_s, CAST(quantile_disc(response_s, 0.99) AS BIGINT) AS p99_s
FROM ny_t WHERE zip_code IS NOT NULL AND response_s IS NOT NULL GROUP BY zip_code"""

ZIP_YEAR_RESPONSE_ANOMALIES_SQL = f"""WITH {NY_TIMES_CTE},
y AS (SELECT zip_code, year, count(*) AS n, avg(response_s) AS m FROM ny_t
  WHERE zip_code IS NOT NULL AND response_s IS NOT NULL GROUP BY zip_code, year HAVING count(*) >= 30),
b AS (SELECT a.zip_code, a.year, any_value(a.n) AS n, any_value(a.m) AS mean_response_s,
    count(o.m) AS other_years, avg(o.m) AS other_mean_s, stddev_samp(o.m) AS other_stddev_s
  FROM y a LEFT JOIN y o ON o.zip_code = a.zip_code AND o.year IS DISTINCT FROM a.year
  GROUP BY a.zip_code, a.year)
SELECT *, (mean_response_s - other_mean_s) / other_stddev_s AS z FROM b
WHERE other_years >= 3 AND other_stddev_s <> 0 AND abs((mean_response_s - other_mean_s) / other_stddev_s) > 3"""

STATION_COUNTS_BY_BOROUGH_SQL = """SELECT borough, count(*) AS station_count FROM ny_firehouses GROUP BY borough"""

STATION_COUNTS_BY_ZIP_SQL = f"""WITH {NY_STATIONS_CTE} SELECT * FROM ny_st"""

SF_STATION_COUNTS_BY_ZIP_SQL = """SELECT CAST(zipcode AS VARCHAR) AS zip_code, count(*) AS station_count,
  count(DISTINCT fire_station) AS distinct_stations FROM sf_fire_stations GROUP BY zipcode"""

SF_ZIP_CENTROIDS_SQL = f"""WITH {SF_TRIMMED_CTE}
SELECT zipcode AS zip_code, avg(longitude) AS longitude, avg(latitude) AS latitude,
  count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS located
FROM sf_trim2 WHERE zipcode IS NOT NULL GROUP BY zipcode"""

# ------------------------------------------------------------------ cross-city
CROSS_CITY_ZIP_TABLE_SQL = f"""WITH {CROSS_CITY_CTE} SELECT * FROM mappable"""

CROSS_CITY_TABLE_ZERO_FILLED_SQL = f"""WITH {CROSS_CITY_CTE}
SELECT city, zip_code,
  coalesce(CASE WHEN isnan(mean_response_s) THEN 0 ELSE mean_response_s END, 0.0) AS mean_response_s,
  coalesce(CASE WHEN isnan(stddev_response_s) THEN 0 ELSE stddev_response_s END, 0.0) AS stddev_response_s,
  coalesce(CASE WHEN isnan(mean_handling_s) THEN 0 ELSE mean_handling_s END, 0.0) AS mean_handling_s,
  coalesce(CASE WHEN isnan(stddev_handling_s) THEN 0 ELSE stddev_handling_s END, 0.0) AS stddev_handling_s,
  coalesce(incident_count, 0) AS incident_count, coalesce(station_count, 0) AS station_count,
  coalesce(CASE WHEN isnan(longitude) THEN 0 ELSE longitude END, 0.0) AS longitude,
  coalesce(CASE WHEN isnan(latitude) THEN 0 ELSE latitude END, 0.0) AS latitude
FROM stacked"""

MAP_MARKER_LAYER_SQL = f"""WITH {CROSS_CITY_CTE},
e AS (SELECT max(incident_count) AS mx, min(mean_response_s) AS lo, max(mean_response_s) AS hi FROM mappable)
SELECT city, zip_code, longitude, latitude, mean_response_s, mean_handling_s, incident_count, station_count,
  50 * sqrt(incident_count / mx) AS marker_size,
  CASE WHEN hi = lo THEN 0.5 ELSE (mean_response_s - lo) / (hi - lo) END AS color_fraction
FROM mappable, e"""

CROSS_CITY_YEARLY_COMPARISON_SQL = f"""WITH {NY_CLEAN_CTE}, {SF_TRIMMED_CTE},
u AS (SELECT 'New York' AS city, year, response_s FROM ny_clean
  UNION ALL SELECT 'San Francisco', year, response_s FROM sf_trim2)
SELECT city, year, count(*) AS incidents, avg(response_s) AS mean_response_s,
  stddev_samp(response_s) AS stddev_response_s, CAST(quantile_disc(response_s, 0.5) AS BIGINT) AS p50_response_s
FROM u GROUP BY city, year"""

# ------------------------------------------------------------------ quality
NY_TYPED_SELECT = f"""SELECT im_incident_key AS incident_id, incident_type_desc AS incident_type,
  alarm_ts, arrival_ts, close_ts, regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough,
  highest_level_desc AS alarm_level, zip_code, response_s, handling_s, total_s, year,
  {ALARM_GROUP} AS alarm_group"""

NY_INCIDENT_TYPED_LOAD_SQL = f"""WITH {NY_TIMES_CTE} {NY_TYPED_SELECT} FROM ny_t"""

SF_INCIDENT_TYPED_LOAD_SQL = f"""WITH {SF_TIMES_CTE}
SELECT id, incident_number, alarm_ts, arrival_ts, close_ts, zipcode AS zip_code, longitude, latitude,
  response_s, handling_s, total_s, year, data_loaded_at FROM sf_t"""

NY_QUARANTINE_RULES_CTE = f"""{NY_TIMES_CTE},
q AS (
  SELECT im_incident_key, 'missing_key' AS rule, CAST(NULL AS VARCHAR) AS raw_value FROM ny_t
    WHERE im_incident_key IS NULL
  UNION ALL SELECT im_incident_key, 'bad_alarm_time', incident_date_time FROM ny_t WHERE alarm_ts IS NULL
  UNION ALL SELECT im_incident_key, 'bad_arrival_time', arrival_date_time FROM ny_t
    WHERE arrival_date_time IS NOT NULL AND arrival_ts IS NULL
  UNION ALL SELECT im_incident_key, 'bad_close_time', last_unit_cleared_date_time FROM ny_t
    WHERE last_unit_cleared_date_time IS NOT NULL AND close_ts IS NULL
  UNION ALL SELECT im_incident_key, 'unknown_borough', borough_desc FROM ny_t
    WHERE borough_desc IS NULL OR borough_desc NOT IN ({BOROUGHS})
  UNION ALL SELECT im_incident_key, 'unknown_alarm_level', highest_level_desc FROM ny_t
    WHERE highest_level_desc IS NULL OR highest_level_desc NOT IN ({RECOGNISED}))"""

NY_INCIDENT_QUARANTINE_SQL = f"""WITH {NY_QUARANTINE_RULES_CTE} SELECT * FROM q"""

NY_VALID_ROWS_WHERE = f"""im_incident_key IS NOT NULL AND alarm_ts IS NOT NULL
  AND (arrival_date_time IS NULL OR arrival_ts IS NOT NULL)
  AND (last_unit_cleared_date_time IS NULL OR close_ts IS NOT NULL)
  AND borough_desc IN ({BOROUGHS}) AND highest_level_desc IN ({RECOGNISED})"""

DATA_QUALITY_SCORECARD_SQL = f"""WITH {NY_TIMES_CTE},
f AS (SELECT year, im_incident_key IS NULL AS mk,
    coalesce(borough_desc NOT IN ({BOROUGHS}), true) AS bb,
    arrival_ts IS NULL AS ba, close_ts IS NULL AS bc, coalesce(response_s < 0, false) AS nr,
    highest_level_desc IS NOT NULL AND incident_type_desc IS NOT NULL AS ok FROM ny_t)
SELECT year, count(*) AS rows, count(*) FILTER (WHERE mk) AS missing_key,
  count(*) FILTER (WHERE bb) AS bad_borough, count(*) FILTER (WHERE ba) AS bad_arrival,
  count(*) FILTER (WHERE bc) AS bad_close, count(*) FILTER (WHERE nr) AS negative_response,
  count(*) FILTER (WHERE ok AND NOT (mk OR bb OR ba OR bc OR nr)) AS usable
FROM f GROUP BY year"""

TIMESTAMP_PARSE_AUDIT_SQL = f"""WITH {NY_TIMES_CTE},
l AS (SELECT 'incident_date_time' AS column_name, incident_date_time AS text, alarm_ts AS ts FROM ny_t
  UNION ALL SELECT 'arrival_date_time', arrival_date_time, arrival_ts FROM ny_t
  UNION ALL SELECT 'last_unit_cleared_date_time', last_unit_cleared_date_time, close_ts FROM ny_t)
SELECT column_name, count(*) FILTER (WHERE text IS NULL) AS missing,
  count(*) FILTER (WHERE ts IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE text IS NOT NULL AND ts IS NULL) AS failed,
  count(DISTINCT CASE WHEN text IS NOT NULL AND ts IS NULL THEN text END) AS distinct_failed
FROM l GROUP BY column_name"""

ALARM_LEVEL_CLASSIFICATION_SQL = f"""SELECT highest_level_desc, {ALARM_GROUP} AS alarm_group, count(*) AS rows
FROM ny_fire_incidents GROUP BY highest_level_desc"""

_NORM = ("CASE WHEN regexp_full_match(trim(raw_zip), '[0-9]{5}(-[0-9]{4}|\\.0)?') "
         "THEN substr(trim(raw_zip), 1, 5) END")

ZIP_CODE_NORMALIZATION_AUDIT_SQL = f"""WITH r AS (
  SELECT 'ny' AS source, zip_code AS raw_zip, count(*) AS rows FROM ny_fire_incidents GROUP BY zip_code
  UNION ALL SELECT 'sf', zipcode, count(*) FROM sf_fire_calls GROUP BY zipcode),
n AS (SELECT *, {_NORM} AS normalized FROM r)
SELECT source, raw_zip, normalized, coalesce(normalized = '99999', false) AS placeholder,
  raw_zip IS DISTINCT FROM normalized AS changed, rows FROM n"""

_NY_COLS = ["fire_box", "incident_type_desc", "incident_date_time", "arrival_date_time",
            "last_unit_cleared_date_time", "highest_level_desc", "units_onscene", "street_highway",
            "zip_code", "borough_desc"]

DUPLICATE_KEY_REPORT_SQL = f"""WITH k AS (
  SELECT im_incident_key, count(*) AS row_count, count(DISTINCT ({', '.join(_NY_COLS)})) AS version_count,
    list_sort(list_filter([{', '.join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in _NY_COLS)}], lambda x: x IS NOT NULL)) AS differing_columns
  FROM ny_fire_incidents WHERE im_incident_key IS NOT NULL GROUP BY im_incident_key HAVING count(*) > 1)
SELECT im_incident_key, row_count, version_count, version_count > 1 AS conflicting, differing_columns FROM k"""

DST_AFFECTED_INCIDENTS_SQL = f"""WITH {NY_TIMES_CTE}
SELECT im_incident_key, incident_date_time, arrival_date_time, response_s AS wall_response_s,
  CAST(epoch(timezone('America/New_York', arrival_ts)) - epoch(timezone('America/New_York', alarm_ts)) AS BIGINT)
    AS zoned_response_s
FROM ny_t WHERE alarm_ts IS NOT NULL AND arrival_ts IS NOT NULL
  AND response_s <> CAST(epoch(timezone('America/New_York', arrival_ts))
    - epoch(timezone('America/New_York', alarm_ts)) AS BIGINT)"""

# ------------------------------------------------------------------ San Francisco
SF_BATTALION_RESPONSE_STATS_SQL = f"""WITH {SF_TIMES_CTE}
SELECT battalion, year, count(*) AS incidents, {_ZIP_STATS},
  CAST(quantile_disc(response_s, 0.9) AS BIGINT) AS p90_response_s
FROM sf_t WHERE response_s > 0 AND handling_s > 0 GROUP BY battalion, year"""

SF_STATION_AREA_RESPONSE_SQL = f"""WITH {SF_TIMES_CTE},
a AS (SELECT station_area, count(*) AS incidents, avg(response_s) AS mean_response_s FROM sf_t
  WHERE station_area IS NOT NULL AND response_s > 0 GROUP BY station_area),
s AS (SELECT fire_station, CAST(min(zipcode) AS VARCHAR) AS station_zip FROM sf_fire_stations GROUP BY fire_station)
SELECT station_area, incidents, mean_response_s, station_zip, fire_station IS NOT NULL AS listed
FROM a LEFT JOIN s ON station_area = fire_station"""

SF_SEQUENTIAL_TRIM_STAGES_SQL = f"""WITH {SF_TRIMMED_CTE}
SELECT 'response' AS stage, (SELECT count(*) FROM sf_pos) AS rows_in, CAST(q1 AS DOUBLE) AS q1,
  CAST(q3 AS DOUBLE) AS q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM sf_trim1) AS rows_out FROM sf_trim1_f
UNION ALL
SELECT 'handling', (SELECT count(*) FROM sf_trim1), CAST(q1 AS DOUBLE), CAST(q3 AS DOUBLE),
  q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), (SELECT count(*) FROM sf_trim2) FROM sf_trim2_f"""

SF_LOAD_LAG_CTE = f"""lag AS (
  SELECT *, CAST(trunc((epoch_us(data_loaded_at) - epoch_us(alarm_ts)) / 1000000) AS BIGINT) AS lag_s
  FROM (SELECT *, {_parse('alarm_dttm', 'sf')} AS alarm_ts FROM sf_fire_calls) WHERE alarm_ts IS NOT NULL)"""

SF_LOAD_LATENCY_REPORT_SQL = f"""WITH {SF_LOAD_LAG_CTE}
SELECT CAST(date_trunc('month', timezone('UTC', data_loaded_at)) AS DATE) AS load_month, count(*) AS rows,
  CAST(quantile_disc(lag_s, 0.5) AS BIGINT) AS p50_lag_s, CAST(quantile_disc(lag_s, 0.99) AS BIGINT) AS p99_lag_s,
  max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 2592000) AS late_rows
FROM lag GROUP BY ALL"""

SF_MULTI_EXPOSURE_INCIDENTS_SQL = """SELECT incident_number, count(DISTINCT exposure_number) AS exposures,
  list_sort(list_distinct(list(id))) AS record_ids, count(*) AS rows
FROM sf_fire_calls GROUP BY incident_number HAVING count(DISTINCT exposure_number) > 1"""

_SF_OTHER_COLUMNS = ["incident_number", "exposure_number", "call_number", "address", "incident_date",
                     "alarm_dttm", "arrival_dttm", "city", "zipcode", "battalion", "station_area",
                     "suppression_units", "primary_situation", "neighborhood_district", "longitude", "latitude"]

# Latest version per id; rows tied on load time and close text are broken by
# the remaining columns in table order (NULL lowest), so the choice is
# deterministic.
SF_CALLS_LATEST_SQL = f"""SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_loaded_at DESC, close_dttm DESC NULLS LAST,
    {', '.join(c + ' DESC NULLS LAST' for c in _SF_OTHER_COLUMNS)}) AS rk
  FROM sf_fire_calls) WHERE rk = 1"""


_NY_REAL_ZIP = ("(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{5}}(-[0-9]{{4}}|\\.0)?') "
                "AND substr(trim({c}), 1, 5) <> '99999' THEN substr(trim({c}), 1, 5) END)")

ZIP_RESPONSE_NORMALIZED_SQL = f"""WITH {NY_TIMES_CTE},
r AS (SELECT *, {_NY_REAL_ZIP.format(c='zip_code')} AS zip5 FROM ny_t),
s AS (SELECT zip5 AS zip_code, {_ZIP_STATS}, count(im_incident_key) AS incident_count FROM r
  WHERE zip5 IS NOT NULL AND response_s IS NOT NULL AND handling_s IS NOT NULL
  GROUP BY zip5 HAVING count(im_incident_key) >= 1000),
t AS (SELECT zip5 AS zip_code, count(*) AS station_count FROM
  (SELECT {_NY_REAL_ZIP.format(c='postcode')} AS zip5 FROM ny_firehouses) WHERE zip5 IS NOT NULL GROUP BY zip5)
SELECT {ZIP_OUT} FROM s FULL OUTER JOIN t ON s.zip_code = t.zip_code"""

STATION_COVERAGE_GAPS_SQL = f"""WITH {NY_TIMES_CTE},
r AS (SELECT {_NY_REAL_ZIP.format(c='zip_code')} AS zip_code, response_s FROM ny_t WHERE alarm_ts IS NOT NULL),
i AS (SELECT zip_code, count(*) AS incidents, avg(response_s) AS mean_response_s FROM r
  WHERE zip_code IS NOT NULL GROUP BY zip_code),
h AS (SELECT DISTINCT {_NORM.replace('raw_zip', 'postcode')} AS zip_code FROM ny_firehouses),
g AS (SELECT * FROM i WHERE zip_code NOT IN (SELECT zip_code FROM h WHERE zip_code IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, zip_code) AS INTEGER) AS rank, * FROM g"""

SF_ZIP_RESPONSE_PERCENTILES_SQL = f"""WITH {SF_TIMES_CTE}
SELECT zipcode AS zip_code, count(*) AS n, CAST(quantile_disc(response_s, 0.5) AS BIGINT) AS p50_s,
  CAST(quantile_disc(response_s, 0.9) AS BIGINT) AS p90_s, CAST(quantile_disc(response_s, 0.99) AS BIGINT) AS p99_s
FROM sf_t WHERE zipcode IS NOT NULL AND response_s > 0 AND handling_s > 0 GROUP BY zipcode"""

CROSS_CITY_HOURLY_RESPONSE_PROFILE_SQL = f"""WITH {NY_CLEAN_CTE}, {SF_TRIMMED_CTE},
u AS (SELECT 'New York' AS city, CAST(hour(alarm_ts) AS INTEGER) AS hour, response_s FROM ny_clean
  UNION ALL SELECT 'San Francisco', CAST(hour(alarm_ts) AS INTEGER), response_s FROM sf_trim2)
SELECT city, hour, count(*) AS incidents, avg(response_s) AS mean_response_s,
  CAST(quantile_disc(response_s, 0.5) AS BIGINT) AS p50_s FROM u GROUP BY city, hour"""

BY_QUERY: dict[str, str] = {
    "sf_zip_response_percentiles": SF_ZIP_RESPONSE_PERCENTILES_SQL,
    "cross_city_hourly_response_profile": CROSS_CITY_HOURLY_RESPONSE_PROFILE_SQL,
    "ny_zip_response_normalized": ZIP_RESPONSE_NORMALIZED_SQL,
    "ny_station_coverage_gaps": STATION_COVERAGE_GAPS_SQL,
    "ny_borough_response_report": BOROUGH_RESPONSE_REPORT_SQL,
    "ny_yearly_alarm_trend": YEARLY_ALARM_TREND_SQL,
    "ny_borough_year_traffic": BOROUGH_YEAR_TRAFFIC_SQL,
    "ny_borough_year_alarm_traffic": BOROUGH_YEAR_ALARM_TRAFFIC_SQL,
    "ny_borough_reports_run": BOROUGH_REPORTS_RUN_SQL,
    "ny_response_fences": RESPONSE_FENCES_SQL,
    "ny_borough_alarm_stats": BOROUGH_ALARM_STATS_SQL,
    "ny_borough_total_time_stats": BOROUGH_TOTAL_TIME_STATS_SQL,
    "ny_alarm_group_handling_stats": ALARM_GROUP_HANDLING_STATS_SQL,
    "ny_borough_monthly_response": BOROUGH_MONTHLY_RESPONSE_SQL,
    "ny_hourly_response_profile": HOURLY_RESPONSE_PROFILE_SQL,
    "ny_borough_yoy_change": BOROUGH_YOY_CHANGE_SQL,
    "ny_borough_rolling_28d": BOROUGH_ROLLING_28D_SQL,
    "ny_critical_alarm_share_by_year": CRITICAL_ALARM_SHARE_BY_YEAR_SQL,
    "ny_borough_year_response_vs_traffic": BOROUGH_YEAR_RESPONSE_VS_TRAFFIC_SQL,
    "borough_traffic_response_correlation": TRAFFIC_RESPONSE_CORRELATION_SQL,
    "ny_incident_type_mix": INCIDENT_TYPE_MIX_SQL,
    "traffic_counts_clean_load": TRAFFIC_COUNTS_CLEAN_LOAD_SQL,
    "traffic_segment_daily_volume": TRAFFIC_SEGMENT_DAILY_VOLUME_SQL,
    "traffic_borough_peak_hour": TRAFFIC_BOROUGH_PEAK_HOUR_SQL,
    "traffic_borough_month_volume": TRAFFIC_BOROUGH_MONTH_VOLUME_SQL,
    "traffic_incomplete_study_days": TRAFFIC_INCOMPLETE_STUDY_DAYS_SQL,
    "traffic_segment_top_volume": TRAFFIC_SEGMENT_TOP_VOLUME_SQL,
    "ny_zip_response_untrimmed": ZIP_RESPONSE_UNTRIMMED_SQL,
    "sf_zip_response_trimmed": SF_ZIP_RESPONSE_TRIMMED_SQL,
    "ny_zip_response_trimmed": NY_ZIP_RESPONSE_TRIMMED_SQL,
    "sf_zip_response_untrimmed": SF_ZIP_RESPONSE_UNTRIMMED_SQL,
    "sf_cross_zip_summary": SF_CROSS_ZIP_SUMMARY_SQL,
    "ny_zip_preview_head": ZIP_PREVIEW_HEAD_SQL,
    "zip_stats_csv_roundtrip": ZIP_RESPONSE_UNTRIMMED_SQL,
    "slowest_zips_top10": SLOWEST_ZIPS_TOP10_SQL,
    "ny_zip_incidents_per_station": ZIP_INCIDENTS_PER_STATION_SQL,
    "ny_zip_response_percentiles": ZIP_RESPONSE_PERCENTILES_SQL,
    "ny_zip_year_response_anomalies": ZIP_YEAR_RESPONSE_ANOMALIES_SQL,
    "ny_station_counts_by_borough": STATION_COUNTS_BY_BOROUGH_SQL,
    "ny_station_counts_by_zip": STATION_COUNTS_BY_ZIP_SQL,
    "sf_station_counts_by_zip": SF_STATION_COUNTS_BY_ZIP_SQL,
    "sf_zip_centroids": SF_ZIP_CENTROIDS_SQL,
    "cross_city_zip_table": CROSS_CITY_ZIP_TABLE_SQL,
    "cross_city_table_zero_filled": CROSS_CITY_TABLE_ZERO_FILLED_SQL,
    "map_marker_layer": MAP_MARKER_LAYER_SQL,
    "cross_city_yearly_comparison": CROSS_CITY_YEARLY_COMPARISON_SQL,
    "ny_incident_typed_load": NY_INCIDENT_TYPED_LOAD_SQL,
    "sf_incident_typed_load": SF_INCIDENT_TYPED_LOAD_SQL,
    "ny_incident_quarantine": NY_INCIDENT_QUARANTINE_SQL,
    "ny_data_quality_scorecard": DATA_QUALITY_SCORECARD_SQL,
    "ny_timestamp_parse_audit": TIMESTAMP_PARSE_AUDIT_SQL,
    "alarm_level_classification": ALARM_LEVEL_CLASSIFICATION_SQL,
    "zip_code_normalization_audit": ZIP_CODE_NORMALIZATION_AUDIT_SQL,
    "ny_duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "ny_dst_affected_incidents": DST_AFFECTED_INCIDENTS_SQL,
    "sf_battalion_response_stats": SF_BATTALION_RESPONSE_STATS_SQL,
    "sf_station_area_response": SF_STATION_AREA_RESPONSE_SQL,
    "sf_sequential_trim_stages": SF_SEQUENTIAL_TRIM_STAGES_SQL,
    "sf_load_latency_report": SF_LOAD_LATENCY_REPORT_SQL,
    "sf_multi_exposure_incidents": SF_MULTI_EXPOSURE_INCIDENTS_SQL,
    "sf_calls_latest_upsert": SF_CALLS_LATEST_SQL,
}

# ------------------------------------------------------------------ streaming (final state)
STREAM_BOROUGH_YEAR_SQL = f"""WITH {NY_TIMES_CTE}
SELECT borough_desc, year, count(*) AS incidents, count(response_s) AS responses,
  avg(response_s) AS mean_response_s FROM ny_t WHERE alarm_ts IS NOT NULL GROUP BY borough_desc, year"""

STREAM_BOROUGH_RUNNING_STATS_SQL = f"""WITH {NY_TIMES_CTE}
SELECT regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough, count(*) AS incidents,
  avg(response_s) AS mean_response_s, min(response_s) AS min_response_s, max(response_s) AS max_response_s,
  max(alarm_ts) AS last_alarm_ts
FROM ny_t WHERE borough_desc IN ({BOROUGHS}) AND response_s IS NOT NULL GROUP BY borough_desc"""

STREAM_SF_ZIP_HOURLY_SQL = f"""WITH {SF_TIMES_CTE}
SELECT zipcode AS zip_code, date_trunc('hour', alarm_ts) AS window_start,
  date_trunc('hour', alarm_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS incidents,
  count(response_s) AS responses, avg(response_s) AS mean_response_s
FROM sf_t WHERE alarm_ts IS NOT NULL GROUP BY ALL"""

STREAM_SF_FIRST_DELIVERY_SQL = """SELECT id, incident_number, alarm_dttm, arrival_dttm, close_dttm, zipcode, data_loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_loaded_at, incident_number NULLS FIRST,
  alarm_dttm NULLS FIRST, arrival_dttm NULLS FIRST, close_dttm NULLS FIRST, zipcode NULLS FIRST) AS rk
  FROM sf_fire_calls) WHERE rk = 1"""

STREAM_TRAFFIC_HOURLY_SQL = """WITH t AS (SELECT DISTINCT request_id, segment_id, direction, yr, m, d, hh, mm, vol
  FROM ny_traffic_counts)
SELECT segment_id, direction, make_timestamp(yr, m, d, hh, 0, 0) AS hour_start, CAST(sum(vol) AS BIGINT) AS volume,
  count(*) AS intervals FROM t WHERE vol IS NOT NULL GROUP BY segment_id, direction, yr, m, d, hh"""

STREAM_SF_LATE_LOAD_ALERTS_SQL = f"""WITH {SF_LOAD_LAG_CTE}
SELECT id, alarm_dttm, data_loaded_at, lag_s FROM lag WHERE lag_s > 2592000"""

STREAM_CRITICAL_ALARM_FEED_SQL = f"""WITH {NY_TIMES_CTE}
SELECT im_incident_key, highest_level_desc, alarm_ts, borough_desc, zip_code, response_s
FROM ny_t WHERE highest_level_desc IN ({CRITICAL})"""

STREAM_RESPONSE_BREACHES_SQL = f"""WITH {NY_TIMES_CTE}
SELECT regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough, CAST(alarm_ts AS DATE) AS day,
  count(*) AS incidents, count(*) FILTER (WHERE response_s > 600) AS breaches,
  count(*) FILTER (WHERE response_s > 600) / count(*) AS breach_share
FROM ny_t WHERE borough_desc IN ({BOROUGHS}) AND response_s IS NOT NULL GROUP BY ALL"""

STREAM_ZIP_INCIDENT_BURSTS_SQL = f"""WITH a AS (
  SELECT zipcode AS zip_code, {_parse('alarm_dttm', 'sf')} AS ts FROM sf_fire_calls),
b AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) >= 1800
  THEN 1 ELSE 0 END AS st FROM a WHERE zip_code IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY zip_code ORDER BY ts)),
c AS (SELECT *, sum(st) OVER (PARTITION BY zip_code ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM b)
SELECT zip_code, min(ts) AS burst_start, max(ts) + INTERVAL 1800 SECOND AS burst_end, count(*) AS incidents
FROM c GROUP BY zip_code, sid HAVING count(*) >= 3"""

STREAM_VALIDATED_INGEST_SQL = f"""WITH {NY_TIMES_CTE} {NY_TYPED_SELECT} FROM ny_t WHERE {NY_VALID_ROWS_WHERE}"""

STREAM_ZIP_DAILY_PERCENTILES_SQL = f"""WITH {NY_TIMES_CTE}
SELECT zip_code, CAST(alarm_ts AS DATE) AS day, count(*) AS n,
  CAST(quantile_disc(response_s, 0.5) AS BIGINT) AS p50_s, CAST(quantile_disc(response_s, 0.9) AS BIGINT) AS p90_s
FROM ny_t WHERE zip_code IS NOT NULL AND response_s IS NOT NULL GROUP BY ALL"""

BY_QUERY.update({
    "ny_borough_year_stream_restart": STREAM_BOROUGH_YEAR_SQL,
    "stream_ny_borough_running_stats": STREAM_BOROUGH_RUNNING_STATS_SQL,
    "stream_sf_zip_hourly_counts": STREAM_SF_ZIP_HOURLY_SQL,
    "stream_sf_first_delivery": STREAM_SF_FIRST_DELIVERY_SQL,
    "stream_traffic_hourly_volume": STREAM_TRAFFIC_HOURLY_SQL,
    "stream_sf_late_load_alerts": STREAM_SF_LATE_LOAD_ALERTS_SQL,
    "stream_ny_critical_alarm_feed": STREAM_CRITICAL_ALARM_FEED_SQL,
    "stream_ny_response_breaches": STREAM_RESPONSE_BREACHES_SQL,
    "stream_sf_zip_incident_bursts": STREAM_ZIP_INCIDENT_BURSTS_SQL,
    "stream_ny_validated_ingest": STREAM_VALIDATED_INGEST_SQL,
    "stream_ny_zip_daily_percentiles": STREAM_ZIP_DAILY_PERCENTILES_SQL,
    "sf_calls_stream_upsert": SF_CALLS_LATEST_SQL,
})


# ------------------------------------------- response in its circumstances
RESPONSE_UNDER_LOAD_SQL = f"""WITH {NY_TIMES_CTE},
inc AS (
  SELECT im_incident_key AS k, regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough,
    min(alarm_ts) AS a, min(arrival_ts) AS r, max(close_ts) AS c
  FROM ny_t WHERE borough_desc IN ({BOROUGHS}) AND im_incident_key IS NOT NULL GROUP BY ALL
  HAVING a IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL),
counted AS (
  SELECT i.k, i.borough, date_diff('second', i.a, i.r) AS s, count(o.k) AS open_others
  FROM inc i LEFT JOIN inc o ON o.borough = i.borough AND o.k <> i.k AND o.a <= i.a AND o.c > i.a GROUP BY ALL)
SELECT borough, open_others, count(*) AS incidents, CAST(quantile_disc(s, 0.5) AS BIGINT) AS p50_response_s,
  CAST(quantile_disc(s, 0.9) AS BIGINT) AS p90_response_s
FROM counted GROUP BY ALL"""

RESPONSE_BY_TRAFFIC_LEVEL_SQL = f"""WITH {NY_CLEAN_CTE},
counts AS (
  SELECT DISTINCT request_id, segment_id, direction, yr, m, d, hh, mm, vol, CASE lower(trim(boro)) WHEN 'manhattan' THEN 'Manhattan'
    WHEN 'bronx' THEN 'Bronx' WHEN 'brooklyn' THEN 'Brooklyn' WHEN 'queens' THEN 'Queens'
    WHEN 'staten island' THEN 'Staten Island' ELSE boro END AS borough
  FROM ny_traffic_counts WHERE vol >= 0 AND boro IS NOT NULL),
usual AS (SELECT segment_id, direction, avg(vol) AS usual FROM counts GROUP BY ALL),
ratio AS (
  SELECT borough, make_timestamp(yr, m, d, hh, 0, 0) AS hour, sum(vol) / nullif(sum(usual), 0) AS ratio
  FROM counts JOIN usual USING (segment_id, direction) GROUP BY ALL)
SELECT c.borough, CASE WHEN ratio < 0.5 THEN 'light' WHEN ratio > 1.5 THEN 'heavy' WHEN ratio IS NOT NULL THEN 'usual'
  ELSE 'not counted' END AS traffic_level, count(*) AS incidents, avg(response_s) AS mean_response_s,
  stddev_samp(response_s) AS stddev_response_s
FROM ny_clean c LEFT JOIN ratio r ON r.borough = c.borough AND r.hour = date_trunc('hour', c.alarm_ts) GROUP BY ALL"""


def _variance(rows: str, key: str, city: str) -> str:
    """Analysis of variance of response over the ZIPs of trimmed rows. The tail
    of the F distribution is one less Simpson's rule over its density."""
    return f"""(WITH g AS (SELECT {key} AS z, count(*) AS n, avg(response_s) AS m FROM {rows} WHERE {key} IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1000),
  r AS (SELECT response_s AS v, m FROM {rows} JOIN g ON {key} = z),
  t AS (SELECT (SELECT count(*) FROM g) AS zips, count(*) AS incidents, sum((v - m) ** 2) AS within_zips,
    sum((m - (SELECT avg(v) FROM r)) ** 2) AS between_zips FROM r),
  f AS (SELECT *, CASE WHEN zips > 1 AND within_zips > 0 THEN (between_zips / (zips - 1)) / (within_zips / (incidents - zips)) END AS f,
    (zips - 1) / 2.0 AS a, (incidents - zips) / 2.0 AS b FROM t),
  density AS (SELECT f / 20000 * CASE WHEN i IN (0, 20000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END / 3 *
    CASE WHEN i = 0 THEN CASE WHEN a = 1 THEN 1 ELSE 0 END ELSE exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * ln(a / b)
      + (a - 1) * ln(f * i / 20000) - (a + b) * ln(1 + a / b * f * i / 20000)) END AS part FROM f, range(20001) s(i) WHERE f IS NOT NULL)
  SELECT '{city}' AS city, zips, incidents, f AS f_statistic,
    CASE WHEN f IS NOT NULL THEN between_zips / (between_zips + within_zips) END AS eta_squared,
    1 - (SELECT sum(part) FROM density) AS p_value FROM f)"""


ZIP_RESPONSE_SIGNIFICANCE_SQL = f"""WITH {NY_TRIMMED_CTE}, {SF_TRIMMED_CTE}
SELECT * FROM {_variance('ny_trim2', 'zip_code', 'New York')} UNION ALL SELECT * FROM {_variance('sf_trim2', 'zipcode', 'San Francisco')}"""

ALARM_LEVEL_TRANSITIONS_SQL = f"""WITH {NY_TIMES_CTE},
v AS (SELECT DISTINCT im_incident_key, close_ts, highest_level_desc, {ALARM_GROUP} AS g FROM ny_t WHERE im_incident_key IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY im_incident_key ORDER BY close_ts NULLS FIRST, highest_level_desc NULLS FIRST) AS i FROM v)
SELECT a.im_incident_key, CAST(a.i AS INTEGER) AS step, a.highest_level_desc AS from_level, b.highest_level_desc AS to_level,
  a.g AS from_group, b.g AS to_group, CASE WHEN 'Unclassified Alarm' IN (a.g, b.g) THEN 'unknown' WHEN a.g = b.g THEN 'same'
    WHEN a.g = 'Initial Alarm' OR b.g = 'Critical Alarm' THEN 'raised' ELSE 'lowered' END AS change
FROM o a JOIN o b ON a.im_incident_key = b.im_incident_key AND b.i = a.i + 1"""


# ----------------------------------------------------- distance to stations
def _usable(t: str) -> str:
    return f"({t}.longitude BETWEEN -180 AND 180 AND {t}.latitude BETWEEN -90 AND 90 AND NOT ({t}.longitude = 0 AND {t}.latitude = 0))"


def _km(a: str, b: str) -> str:
    return (f"12742 * asin(sqrt(least(1, sin(radians({b}.latitude - {a}.latitude) / 2) ** 2 + cos(radians({a}.latitude)) "
            f"* cos(radians({b}.latitude)) * sin(radians({b}.longitude - {a}.longitude) / 2) ** 2)))")


NEAREST_STATION_RESPONSE_SQL = f"""WITH {SF_TRIMMED_CTE},
s AS (SELECT DISTINCT fire_station, longitude, latitude FROM sf_station_sites s WHERE {_usable('s')}),
i AS (SELECT row_number() OVER () AS id, * FROM sf_trim2 t WHERE {_usable('t')}),
d AS (SELECT id, station_area, response_s, fire_station, {_km('i', 's')} AS km FROM i, s
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, fire_station) = 1)
SELECT s.fire_station, count(id) AS incidents, avg(km) AS mean_distance_km,
  count(*) FILTER (WHERE station_area = s.fire_station) AS own_incidents,
  avg(response_s) FILTER (WHERE station_area = s.fire_station) AS own_mean_response_s,
  avg(response_s) FILTER (WHERE station_area IS DISTINCT FROM s.fire_station) AS other_mean_response_s
FROM (SELECT DISTINCT fire_station FROM s) s LEFT JOIN d ON d.fire_station = s.fire_station GROUP BY ALL"""

ZIP_DISTANCE_TO_STATION_SQL = f"""WITH s AS (
  SELECT 'New York' AS city, facility_name AS station, longitude, latitude FROM ny_firehouses
  UNION ALL SELECT 'San Francisco', CAST(fire_station AS VARCHAR), longitude, latitude FROM sf_station_sites),
z AS (SELECT DISTINCT * FROM zip_areas)
SELECT z.city, z.zip_code, s.station AS nearest_station, CASE WHEN s.station IS NOT NULL THEN {_km('z', 's')} END AS distance_km
FROM z LEFT JOIN s ON s.city = z.city AND {_usable('s')} AND {_usable('z')}
QUALIFY row_number() OVER (PARTITION BY z.zip_code ORDER BY distance_km, station) = 1"""

BATTALION_TRIMMED_STATS_SQL = f"""WITH {SF_TRIMMED_CTE},
k AS (SELECT battalion, year, count(*) AS n, avg(response_s) AS r, stddev_samp(response_s) AS rs, avg(handling_s) AS h,
  stddev_samp(handling_s) AS hs, CAST(quantile_disc(response_s, 0.9) AS BIGINT) AS p FROM sf_trim2 GROUP BY ALL),
a AS (SELECT battalion, year, count(*) AS n FROM sf_pos GROUP BY ALL)
SELECT a.battalion, a.year, coalesce(k.n, 0) AS incidents, a.n - coalesce(k.n, 0) AS removed, r AS mean_response_s, rs AS stddev_response_s,
  h AS mean_handling_s, hs AS stddev_handling_s, p AS p90_response_s
FROM a LEFT JOIN k ON a.battalion IS NOT DISTINCT FROM k.battalion AND a.year = k.year"""

BY_QUERY.update({
    "ny_response_under_load": RESPONSE_UNDER_LOAD_SQL,
    "ny_response_by_traffic_level": RESPONSE_BY_TRAFFIC_LEVEL_SQL,
    "zip_response_significance": ZIP_RESPONSE_SIGNIFICANCE_SQL,
    "ny_alarm_level_transitions": ALARM_LEVEL_TRANSITIONS_SQL,
    "sf_nearest_station_response": NEAREST_STATION_RESPONSE_SQL,
    "cross_city_zip_distance_to_station": ZIP_DISTANCE_TO_STATION_SQL,
    "sf_battalion_trimmed_stats": BATTALION_TRIMMED_STATS_SQL,
})

# ------------------------------------------------------------ runs of several
CITY_REPORTS_SQL = f"""SELECT 'ny_borough' AS report, borough AS area, mean_response_s, stddev_response_s, NULL AS mean_handling_s,
  NULL AS stddev_handling_s, NULL AS incident_count, station_count FROM ({BOROUGH_RESPONSE_REPORT_SQL})
UNION ALL SELECT 'ny_zip', * FROM ({BY_QUERY["ny_zip_response_untrimmed"]})
UNION ALL SELECT 'sf_zip', * FROM ({BY_QUERY["sf_zip_response_trimmed"]})"""

ZIP_REPORTS_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, count(*) AS row_count, CAST(coalesce(sum(incident_count), 0) AS BIGINT) AS incident_total,
  CAST(coalesce(sum(station_count), 0) AS BIGINT) AS station_total FROM ({BY_QUERY[query]})"""
    for report, query in (("new_york_zips", "ny_zip_response_untrimmed"), ("san_francisco_zips", "sf_zip_response_trimmed"),
                          ("map_markers", "map_marker_layer")))

BY_QUERY.update({"city_reports": CITY_REPORTS_SQL, "zip_reports_run": ZIP_REPORTS_RUN_SQL})

# -------------------------------------------------- filled ZIPs and revisions
ZIP_FROM_ALARM_BOX_SQL = f"""WITH {NY_TIMES_CTE},
r AS (SELECT response_s, fire_box AS box, regexp_replace(trim(borough_desc), '^[0-9]+ - ', '') AS b,
  nullif(CASE WHEN regexp_full_match(trim(zip_code), '[0-9]{{5}}(-[0-9]{{4}}|\\.0)?') THEN left(trim(zip_code), 5) END, '99999') AS own FROM ny_t),
z AS (SELECT box, b, own AS z FROM r WHERE box IS NOT NULL AND b IS NOT NULL AND own IS NOT NULL GROUP BY box, b, own
  QUALIFY row_number() OVER (PARTITION BY box, b ORDER BY count(*) DESC, own) = 1)
SELECT coalesce(own, z) AS zip_code, count(*) AS incidents, count(*) FILTER (WHERE own IS NULL AND z IS NOT NULL) AS filled,
  avg(response_s) AS mean_response_s, avg(response_s) FILTER (WHERE own IS NOT NULL) AS own_mean_response_s
FROM r LEFT JOIN z USING (box, b) GROUP BY ALL"""

MONTHLY_FIGURE_REVISIONS_SQL = f"""WITH {SF_TIMES_CTE},
l AS (SELECT DISTINCT CAST(date_trunc('month', data_loaded_at) AS DATE) AS load_month FROM sf_fire_calls),
s AS (SELECT load_month, CAST(date_trunc('month', alarm_ts) AS DATE) AS alarm_month, response_s AS r, handling_s AS h
  FROM l JOIN sf_t ON date_trunc('month', data_loaded_at) <= load_month
  QUALIFY row_number() OVER (PARTITION BY load_month, id ORDER BY data_loaded_at DESC, close_dttm DESC NULLS LAST,
    alarm_dttm DESC NULLS LAST, arrival_dttm DESC NULLS LAST) = 1),
f AS (SELECT alarm_month, load_month, count(*) AS incidents, avg(r) FILTER (WHERE r > 0 AND h > 0) AS mean_response_s,
  avg(h) FILTER (WHERE r > 0 AND h > 0) AS mean_handling_s FROM s WHERE alarm_month IS NOT NULL GROUP BY ALL)
SELECT f.*, f.incidents / e.incidents AS completeness FROM f
LEFT JOIN f e ON e.alarm_month = f.alarm_month AND e.load_month = (SELECT max(load_month) FROM l)"""

BY_QUERY.update({"ny_zip_from_alarm_box": ZIP_FROM_ALARM_BOX_SQL, "sf_monthly_figure_revisions": MONTHLY_FIGURE_REVISIONS_SQL})

SAME_EVENT_CALLS_SQL = f"""WITH RECURSIVE {SF_TIMES_CTE},
p AS (SELECT DISTINCT id, incident_number, alarm_ts, longitude, latitude, {_usable('t')} AND alarm_ts IS NOT NULL AS placed FROM sf_t t),
l AS (SELECT DISTINCT a.id AS x, b.id AS y FROM p a JOIN p b ON a.incident_number = b.incident_number
  UNION SELECT a.id, b.id FROM p a JOIN p b ON b.alarm_ts BETWEEN a.alarm_ts - INTERVAL 900 SECOND AND a.alarm_ts + INTERVAL 900 SECOND
    WHERE a.placed AND b.placed AND {_km('a', 'b')} <= 0.3),
r AS (SELECT DISTINCT id, id AS other FROM p UNION SELECT r.id, l.y FROM r JOIN l ON l.x = r.other)
SELECT r.id, min(other) AS event_id, count(DISTINCT other) AS event_records, count(DISTINCT incident_number) AS event_incidents
FROM r JOIN p ON p.id = r.other GROUP BY r.id"""

BY_QUERY["sf_same_event_calls"] = SAME_EVENT_CALLS_SQL
