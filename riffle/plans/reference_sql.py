"""Reference SQL (DuckDB dialect) stating what several queries return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare the rows with the Spark plans.  The statements use a
different method on purpose: the rolling mean is a range join from the grid
followed by an explicit survivor ordering, not windows over daily profiles.
"""

# Cleaned E. coli samples: exact analyte, raw results only, first '>' and first
# '<' removed, finite decimals only, dates read from a leading y-m-d / y/m/d.
CLEAN_SAMPLES_CTE = r"""
raw AS (
  SELECT a.MonitoringLocationIdentifier AS site, a.StartDate AS date_text,
         r.ResultValue AS value_text
  FROM activities a, UNNEST(a.Results) AS u(r)
  WHERE r.CharacteristicName = '{analyte}'
    AND r.StatisticalBaseCode IS NOT NULL
    AND r.StatisticalBaseCode <> 'Geometric Mean'
),
stripped AS (
  SELECT site, date_text,
         trim(regexp_replace(regexp_replace(value_text, '>', ''), '<', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
  FROM raw
),
parts AS (
  SELECT site, t,
         regexp_extract(date_text, '^([0-9]{4})([-/])([0-9]{1,2})([-/])([0-9]{1,2})([^0-9]|$)', ['y', 's1', 'm', 's2', 'd']) AS p
  FROM stripped
),
samples AS (
  SELECT site,
         CASE WHEN p.y <> '' AND p.s1 = p.s2
              THEN TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) END AS date,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND NOT isinf(TRY_CAST(t AS DOUBLE))
              THEN TRY_CAST(t AS DOUBLE) END AS value
  FROM parts
)
"""

CLEAN_SAMPLES_SQL = "WITH " + CLEAN_SAMPLES_CTE.replace("{analyte}", "Escherichia coli") + "SELECT site, date, value FROM samples"

# Rolling mean: grid = distinct sites x distinct dates; window by range join;
# survivors = first five by (is the day's maximum desc, date desc, value desc).
ROLLING_GEOMEAN_TEMPLATE = "WITH " + CLEAN_SAMPLES_CTE + r""",
keyed AS (SELECT * FROM samples WHERE site IS NOT NULL AND date IS NOT NULL),
grid AS (SELECT s.site, d.date FROM (SELECT DISTINCT site FROM samples WHERE site IS NOT NULL) s, (SELECT DISTINCT date FROM samples WHERE date IS NOT NULL) d),
members AS (
  SELECT g.site, g.date AS eval_date, k.date, k.value
  FROM grid g JOIN keyed k ON k.site = g.site AND k.date > g.date - 30 AND k.date <= g.date
),
stats AS (
  SELECT site, eval_date, count(*) AS n, count(DISTINCT date) AS k, count(*) - count(value) AS n_null
  FROM members GROUP BY site, eval_date
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site, eval_date, date ORDER BY value DESC) AS day_rank
  FROM members
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY site, eval_date
                               ORDER BY (day_rank = 1) DESC, date DESC, value DESC) AS pos
  FROM ranked
),
surv AS (
  SELECT site, eval_date, bool_and(value > 0) AS positive,
         avg(CASE WHEN value > 0 THEN ln(value) END) AS mean_log
  FROM ordered WHERE pos <= 5 GROUP BY site, eval_date
),
cells AS (
  SELECT g.site, g.date, coalesce(s.n, 0) AS n, coalesce(s.k, 0) AS k, coalesce(s.n_null, 0) AS n_null,
         v.positive, v.mean_log
  FROM grid g
  LEFT JOIN stats s ON s.site = g.site AND s.eval_date = g.date
  LEFT JOIN surv v ON v.site = g.site AND v.eval_date = g.date
),
graded AS (
  SELECT site, date, mean_log,
         CASE WHEN n < 5 THEN 'too_few'
              WHEN k > 5 THEN 'too_many_dates'
              WHEN n_null > 0 THEN 'missing_value'
              WHEN NOT positive THEN 'non_positive'
              WHEN n = 5 THEN 'exact'
              ELSE 'trimmed' END AS status
  FROM cells
)
SELECT site, date,
       CASE WHEN status IN ('exact', 'trimmed') THEN round(exp(mean_log), 1) END AS gmean,
       status
FROM graded
"""

ROLLING_GEOMEAN_SQL = ROLLING_GEOMEAN_TEMPLATE.replace("{analyte}", "Escherichia coli")
ROLLING_GEOMEAN_ENTEROCOCCUS_SQL = ROLLING_GEOMEAN_TEMPLATE.replace("{analyte}", "Enterococcus")


def _over_samples(select: str) -> str:
    return "WITH " + CLEAN_SAMPLES_CTE.replace("{analyte}", "Escherichia coli") + select


DISTINCT_DATES_SQL = _over_samples("SELECT DISTINCT date FROM samples")

DISTINCT_SITES_SQL = _over_samples("SELECT DISTINCT site FROM samples")

DUPLICATE_DATES_SQL = _over_samples(
    "SELECT site, date, count(*) AS n FROM samples "
    "WHERE site IS NOT NULL AND date IS NOT NULL GROUP BY site, date HAVING count(*) > 1"
)

EARLIEST_DUPLICATE_SQL = _over_samples(
    "SELECT site, min(date) AS date FROM (SELECT site, date FROM samples "
    "WHERE site IS NOT NULL AND date IS NOT NULL GROUP BY site, date HAVING count(*) > 1) GROUP BY site"
)

SITE_SAMPLING_SUMMARY_SQL = _over_samples(
    "SELECT site, count(*) AS n_samples, count(DISTINCT date) AS n_dates, min(date) AS first_date, "
    "max(date) AS last_date, count(*) - count(value) AS n_null_value, count(*) - count(date) AS n_null_date "
    "FROM samples GROUP BY site"
)

MONTHLY_SAMPLING_COUNTS_SQL = _over_samples(
    "SELECT site, date_trunc('month', date)::DATE AS month, count(*) AS n_samples, count(DISTINCT date) AS n_days "
    "FROM samples WHERE site IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"
)

GEOMETRIC_MEAN_SQL = _over_samples(
    "SELECT site, year(date)::INT AS year, count(*) AS n, "
    "CASE WHEN count(*) = count(CASE WHEN value > 0 THEN 1 END) "
    "THEN exp(avg(CASE WHEN value > 0 THEN ln(value) END)) END AS gmean "
    "FROM samples WHERE site IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"
)

SAMPLE_SERIES_SQL = _over_samples(
    "SELECT site, date, value, 126.0 AS standard, value > 126 AS exceeds FROM samples "
    "WHERE site IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL"
)

DISTINCT_CHARACTERISTICS_SQL = (
    "SELECT DISTINCT r.CharacteristicName AS characteristic FROM activities a, UNNEST(a.Results) AS u(r)"
)

UNNEST_RESULTS_SQL = (
    "SELECT a.ActivityIdentifier, CAST(u.i AS INT) AS result_no, r.CharacteristicName, r.StatisticalBaseCode, "
    "r.ResultValue, r.ResultMeasureUnit, r.ResultDetectionCondition, r.ResultStatusIdentifier, r.ResultComment "
    "FROM activities a, LATERAL (SELECT UNNEST(a.Results) AS r, generate_subscripts(a.Results, 1) AS i) AS u"
)

REQUEST_ATTEMPT_COUNTS_SQL = (
    "SELECT org_id, location_ids, min_date, max_date, count(*) AS n_calls, "
    "count(*) FILTER (WHERE status_code = 200) AS n_200, count(*) FILTER (WHERE status_code = 403) AS n_403, "
    "count(*) FILTER (WHERE status_code = 500) AS n_500, count(*) FILTER (WHERE status_code IS NULL) AS n_no_response "
    "FROM api_requests GROUP BY 1, 2, 3, 4"
)


def _over_means(select: str) -> str:
    """``select`` over ``g``, the rolling means of E. coli samples."""
    return "WITH g AS (" + ROLLING_GEOMEAN_SQL + ") " + select


# Raw E. coli results with their activity and 1-based position.
_RAW_RESULTS = r"""
WITH r AS (
  SELECT a.ActivityIdentifier, CAST(u.i AS INT) AS result_no, a.MonitoringLocationIdentifier, a.StartDate,
         u.r.CharacteristicName, u.r.StatisticalBaseCode, u.r.ResultValue, u.r.ResultMeasureUnit
  FROM activities a, LATERAL (SELECT UNNEST(a.Results) AS r, generate_subscripts(a.Results, 1) AS i) AS u
)
"""

FILTER_CHARACTERISTIC_SQL = _RAW_RESULTS + (
    "SELECT ActivityIdentifier, result_no, MonitoringLocationIdentifier, StartDate, StatisticalBaseCode, ResultValue "
    "FROM r WHERE CharacteristicName = 'Escherichia coli'"
)

DROP_PRECOMPUTED_SQL = FILTER_CHARACTERISTIC_SQL + (
    " AND StatisticalBaseCode IS NOT NULL AND StatisticalBaseCode <> 'Geometric Mean'"
)

CENSORED_SHARE_SQL = (
    "WITH d AS (" + DROP_PRECOMPUTED_SQL + ") "
    "SELECT MonitoringLocationIdentifier AS site, count(*) AS n_results, "
    "count(*) FILTER (WHERE contains(ResultValue, '<')) AS n_below, "
    "count(*) FILTER (WHERE contains(ResultValue, '>')) AS n_above, "
    "(count(*) FILTER (WHERE contains(ResultValue, '<') OR contains(ResultValue, '>')))::DOUBLE / count(*) AS share_censored "
    "FROM d GROUP BY 1"
)

UNIT_CONSISTENCY_SQL = _RAW_RESULTS + (
    "SELECT ResultMeasureUnit AS unit, count(*) AS n_results, count(DISTINCT MonitoringLocationIdentifier) AS n_sites, "
    "coalesce(ResultMeasureUnit = 'MPN/100ml', false) AS expected FROM r "
    "WHERE CharacteristicName = 'Escherichia coli' AND StatisticalBaseCode IS NOT NULL "
    "AND StatisticalBaseCode <> 'Geometric Mean' GROUP BY 1"
)

LOWEST_DUPLICATE_SQL = _over_samples(
    ", days AS (SELECT site, date, count(*) AS n, count(*) - count(value) AS nn, min(value) AS low FROM samples "
    "WHERE site IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1), "
    "firsts AS (SELECT site, min(date) AS date FROM days GROUP BY 1) "
    "SELECT f.site, f.date, CASE WHEN d.nn = 0 THEN d.low END AS value FROM firsts f JOIN days d USING (site, date)"
)

SITE_DATE_GRID_SQL = _over_samples(
    " SELECT s.site, d.date FROM (SELECT DISTINCT site FROM samples WHERE site IS NOT NULL) s, "
    "(SELECT DISTINCT date FROM samples WHERE date IS NOT NULL) d"
)

WINDOW_BOUNDS_SQL = (
    "WITH grid AS (" + SITE_DATE_GRID_SQL + ") SELECT site, date, CAST(date - INTERVAL 30 DAY AS DATE) AS window_start FROM grid"
)

WINDOW_MEMBERS_SQL = _over_samples(
    ", k AS (SELECT * FROM samples WHERE site IS NOT NULL AND date IS NOT NULL), "
    "grid AS (SELECT s.site, d.date FROM (SELECT DISTINCT site FROM samples WHERE site IS NOT NULL) s, "
    "(SELECT DISTINCT date FROM samples WHERE date IS NOT NULL) d) "
    "SELECT g.site, g.date AS eval_date, k.date, k.value FROM grid g "
    "JOIN k ON k.site = g.site AND k.date > g.date - 30 AND k.date <= g.date"
)

TRAILING_COUNT_SQL = (
    "WITH m AS (" + WINDOW_MEMBERS_SQL + "), grid AS (" + SITE_DATE_GRID_SQL + ") "
    "SELECT g.site, g.date, count(m.site) AS n_samples FROM grid g "
    "LEFT JOIN m ON m.site = g.site AND m.eval_date = g.date GROUP BY 1, 2"
)

SAMPLE_SUFFICIENCY_SQL = (
    "WITH t AS (" + TRAILING_COUNT_SQL + ") SELECT site, date, n_samples, "
    "CASE WHEN n_samples < 5 THEN 'under' WHEN n_samples = 5 THEN 'at' ELSE 'over' END AS sufficiency FROM t"
)

EXCLUDE_SITES_SQL = _over_means(
    "SELECT * FROM g WHERE site NOT IN ('LWB-LK-BEACH1', 'WQ000AA-PD-2', 'WQ000AA-PD-7')"
)

CLIP_DATES_SQL = _over_means("SELECT * FROM g WHERE date BETWEEN DATE '2009-10-01' AND DATE '2023-09-30'")

CLIP_VALUES_SQL = _over_means("SELECT * FROM g WHERE gmean BETWEEN 0 AND 500")

DROP_MISSING_SQL = _over_means("SELECT * FROM g WHERE gmean IS NOT NULL")

COMPARE_TO_STANDARD_SQL = _over_means("SELECT site, date, gmean, 126.0 AS standard, gmean > 126 AS exceeds FROM g")

MONTH_LABELS_SQL = _over_means(
    "SELECT site, date, gmean, date_trunc('month', date)::DATE AS month_start, "
    "strftime(date_trunc('month', date), '%m/%d/%y') AS month_label FROM g WHERE gmean IS NOT NULL"
)

GEOMEAN_REPORT_SQL = _over_means(
    "SELECT site, date, gmean, gmean > 126 AS exceeds, strftime(date_trunc('month', date), '%m/%d/%y') AS month_label "
    "FROM g WHERE site NOT IN ('LWB-LK-BEACH1', 'WQ000AA-PD-2', 'WQ000AA-PD-7') "
    "AND date BETWEEN DATE '2009-10-01' AND DATE '2023-09-30' AND gmean BETWEEN 0 AND 500"
)

SITE_LEGEND_SQL = (
    "WITH r AS (" + GEOMEAN_REPORT_SQL + "), s AS (SELECT DISTINCT site FROM r) "
    "SELECT site, CAST(row_number() OVER (ORDER BY site COLLATE \"C\") AS INT) AS legend_order, "
    "CAST((row_number() OVER (ORDER BY site COLLATE \"C\") - 1) % 10 + 1 AS INT) AS style_slot FROM s"
)

GEOMEAN_SERIES_SQL = _over_means(
    "SELECT site, date, gmean, 126.0 AS standard, gmean > 126 AS exceeds, gmean BETWEEN 0 AND 1250 AS in_view "
    "FROM g WHERE gmean IS NOT NULL"
)

SAMPLE_REPORT_SQL = _over_samples(
    "SELECT site, date, value, value > 126 AS exceeds, strftime(date_trunc('month', date), '%m/%d/%y') AS month_label "
    "FROM samples WHERE site IS NOT NULL AND date BETWEEN DATE '2009-10-01' AND DATE '2023-09-30' "
    "AND value BETWEEN 0 AND 2500"
)

GEOMEAN_STATUS_COUNTS_SQL = _over_means("SELECT site, status, count(*) AS n_cells FROM g GROUP BY 1, 2")

EXCEEDANCE_BY_WATER_YEAR_SQL = _over_means(
    "SELECT site, CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INT) AS water_year, "
    "count(*) AS n_means, count(*) FILTER (WHERE gmean > 126) AS n_exceed, max(gmean) AS max_gmean "
    "FROM g WHERE gmean IS NOT NULL GROUP BY 1, 2"
)

LATEST_SITE_STATUS_SQL = _over_means(
    ", latest AS (SELECT site, max(date) FILTER (WHERE gmean IS NOT NULL) AS d, max(date) AS last_date FROM g GROUP BY 1) "
    "SELECT l.site, l.d AS date, a.gmean, a.gmean > 126 AS exceeds, b.status AS last_grid_status FROM latest l "
    "LEFT JOIN g a ON a.site = l.site AND a.date = l.d JOIN g b ON b.site = l.site AND b.date = l.last_date"
)

TOP_EXCEEDING_SITES_SQL = _over_means(
    ", s AS (SELECT site, count(*) AS n_means, count(*) FILTER (WHERE gmean > 126) AS n_exceed FROM g "
    "WHERE gmean IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE gmean > 126) > 0), "
    "r AS (SELECT *, n_exceed::DOUBLE / n_means AS share FROM s) "
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n_exceed DESC, share DESC, site COLLATE \"C\") AS INT) AS rank, "
    "site, n_means, n_exceed, share FROM r) WHERE rank <= 10"
)

EXCEEDANCE_STREAKS_SQL = _over_means(
    ", c AS (SELECT site, date, gmean, coalesce(gmean > 126, false) AS hot, "
    "row_number() OVER (PARTITION BY site ORDER BY date) AS pos FROM g), "
    "h AS (SELECT *, pos - row_number() OVER (PARTITION BY site ORDER BY date) AS run FROM c WHERE hot) "
    "SELECT site, min(date) AS start_date, max(date) AS end_date, count(*) AS n_dates, max(gmean) AS max_gmean "
    "FROM h GROUP BY site, run"
)


# Usable responses: status 200 and a body that is a JSON array.
_USABLE = (
    "SELECT * FROM raw_responses WHERE status_code = 200 AND body IS NOT NULL "
    "AND json_valid(body) AND json_type(body) = 'ARRAY'"
)

QUARANTINE_BAD_RESPONSES_SQL = (
    "SELECT response_id, request_id, status_code, reason, CAST(length(body) AS BIGINT) AS body_chars FROM ("
    "SELECT *, CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status' "
    "WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json' "
    "WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason FROM raw_responses) WHERE reason IS NOT NULL"
)

# One row per element of each usable body, numbered from 1.
_ELEMENTS = (
    "SELECT u.response_id, u.received_at, CAST(e.i AS BIGINT) AS activity_no, e.a FROM (" + _USABLE + ") u, "
    "LATERAL (SELECT UNNEST(CAST(json(u.body) AS JSON[])) AS a, generate_subscripts(CAST(json(u.body) AS JSON[]), 1) AS i) e"
)

NUMBER_ACTIVITIES_SQL = (
    "SELECT response_id, activity_no, a->>'ActivityIdentifier' AS ActivityIdentifier FROM (" + _ELEMENTS + ")"
)

REQUEST_ATTEMPT_SUMMARY_SQL = (
    "WITH c AS (SELECT org_id, location_ids, min_date, max_date, count(*) AS n_calls, "
    "count(*) FILTER (WHERE status_code = 200) AS n_200, count(*) FILTER (WHERE status_code = 403) AS n_403, "
    "count(*) FILTER (WHERE status_code = 500) AS n_500, count(*) FILTER (WHERE status_code IS NULL) AS n_no_response "
    "FROM api_requests GROUP BY 1, 2, 3, 4), "
    "f AS (SELECT q.org_id, q.location_ids, q.min_date, q.max_date, min(u.received_at) AS first_usable_at "
    "FROM (" + _USABLE + ") u JOIN api_requests q USING (request_id) GROUP BY 1, 2, 3, 4) "
    "SELECT c.*, CAST(f.first_usable_at AS TIMESTAMP) AS first_usable_at, c.n_200 > 1 AS repeated_200 FROM c LEFT JOIN f USING (org_id, location_ids, min_date, max_date)"
)

RESUME_FETCH_AFTER_STOP_SQL = (
    "WITH done AS (SELECT DISTINCT q.org_id, q.location_ids, q.min_date, q.max_date FROM api_requests q "
    "JOIN (" + _USABLE + ") u USING (request_id)), "
    "pending AS (SELECT q.* FROM api_requests q ANTI JOIN done USING (org_id, location_ids, min_date, max_date)) "
    "SELECT org_id, location_ids, min_date, max_date, count(*) AS attempts, "
    "arg_max_null(status_code, (requested_at, request_id)) AS last_status FROM pending GROUP BY 1, 2, 3, 4"
)

DEDUPE_RESPONSES_SQL = (
    "SELECT arg_min(r.response_id, (r.received_at, r.response_id)) AS response_id, q.org_id, q.location_ids, "
    "q.min_date, q.max_date, count(*) AS copies FROM raw_responses r JOIN api_requests q USING (request_id) "
    "WHERE r.status_code = 200 GROUP BY q.org_id, q.location_ids, q.min_date, q.max_date, r.body"
)

# Response versions of activities with their change time read as UTC.
_VERSIONS = (
    "SELECT response_id, received_at, a->>'ActivityIdentifier' AS id, "
    "try_strptime(a->>'LastChangeDate', '%Y-%m-%dT%H:%M:%S') AS changed FROM (" + _ELEMENTS + ")"
)

ACTIVITY_CHANGES_SQL = (
    "WITH v AS (SELECT id, max(changed) AS new_change_date FROM (" + _VERSIONS + ") WHERE id IS NOT NULL GROUP BY id), "
    "s AS (SELECT ActivityIdentifier AS id, max(CAST(LastChangeDate AS TIMESTAMP)) AS stored_change_date "
    "FROM activities GROUP BY 1) "
    "SELECT v.id AS ActivityIdentifier, CASE WHEN s.id IS NULL THEN 'new' ELSE 'updated' END AS change, "
    "s.stored_change_date, v.new_change_date FROM v LEFT JOIN s USING (id) "
    "WHERE s.id IS NULL OR v.new_change_date > s.stored_change_date"
)

UPSERT_ACTIVITIES_KEYS_SQL = (
    "WITH c AS (SELECT ActivityIdentifier AS id, CAST(LastChangeDate AS TIMESTAMP) AS changed, 0 AS from_response, "
    "NULL::TIMESTAMP AS received_at, NULL::BIGINT AS response_id FROM activities WHERE ActivityIdentifier IS NOT NULL "
    "UNION ALL SELECT id, changed, 1, CAST(received_at AS TIMESTAMP), response_id FROM (" + _VERSIONS + ") WHERE id IS NOT NULL) "
    "SELECT id AS ActivityIdentifier, arg_max(changed, (changed IS NOT NULL, changed, from_response, received_at, response_id)) "
    "AS LastChangeDate FROM c GROUP BY id"
)


# Text rules restated once for the row-level views below.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_STRIP = "regexp_replace(regexp_replace({v}, '>', ''), '<', '')"
_VALUE = (
    "CASE WHEN regexp_full_match(trim({t}, " + _WS + "), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND NOT isinf(TRY_CAST(trim({t}, " + _WS + ") AS DOUBLE)) THEN TRY_CAST(trim({t}, " + _WS + ") AS DOUBLE) END"
)
_DATE = (
    "(SELECT CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) END "
    "FROM (SELECT regexp_extract({d}, '^([0-9]{{4}})([-/])([0-9]{{1,2}})([-/])([0-9]{{1,2}})([^0-9]|$)', "
    "['y', 's1', 'm', 's2', 'd']) AS p))"
)


def _value(t: str) -> str:
    return _VALUE.replace("{t}", t)


def _date(d: str) -> str:
    return _DATE.format(d=d)


ATTACH_ACTIVITY_SQL = _RAW_RESULTS + (
    "SELECT ActivityIdentifier, result_no, MonitoringLocationIdentifier, StartDate, CharacteristicName, "
    "StatisticalBaseCode, ResultValue FROM r"
)

PROJECT_SAMPLES_SQL = (
    "SELECT MonitoringLocationIdentifier AS site, StartDate AS date_text, ResultValue AS value_text FROM ("
    + DROP_PRECOMPUTED_SQL + ")"
)

STRIP_QUALIFIERS_SQL = (
    "SELECT ActivityIdentifier, result_no, ResultValue AS value_text, " + _STRIP.format(v="ResultValue")
    + " AS stripped FROM (" + DROP_PRECOMPUTED_SQL + ")"
)

PARSE_VALUES_SQL = (
    "SELECT ActivityIdentifier, result_no, stripped, " + _value("stripped") + " AS value FROM (" + STRIP_QUALIFIERS_SQL + ")"
)

PARSE_DATES_SQL = "SELECT ActivityIdentifier, StartDate, " + _date("StartDate") + " AS date FROM activities"

SITE_SAMPLES_SQL = _over_samples("SELECT site, date, value FROM samples WHERE site = 'LWB-LK-BEACH1'")

SORT_SAMPLES_SQL = (
    "WITH " + CLEAN_SAMPLES_CTE.replace("{analyte}", "Escherichia coli").replace(
        "SELECT site,\n         CASE WHEN p.y", "SELECT site, date_text,\n         CASE WHEN p.y"
    ).replace("SELECT site, t,\n", "SELECT site, date_text, t,\n")
    + "SELECT site, date, value FROM samples ORDER BY site ASC NULLS LAST, date_text ASC NULLS LAST"
)

UNPARSEABLE_VALUES_SQL = (
    "SELECT * FROM (SELECT ActivityIdentifier, result_no, MonitoringLocationIdentifier AS site, StartDate AS date_text, "
    "ResultValue AS value_text, CASE "
    "WHEN " + _value(_STRIP.format(v="ResultValue")) + " IS NULL AND " + _date("StartDate") + " IS NULL THEN 'both' "
    "WHEN " + _value(_STRIP.format(v="ResultValue")) + " IS NULL THEN 'value' "
    "WHEN " + _date("StartDate") + " IS NULL THEN 'date' END AS problem FROM (" + DROP_PRECOMPUTED_SQL + ")) "
    "WHERE problem IS NOT NULL"
)

CHARACTERISTIC_INVENTORY_SQL = _RAW_RESULTS + (
    "SELECT CharacteristicName AS characteristic, count(*) AS n_results, count(DISTINCT ActivityIdentifier) AS n_activities, "
    "count(DISTINCT MonitoringLocationIdentifier) AS n_sites, min(" + _date("StartDate") + ") AS first_date, "
    "max(" + _date("StartDate") + ") AS last_date FROM r GROUP BY 1"
)

ORPHAN_SAMPLES_SQL = _over_samples(
    ", per AS (SELECT site, count(*) AS n_samples, min(date) AS first_date, max(date) AS last_date FROM samples GROUP BY 1), "
    "orphans AS (SELECT * FROM per WHERE site IS NULL OR site NOT IN (SELECT location_id FROM monitoring_locations)), "
    "norm AS (SELECT lower(trim(location_id)) AS k, min(location_id) AS near_match FROM monitoring_locations "
    "GROUP BY 1 HAVING count(*) = 1) "
    "SELECT o.site, o.n_samples, o.first_date, o.last_date, n.near_match FROM orphans o "
    "LEFT JOIN norm n ON lower(trim(o.site)) = n.k"
)

ROUND_GEOMEAN_SQL = "SELECT site, year, round(gmean, 1) AS gmean FROM (" + GEOMETRIC_MEAN_SQL + ")"

SCOPED_SCAN_SQL = (
    "SELECT ActivityIdentifier, OrganizationIdentifier, MonitoringLocationIdentifier, ActivityTypeCode, StartDate, "
    "StartTime, CAST(LastChangeDate AS TIMESTAMP) AS LastChangeDate, Results FROM activities WHERE OrganizationIdentifier = 'LWB' AND MonitoringLocationIdentifier IN ('LWB-LK-BEACH1') "
    "AND " + _date("StartDate") + " BETWEEN DATE '2021-10-01' AND DATE '2023-09-30'"
)

GEOMEAN_VS_PRECOMPUTED_SQL = (
    "WITH g AS (" + ROLLING_GEOMEAN_SQL + "), lab AS ("
    + _RAW_RESULTS + "SELECT ActivityIdentifier, MonitoringLocationIdentifier AS site, " + _date("StartDate")
    + " AS date, " + _value(_STRIP.format(v="ResultValue")) + " AS lab_gmean FROM r "
    "WHERE CharacteristicName = 'Escherichia coli' AND StatisticalBaseCode = 'Geometric Mean') "
    "SELECT l.ActivityIdentifier, l.site, l.date, l.lab_gmean, g.gmean, g.status, l.lab_gmean - g.gmean AS difference "
    "FROM lab l LEFT JOIN g ON g.site = l.site AND g.date = l.date"
)


FLATTEN_RESULTS_SQL = (
    "SELECT a.ActivityIdentifier, a.OrganizationIdentifier, a.MonitoringLocationIdentifier, a.ActivityTypeCode, "
    "a.StartDate, a.StartTime, CAST(a.LastChangeDate AS TIMESTAMP) AS LastChangeDate, CAST(u.i AS INT) AS result_no, "
    "u.r.CharacteristicName, u.r.StatisticalBaseCode, u.r.ResultValue, u.r.ResultMeasureUnit, "
    "u.r.ResultDetectionCondition, u.r.ResultStatusIdentifier, u.r.ResultComment "
    "FROM activities a, LATERAL (SELECT UNNEST(a.Results) AS r, generate_subscripts(a.Results, 1) AS i) AS u"
)

ALIGN_RESULTS_SQL = (
    "SELECT 'stored' AS source, ActivityIdentifier, result_no, CharacteristicName, StatisticalBaseCode, ResultValue, "
    "ResultMeasureUnit, ResultDetectionCondition, ResultStatusIdentifier, ResultComment FROM (" + UNNEST_RESULTS_SQL + ") "
    "UNION ALL "
    "SELECT 'response', e.a->>'ActivityIdentifier', CAST(x.i AS INT), x.r->>'CharacteristicName', "
    "x.r->>'StatisticalBaseCode', x.r->>'ResultValue', x.r->>'ResultMeasureUnit', x.r->>'ResultDetectionCondition', "
    "x.r->>'ResultStatusIdentifier', x.r->>'ResultComment' FROM (" + _ELEMENTS + ") e, "
    "LATERAL (SELECT UNNEST(CAST(e.a->'Results' AS JSON[])) AS r, "
    "generate_subscripts(CAST(e.a->'Results' AS JSON[]), 1) AS i) AS x"
)


# Stored activities with re-fetched versions merged in: the newest
# LastChangeDate wins (nulls lose), then a response over a stored row, then
# the later arrival, then the larger response id.
_RESULT_TYPE = (
    '[{"CharacteristicName":"VARCHAR","StatisticalBaseCode":"VARCHAR","ResultValue":"VARCHAR",'
    '"ResultMeasureUnit":"VARCHAR","ResultDetectionCondition":"VARCHAR","ResultStatusIdentifier":"VARCHAR",'
    '"ResultComment":"VARCHAR"}]'
)

MERGED_ACTIVITIES_CTE = (
    "merged AS (SELECT unnest(v) FROM (SELECT arg_max(row, prec) AS v FROM ("
    "SELECT ActivityIdentifier AS id, struct_pack(ActivityIdentifier, OrganizationIdentifier, MonitoringLocationIdentifier, "
    "ActivityTypeCode, StartDate, StartTime, LastChangeDate := CAST(LastChangeDate AS TIMESTAMP), Results) AS row, "
    "(LastChangeDate IS NOT NULL, CAST(LastChangeDate AS TIMESTAMP), 0, NULL::TIMESTAMP, NULL::BIGINT) AS prec "
    "FROM activities WHERE ActivityIdentifier IS NOT NULL "
    "UNION ALL "
    "SELECT a->>'ActivityIdentifier', struct_pack(ActivityIdentifier := a->>'ActivityIdentifier', "
    "OrganizationIdentifier := a->>'OrganizationIdentifier', MonitoringLocationIdentifier := a->>'MonitoringLocationIdentifier', "
    "ActivityTypeCode := a->>'ActivityTypeCode', StartDate := a->>'StartDate', StartTime := a->>'StartTime', "
    "LastChangeDate := try_strptime(a->>'LastChangeDate', '%Y-%m-%dT%H:%M:%S'), "
    "Results := json_transform(a->'Results', '" + _RESULT_TYPE + "')), "
    "(try_strptime(a->>'LastChangeDate', '%Y-%m-%dT%H:%M:%S') IS NOT NULL, "
    "try_strptime(a->>'LastChangeDate', '%Y-%m-%dT%H:%M:%S'), 1, CAST(received_at AS TIMESTAMP), response_id) "
    "FROM (" + _ELEMENTS + ") WHERE a->>'ActivityIdentifier' IS NOT NULL"
    ") GROUP BY id))"
)

PUBLISH_GEOMEANS_SQL = (
    "WITH " + MERGED_ACTIVITIES_CTE + ", g AS ("
    + ROLLING_GEOMEAN_SQL.replace("FROM activities a, UNNEST(a.Results)", "FROM merged a, UNNEST(a.Results)")
    + ") SELECT site, date, gmean, status, gmean > 126 AS exceeds FROM g"
)

GEOMEAN_CHANGE_LOG_SQL = (
    "WITH " + MERGED_ACTIVITIES_CTE + ", "
    "o AS (" + ROLLING_GEOMEAN_SQL + "), "
    "n AS (" + ROLLING_GEOMEAN_SQL.replace("FROM activities a, UNNEST(a.Results)", "FROM merged a, UNNEST(a.Results)") + ") "
    "SELECT coalesce(o.site, n.site) AS site, coalesce(o.date, n.date) AS date, o.gmean AS old_gmean, o.status AS old_status, "
    "n.gmean AS new_gmean, n.status AS new_status FROM o FULL OUTER JOIN n ON o.site = n.site AND o.date = n.date "
    "WHERE o.status IS NULL OR n.status IS NULL OR o.gmean IS DISTINCT FROM n.gmean OR o.status IS DISTINCT FROM n.status"
)

STREAM_DAILY_COUNTS_SQL = _over_samples(
    "SELECT site, date, count(*) AS n_samples, count(*) - count(value) AS n_null_value FROM samples "
    "WHERE site IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"
)

STREAM_EXCEEDANCE_ALERTS_SQL = _over_means("SELECT site, date, gmean FROM g WHERE gmean > 126")

STREAM_ROLLING_GEOMEAN_SQL = PUBLISH_GEOMEANS_SQL
