"""Independent SQL statements of what the engagement jobs return, for DuckDB
over the raw tables registered as views under their own names (hits,
account_days, web_articles, tablet_articles). Tests compare each job with its
statement at the default run date. They are written from the definitions,
directly (distinct counts, joins, `quantile_cont`), not from the Spark plans.
"""

from __future__ import annotations

from readerpulse.spec import PUBLISHED_SECTION_COLUMNS, KNOWN_PRODUCTS, METRICS, SECTION_PATTERNS, WIDE_ORDER, section_column, section_label, section_labels

AS_OF = "DATE '2026-03-02'"
_products = ", ".join("'" + p.lower().replace("'", "''") + "'" for p in KNOWN_PRODUCTS)


def _section_case(expr: str, web: bool) -> str:
    parts = []
    for p in SECTION_PATTERNS:
        if p == "front" and not web:
            continue
        parts.append(f"WHEN strpos(lower({expr}), '{p}') > 0 THEN '{section_label(p)}'")
    return "CASE " + " ".join(parts) + " ELSE 'Other' END"


DEVICE = """CASE WHEN strpos(lower(product),'iphone app')>0 OR strpos(lower(product),'android app')>0
  OR strpos(lower(product),'ios app')>0 THEN 'Mobile'
  WHEN strpos(lower(product),'ipad')>0 OR strpos(lower(product),'android tablet')>0
  OR strpos(lower(product),'kindle')>0 THEN 'Tablet'
  WHEN lower(product) = '' THEN 'Unknown' ELSE 'Desktop' END"""
DEVICE_TYPE = """CASE WHEN strpos(lower(product),'iphone')>0 THEN 'IPhone'
  WHEN strpos(lower(product),'android')>0 THEN 'Android'
  WHEN strpos(lower(product),'ios app')>0 THEN 'IPhone'
  WHEN strpos(lower(product),'ipad')>0 THEN 'IPad'
  WHEN strpos(lower(product),'kindle')>0 THEN 'Kindle'
  WHEN lower(product) = '' THEN 'Unknown' ELSE 'Website' END"""

WINDOW_CTE = f"""win AS (
  SELECT *, CAST(date_trunc('week', activity_date) AS DATE) + 6 AS period_active,
         CAST(datediff('day', CAST(date_trunc('week', activity_date) AS DATE) + 6, {AS_OF} + 6) AS BIGINT) AS roll_cont_weeks,
         isodow(activity_date) >= 6 AS is_weekend
  FROM hits
  WHERE activity_date BETWEEN {AS_OF} - 91 AND {AS_OF} - 8
    AND customer_id IS NOT NULL AND lower(product) IN ({_products}))"""

SCAN_EVENT_WINDOW_SQL = f"WITH {WINDOW_CTE} SELECT * FROM win"

PRODUCT_DEVICES_SQL = f"""SELECT product AS Product, lower(product) IN ({_products}) AS known,
  {DEVICE} AS Device, {DEVICE_TYPE} AS Device_Type
FROM (SELECT DISTINCT product FROM hits WHERE product IS NOT NULL)"""


def _usage_select(group_product: bool) -> str:
    prod = "product" if group_product else "'All'"
    dev = DEVICE if group_product else "'All'"
    dtype = DEVICE_TYPE if group_product else "'All'"
    group = "customer_id, period_active, product" if group_product else "customer_id, period_active"
    return f"""SELECT customer_id AS userid, {AS_OF} AS period_current, period_active,
  min(roll_cont_weeks) AS roll_cont_weeks, 'Past 12 weeks usage' AS Product_usage_duration,
  {('min(' + dev + ')') if group_product else dev} AS Device,
  {('min(' + dtype + ')') if group_product else dtype} AS Device_Type,
  {('min(product)') if group_product else prod} AS Product,
  CAST(datediff('day', max(activity_date), {AS_OF}) AS BIGINT) AS Recency,
  CAST(count(DISTINCT activity_date) AS BIGINT) AS active_days,
  CAST(count(DISTINCT CASE WHEN is_weekend THEN activity_date END) AS BIGINT) AS weekend,
  CAST(count(DISTINCT CASE WHEN NOT is_weekend THEN activity_date END) AS BIGINT) AS weekdays,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE event_type = '0') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event_type = '0' AND previous_hit_page_name = 'search results') AS BIGINT) AS views_from_search,
  CAST(sum(is_comment) AS BIGINT) AS comments, CAST(sum(is_share) AS BIGINT) AS shares,
  CAST(sum(is_save_add) AS BIGINT) AS favourite_adds, CAST(sum(is_save_remove) AS BIGINT) AS favourite_removes,
  CAST(sum(is_video_play) AS BIGINT) AS video_starts, CAST(sum(is_video_complete) AS BIGINT) AS video_completes
FROM win GROUP BY {group}"""


def _dwell_select(group_product: bool) -> str:
    group = "customer_id, period_active, product" if group_product else "customer_id, period_active"
    return f"""SELECT customer_id AS userid, {AS_OF} AS period_current, period_active,
  min(roll_cont_weeks) AS roll_cont_weeks, 'Past 12 weeks usage' AS Product_usage_duration,
  {('min(' + DEVICE + ')') if group_product else "'All'"} AS Device,
  {('min(' + DEVICE_TYPE + ')') if group_product else "'All'"} AS Device_Type,
  {'min(product)' if group_product else "'All'"} AS Product,
  round(sum(time_spent_secs) / 60.0) AS DWELL_MINS
FROM win WHERE time_spent_secs > 0 GROUP BY {group}"""


WEEKLY_USAGE_SQL = f"WITH {WINDOW_CTE} {_usage_select(True)}"
WEEKLY_USAGE_ALL_SQL = f"WITH {WINDOW_CTE} {_usage_select(False)}"
WEEKLY_DWELL_SQL = f"WITH {WINDOW_CTE} {_dwell_select(True)}"
WEEKLY_DWELL_ALL_SQL = f"WITH {WINDOW_CTE} {_dwell_select(False)}"
USAGE_OVERALL_SQL = f"WITH {WINDOW_CTE} {_usage_select(True)} UNION ALL BY NAME {_usage_select(False)}"
DWELL_OVERALL_SQL = f"WITH {WINDOW_CTE} {_dwell_select(True)} UNION ALL BY NAME {_dwell_select(False)}"

MASTER_CTE = f"""{WINDOW_CTE},
usage AS ({_usage_select(True)} UNION ALL BY NAME {_usage_select(False)}),
dwell AS ({_dwell_select(True)} UNION ALL BY NAME {_dwell_select(False)}),
master AS (SELECT u.*, d.DWELL_MINS AS dwell_mins FROM usage u LEFT JOIN dwell d
  ON u.userid = d.userid AND u.period_active = d.period_active AND u.Product = d.Product)"""
USAGE_WITH_DWELL_SQL = f"WITH {MASTER_CTE} SELECT * FROM master"

_HORIZONS = ((1, 2, 5), (2, 4, 10), (4, 8, 20), (12, 26, 65))
_horizon_parts = []
for _n, _w, _k in _HORIZONS:
    _horizon_parts.append(f"""SELECT userid, min(period_current) AS period_current, 'Recent {_n} week usage' AS Product_usage_duration,
  Device, Device_Type, Product, min(Recency) AS recency,
  CAST(sum(active_days) AS BIGINT) AS active_days, CAST(sum(weekend) AS BIGINT) AS weekend,
  round(sum(weekend) / {_w}.0, 2) * 100 AS weekend_pct,
  CAST(sum(weekdays) AS BIGINT) AS weekday, round(sum(weekdays) / {_k}.0, 2) * 100 AS weekday_pct,
  CAST(sum(events) AS BIGINT) AS events, CAST(sum(sessions) AS BIGINT) AS sessions,
  CAST(sum(views) AS BIGINT) AS views, CAST(sum(views_from_search) AS BIGINT) AS views_from_search,
  CAST(sum(comments) AS BIGINT) AS comments, CAST(sum(shares) AS BIGINT) AS shares,
  CAST(sum(favourite_adds) AS BIGINT) AS favourite_adds, CAST(sum(favourite_removes) AS BIGINT) AS favourite_removes,
  CAST(sum(video_starts) AS BIGINT) AS video_starts, CAST(sum(video_completes) AS BIGINT) AS video_completes,
  sum(dwell_mins) AS dwell_mins
FROM master WHERE roll_cont_weeks BETWEEN 14 AND {7 * (_n + 1)}
GROUP BY userid, Device, Device_Type, Product""")
HORIZON_CTE = f"{MASTER_CTE},\nhorizon AS ({' UNION ALL '.join(_horizon_parts)})"
HORIZON_USAGE_SQL = f"WITH {HORIZON_CTE} SELECT * FROM horizon"

_long_parts = [
    f"SELECT userid, period_current, Device, Device_Type, Product_usage_duration, Product, recency, "
    f"'{m.name}' AS metric_name, CAST({m.source} AS DOUBLE) AS metric_value FROM horizon WHERE {m.source} > 0"
    for m in METRICS
]
LONG_CTE = f"{HORIZON_CTE},\nlong AS ({' UNION ALL '.join(_long_parts)})"
UNPIVOT_METRICS_SQL = f"WITH {LONG_CTE} SELECT * FROM long"

_COHORT = "period_current, Product_usage_duration, Device, Device_Type, Product, metric_name"
CUTS_CTE = f"""{LONG_CTE},
cuts AS (SELECT {_COHORT}, CAST(count(*) AS BIGINT) AS n_values,
  quantile_cont(metric_value, 0.33) AS metric_value_low_pct,
  quantile_cont(metric_value, 0.66) AS metric_value_high_pct
  FROM long GROUP BY {_COHORT})"""
COHORT_PERCENTILES_SQL = f"WITH {CUTS_CTE} SELECT * FROM cuts"

BANDS_CTE = f"""{CUTS_CTE},
bands AS (SELECT l.*, c.metric_value_low_pct, c.metric_value_high_pct,
  CASE WHEN l.metric_value >= round(c.metric_value_high_pct, 9) THEN '3 - High'
       WHEN l.metric_value > round(c.metric_value_low_pct, 9) THEN '2 - Medium'
       ELSE '1 - Low' END AS metric_value_bin
  FROM long l JOIN cuts c USING ({_COHORT}))"""
METRIC_BANDS_SQL = f"WITH {BANDS_CTE} SELECT * FROM bands"

_by_prefix = {m.prefix: m for m in METRICS}
_wide_cols = []
for _p in WIDE_ORDER:
    _m = _by_prefix[_p]
    _wide_cols.append(f"coalesce(max(metric_value) FILTER (WHERE metric_name = '{_m.name}'), 0) AS {_p}_value")
    _wide_cols.append(f"coalesce(max(metric_value_bin) FILTER (WHERE metric_name = '{_m.name}'), '1 - Low') AS {_p}_cat")
WIDE_CTE = f"""{BANDS_CTE},
wide AS (SELECT userid, period_current, Product_usage_duration, Device, Device_Type AS Device_type, Product,
  max(recency) AS recency, {', '.join(_wide_cols)}
  FROM bands GROUP BY userid, period_current, Product_usage_duration, Device, Device_Type, Product
  HAVING count(*) FILTER (WHERE metric_name = 'Active Days') > 0)"""
METRICS_WIDE_SQL = f"WITH {WIDE_CTE} SELECT * FROM wide"

ELIGIBLE_CTE = f"""elig AS (
  SELECT *, try_strptime(substr(contractStartDate, 1, 10), '%Y-%m-%d')::DATE AS cstart FROM account_days
  WHERE snapshot_date BETWEEN {AS_OF} - 91 AND {AS_OF} - 1
    AND substr(mpc, 1, 2) IN ('MP', 'TI') AND printOrDigiFlag IN ('Digital', 'Digi-Print', 'Print')
    AND regexp_matches(substr(contractStartDate, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND try_strptime(substr(contractStartDate, 1, 10), '%Y-%m-%d') IS NOT NULL)"""
ELIGIBLE_ACCOUNTS_SQL = f"WITH {ELIGIBLE_CTE} SELECT * FROM elig"

_outcome_parts = []
for _label, _n in (("Recent 1 week usage", 1), ("Recent 2 week usage", 2), ("Recent 4 week usage", 4),
                   ("Recent 12 week usage", 12), ("All", 12)):
    _outcome_parts.append(f"""SELECT cur.cpn AS userid, {AS_OF} AS period_current, '{_label}' AS Product_usage_duration,
  t.contract_start_date, t.Tenure_days, t.Tenure_months, t.Tenure_years,
  cur.mpc_current, cur.mpc_type_current, CAST(1 AS BIGINT) AS active_current,
  CAST(CASE WHEN nx.cpn IS NULL THEN 0 ELSE 1 END AS BIGINT) AS active_next,
  CAST(CASE WHEN nx.cpn IS NULL THEN 1 ELSE 0 END AS BIGINT) AS outcome_churn
FROM (SELECT cpn, max(mpc) AS mpc_current, max(printOrDigiFlag) AS mpc_type_current FROM elig
      WHERE subscriptionStatusCode = 'Active' AND snapshot_date BETWEEN {AS_OF} - {7 * _n + 7} AND {AS_OF} - 8
      GROUP BY cpn) cur
LEFT JOIN (SELECT DISTINCT cpn FROM elig WHERE subscriptionStatusCode = 'Active'
           AND snapshot_date BETWEEN {AS_OF} - 7 AND {AS_OF} - 1) nx ON nx.cpn = cur.cpn
LEFT JOIN tenure t ON t.cpn = cur.cpn""")
OUTCOME_CTE = f"""{ELIGIBLE_CTE},
tenure AS (SELECT cpn, max(cstart) AS contract_start_date,
  CAST(max(datediff('day', cstart, {AS_OF})) AS BIGINT) AS Tenure_days,
  max(round(datediff('day', cstart, {AS_OF}) / 30.5)) AS Tenure_months,
  max(round(datediff('day', cstart, {AS_OF}) / 365.25, 1)) AS Tenure_years
  FROM elig WHERE subscriptionStatusCode = 'Active' AND snapshot_date BETWEEN {AS_OF} - 7 AND {AS_OF} - 2
  GROUP BY cpn),
outcome AS ({' UNION ALL '.join(_outcome_parts)})"""
HORIZON_OUTCOME_SQL = f"WITH {OUTCOME_CTE} SELECT * FROM outcome"

CHURN_BY_PACK_CODE_SQL = f"""WITH {OUTCOME_CTE}
SELECT Product_usage_duration, mpc_current, mpc_type_current, CAST(count(*) AS BIGINT) AS subscribers,
  CAST(sum(outcome_churn) AS BIGINT) AS churners, sum(outcome_churn) / count(*) AS churn_rate
FROM outcome GROUP BY ALL"""

WEB_SECTIONS_CTE = f"""web AS (SELECT DISTINCT Key, {_section_case('SectionLevel2', True)} AS Section
  FROM web_articles WHERE snapshot_date BETWEEN {AS_OF} - 150 AND {AS_OF} - 8 AND Key IS NOT NULL)"""
TABLET_SECTIONS_CTE = f"""tab AS (SELECT DISTINCT articleId AS Key, {_section_case('sectionName', False)} AS Section
  FROM tablet_articles)"""
DIM_CTE = f"""{WEB_SECTIONS_CTE}, {TABLET_SECTIONS_CTE},
dim AS (SELECT * FROM web UNION SELECT * FROM tab)"""
CLASSIFY_WEB_SECTION_SQL = f"WITH {WEB_SECTIONS_CTE} SELECT * FROM web"
CLASSIFY_TABLET_SECTION_SQL = f"WITH {TABLET_SECTIONS_CTE} SELECT * FROM tab"
SECTION_DIMENSION_SQL = f"WITH {DIM_CTE} SELECT * FROM dim"
CATALOGUE_CONFLICTS_SQL = f"""WITH {DIM_CTE}
SELECT Key, CAST(count(*) AS BIGINT) AS n_sections, list_sort(list(Section)) AS sections,
  Key IN (SELECT Key FROM web) AS in_web, Key IN (SELECT Key FROM tab) AS in_tablet
FROM dim GROUP BY Key HAVING count(*) >= 2"""

READS_CTE = f"""{WINDOW_CTE}, {DIM_CTE},
r0 AS (SELECT DISTINCT customer_id, activity_date, content_id, product, period_active, roll_cont_weeks FROM win),
reads AS (SELECT r0.customer_id AS userid, activity_date, period_active, roll_cont_weeks, content_id AS Key,
  product AS Product,
  CASE WHEN lower(product) IN ('brackwater puzzles', 'brackwater sunday puzzles') THEN 'Puzzles'
       WHEN lower(product) = 'brackwater member+' THEN 'Member+'
       ELSE coalesce(dim.Section, 'Other') END AS final_Section
  FROM r0 LEFT JOIN dim ON dim.Key = r0.content_id)"""
SECTION_READS_SQL = f"WITH {READS_CTE} SELECT * FROM reads"
DAILY_CTE = f"""{READS_CTE},
daily AS (SELECT userid, {AS_OF} AS period_current, activity_date, min(period_active) AS period_active,
  min(roll_cont_weeks) AS roll_cont_weeks, final_Section, CAST(count(DISTINCT Key) AS BIGINT) AS art_cnt
  FROM reads GROUP BY userid, activity_date, final_Section)"""
SECTION_DAILY_COUNTS_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"
_sec_cols = ", ".join(
    f"CAST(coalesce(sum(art_cnt) FILTER (WHERE final_Section = '{lab}'), 0) AS BIGINT) AS \"{section_column(lab)}\""
    for lab in section_labels())
DAILY_WIDE_CTE = f"""{DAILY_CTE},
dwide AS (SELECT userid, period_current, activity_date, period_active, roll_cont_weeks, {_sec_cols}
  FROM daily GROUP BY userid, period_current, activity_date, period_active, roll_cont_weeks)"""
SECTION_DAILY_WIDE_SQL = f"WITH {DAILY_WIDE_CTE} SELECT * FROM dwide"
_hsec_parts = []
for _n, _w, _k in _HORIZONS:
    cols = ", ".join(f"CAST(sum(\"{section_column(lab)}\") AS BIGINT) AS \"{section_column(lab)}\"" for lab in section_labels())
    _hsec_parts.append(f"""SELECT userid, min(period_current) AS period_current, 'Recent {_n} week usage' AS Product_usage_duration, {cols}
  FROM dwide WHERE roll_cont_weeks BETWEEN 14 AND {7 * (_n + 1)} GROUP BY userid""")
HSEC_CTE = f"{DAILY_WIDE_CTE},\nhsec AS ({' UNION ALL '.join(_hsec_parts)})"
HORIZON_SECTIONS_SQL = f"WITH {HSEC_CTE} SELECT * FROM hsec"

DASH_CTE = f"""{BANDS_CTE}, {OUTCOME_CTE.replace(ELIGIBLE_CTE, ELIGIBLE_CTE)},
dash AS (SELECT o.userid, o.period_current, o.Product_usage_duration, o.mpc_current, o.mpc_type_current,
  o.outcome_churn, coalesce(b.Device, 'No usage') AS Device, coalesce(b.Device_Type, 'No usage') AS Device_Type,
  coalesce(b.Product, 'No usage') AS Product, coalesce(b.metric_name, 'No usage') AS metric_name,
  coalesce(b.metric_value, 0) AS metric_value, coalesce(b.metric_value_bin, 'No usage') AS metric_value_bin
  FROM outcome o LEFT JOIN bands b ON b.userid = o.userid AND b.Product_usage_duration = o.Product_usage_duration
  WHERE o.Product_usage_duration <> 'All')"""
DASHBOARD_METRICS_SQL = f"WITH {DASH_CTE} SELECT * FROM dash"
_metric_names = ", ".join(f"'{m.name}'" for m in METRICS)


def _view_sql(keys: str) -> str:
    return f"""WITH {DASH_CTE}
SELECT {AS_OF} AS period_current, Product_usage_duration, {keys}, metric_name, metric_value_bin, avg(metric_value) AS value
FROM dash WHERE metric_name IN ({_metric_names}) GROUP BY Product_usage_duration, {keys}, metric_name, metric_value_bin
UNION ALL
SELECT {AS_OF}, Product_usage_duration, {keys}, 'Users', metric_value_bin, CAST(count(DISTINCT userid) AS DOUBLE)
FROM dash WHERE metric_name = 'Active Days' GROUP BY Product_usage_duration, {keys}, metric_value_bin
UNION ALL
SELECT {AS_OF}, Product_usage_duration, {keys}, metric_name, metric_value_bin, CAST(count(DISTINCT userid) AS DOUBLE)
FROM dash WHERE metric_name = 'No usage' GROUP BY Product_usage_duration, {keys}, metric_name, metric_value_bin"""


DASHBOARD_PRODUCT_VIEW_SQL = _view_sql("Device, Device_Type, Product")
DASHBOARD_PACK_VIEW_SQL = _view_sql("mpc_current, mpc_type_current")


def _rate_sql(keys: str, out_keys: str, period: str, digital: bool, counts: bool) -> str:
    where = "WHERE mpc_type_current IN ('Digital', 'Digi-Print')" if digital else ""
    extra = ("CAST(count(DISTINCT userid) AS BIGINT) AS users, "
             "CAST(count(DISTINCT userid) FILTER (WHERE outcome_churn = 1) AS BIGINT) AS churners, ") if counts else ""
    return f"""WITH {DASH_CTE}
SELECT {AS_OF} AS {period}, {out_keys}, {extra}
  round(count(DISTINCT userid) FILTER (WHERE outcome_churn = 1) / count(DISTINCT userid), 3) AS outcome_churn_rate
FROM dash {where} GROUP BY {keys}
HAVING count(DISTINCT userid) FILTER (WHERE outcome_churn = 1) > 0"""


CHURN_RATE_BY_PACK_SQL = _rate_sql(
    "Product_usage_duration, mpc_type_current, metric_name, metric_value_bin",
    "Product_usage_duration, mpc_type_current AS mpc_type, metric_name, metric_value_bin", "period", True, False)
CHURN_RATE_BY_PRODUCT_SQL = _rate_sql(
    "Product_usage_duration, Product, metric_name, metric_value_bin",
    "Product_usage_duration, Product, metric_name, metric_value_bin", "period", True, False)
CHURN_RATE_BY_BAND_SQL = _rate_sql(
    "Product_usage_duration, metric_name, metric_value_bin",
    "Product_usage_duration, metric_name, metric_value_bin", "period_current", False, True)

IDLE_SUBSCRIBERS_SQL = f"""WITH {HORIZON_CTE}, {OUTCOME_CTE}
SELECT userid, period_current, Product_usage_duration, mpc_current, mpc_type_current, outcome_churn
FROM outcome o WHERE Product_usage_duration <> 'All'
  AND NOT EXISTS (SELECT 1 FROM horizon h WHERE h.userid = o.userid AND h.Product_usage_duration = o.Product_usage_duration)"""

_rollup_cols = []
for _m in METRICS:
    _rollup_cols.append(f"CAST(round(w.{_m.prefix}_value) AS BIGINT) AS {_m.prefix}_value")
    _rollup_cols.append(f"w.{_m.prefix}_cat")
ROLLUP_CTE = f"""{WIDE_CTE}, {OUTCOME_CTE},
rollup AS (SELECT w.userid, strftime(w.period_current, '%Y-%m-%d') AS period_current, w.Product_usage_duration,
  w.Device, w.Device_type, w.Product, CAST(round(w.recency) AS BIGINT) AS recency, {', '.join(_rollup_cols)},
  coalesce(strftime(o.contract_start_date, '%Y-%m-%d'), '9999-12-31') AS C_contract_start_date,
  coalesce(o.Tenure_days, 0) AS C_Tenure_days, coalesce(o.Tenure_months, 0) AS C_Tenure_months,
  coalesce(o.Tenure_years, 0) AS C_Tenure_years, coalesce(o.mpc_current, 'Unknown') AS mpc_current,
  coalesce(o.mpc_type_current, 'Unknown') AS mpc_type_current, o.outcome_churn
  FROM wide w JOIN outcome o ON o.userid = w.userid AND o.Product_usage_duration = w.Product_usage_duration)"""
ENGAGEMENT_ROLLUP_SQL = f"WITH {ROLLUP_CTE} SELECT * FROM rollup"

ALL = {
    "scan_event_window": SCAN_EVENT_WINDOW_SQL,
    "product_devices": PRODUCT_DEVICES_SQL,
    "weekly_usage": WEEKLY_USAGE_SQL,
    "weekly_usage_all": WEEKLY_USAGE_ALL_SQL,
    "weekly_dwell": WEEKLY_DWELL_SQL,
    "weekly_dwell_all": WEEKLY_DWELL_ALL_SQL,
    "usage_overall": USAGE_OVERALL_SQL,
    "dwell_overall": DWELL_OVERALL_SQL,
    "usage_with_dwell": USAGE_WITH_DWELL_SQL,
    "horizon_usage": HORIZON_USAGE_SQL,
    "unpivot_metrics": UNPIVOT_METRICS_SQL,
    "cohort_percentiles": COHORT_PERCENTILES_SQL,
    "metric_bands": METRIC_BANDS_SQL,
    "metrics_wide": METRICS_WIDE_SQL,
    "eligible_accounts": ELIGIBLE_ACCOUNTS_SQL,
    "horizon_outcome": HORIZON_OUTCOME_SQL,
    "churn_by_pack_code": CHURN_BY_PACK_CODE_SQL,
    "classify_web_section": CLASSIFY_WEB_SECTION_SQL,
    "classify_tablet_section": CLASSIFY_TABLET_SECTION_SQL,
    "section_dimension": SECTION_DIMENSION_SQL,
    "catalogue_conflicts": CATALOGUE_CONFLICTS_SQL,
    "section_reads": SECTION_READS_SQL,
    "section_daily_counts": SECTION_DAILY_COUNTS_SQL,
    "section_daily_wide": SECTION_DAILY_WIDE_SQL,
    "horizon_sections": HORIZON_SECTIONS_SQL,
    "dashboard_metrics": DASHBOARD_METRICS_SQL,
    "dashboard_product_view": DASHBOARD_PRODUCT_VIEW_SQL,
    "dashboard_pack_view": DASHBOARD_PACK_VIEW_SQL,
    "churn_rate_by_pack": CHURN_RATE_BY_PACK_SQL,
    "churn_rate_by_product": CHURN_RATE_BY_PRODUCT_SQL,
    "churn_rate_by_band": CHURN_RATE_BY_BAND_SQL,
    "idle_subscribers": IDLE_SUBSCRIBERS_SQL,
    "engagement_rollup_history": ENGAGEMENT_ROLLUP_SQL,
    "engagement_current": ENGAGEMENT_ROLLUP_SQL,
}

# ---- raw data, quality and activity ---------------------------------------------

HIT_COLUMNS = ("customer_id, activity_date, product, session_id, event_type, previous_hit_page_name, is_comment, "
               "is_share, is_save_add, is_save_remove, is_video_play, is_video_complete, time_spent_secs, "
               "content_id, hit_ts, loaded_ts")

HITS_INGEST_SQL = "SELECT * FROM hits WHERE customer_id IS NOT NULL AND product IS NOT NULL"

ACCOUNTS_INGEST_SQL = f"""SELECT *, CASE WHEN regexp_matches(substr(contractStartDate, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    THEN try_strptime(substr(contractStartDate, 1, 10), '%Y-%m-%d')::DATE END AS cstart,
  (regexp_matches(substr(contractStartDate, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND try_strptime(substr(contractStartDate, 1, 10), '%Y-%m-%d') IS NOT NULL) IS TRUE AS start_valid
FROM account_days WHERE snapshot_date BETWEEN {AS_OF} - 98 AND {AS_OF} - 1"""

HITS_EXACT_DEDUPE_SQL = f"SELECT {HIT_COLUMNS}, CAST(count(*) AS BIGINT) AS copies FROM hits GROUP BY ALL"

HITS_QUALITY_REPORT_SQL = f"""SELECT activity_date, CAST(count(*) AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer,
  CAST(count(*) FILTER (WHERE product IS NULL) AS BIGINT) AS null_product,
  CAST(count(*) FILTER (WHERE product IS NOT NULL AND lower(product) NOT IN ({_products})) AS BIGINT) AS unknown_product,
  CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS null_event_type,
  CAST(count(*) FILTER (WHERE is_comment IS NULL) AS BIGINT) AS null_flags,
  CAST(count(*) FILTER (WHERE time_spent_secs IS NULL OR time_spent_secs <= 0) AS BIGINT) AS bad_dwell,
  CAST(count(*) FILTER (WHERE loaded_ts > hit_ts + INTERVAL 24 HOUR) AS BIGINT) AS late,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hits h2 WHERE h2.activity_date = h.activity_date)) AS BIGINT) AS repeated
FROM hits h GROUP BY activity_date"""

ACCOUNTS_QUALITY_REPORT_SQL = """SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT subscriptionId) AS BIGINT) AS subscriptions,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_days a2 WHERE a2.snapshot_date = a.snapshot_date)) AS BIGINT) AS repeated,
  CAST(count(*) FILTER (WHERE subscriptionStatusCode IS NULL OR subscriptionStatusCode NOT IN ('Active', 'Cancelled', 'Lapsed', 'Pending')) AS BIGINT) AS odd_status,
  CAST(count(*) FILTER (WHERE mpc IS NULL OR substr(mpc, 1, 2) NOT IN ('MP', 'TI')) AS BIGINT) AS bad_pack,
  CAST(count(*) FILTER (WHERE printOrDigiFlag IS NULL OR printOrDigiFlag NOT IN ('Digital', 'Digi-Print', 'Print')) AS BIGINT) AS bad_type,
  CAST(count(*) FILTER (WHERE contractStartDate IS NULL OR contractStartDate = '') AS BIGINT) AS no_start,
  CAST(count(*) FILTER (WHERE contractStartDate <> '' AND NOT (regexp_matches(substr(contractStartDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      AND try_strptime(substr(contractStartDate, 1, 10), '%Y-%m-%d') IS NOT NULL) IS TRUE) AS BIGINT) AS bad_start
FROM account_days a GROUP BY snapshot_date"""

LATE_HITS_REPORT_SQL = """SELECT activity_date, CAST(loaded_ts AS DATE) AS load_date,
  CAST(datediff('day', activity_date, CAST(loaded_ts AS DATE)) AS BIGINT) AS days_late,
  CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT customer_id) AS BIGINT) AS users
FROM hits WHERE CAST(loaded_ts AS DATE) > activity_date GROUP BY 1, 2"""

SUBSCRIPTION_STATUS_CHANGES_SQL = """WITH d AS (SELECT subscriptionId, snapshot_date, max(subscriptionStatusCode) AS status, max(cpn) AS cpn
  FROM account_days GROUP BY 1, 2),
s AS (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(status) OVER w AS prev_status
  FROM d WINDOW w AS (PARTITION BY subscriptionId ORDER BY snapshot_date))
SELECT subscriptionId, snapshot_date, cpn, prev_date, prev_status, status FROM s
WHERE prev_date IS NOT NULL AND status IS DISTINCT FROM prev_status"""

SUBSCRIBER_DAILY_COUNTS_SQL = """SELECT snapshot_date, printOrDigiFlag,
  CAST(count(DISTINCT subscriptionId) AS BIGINT) AS active_subscriptions,
  CAST(count(DISTINCT cpn) AS BIGINT) AS active_customers,
  CAST(count(DISTINCT cpn) FILTER (WHERE substr(mpc, 1, 2) IN ('MP', 'TI') AND contractStartDate <> '') AS BIGINT) AS eligible_customers
FROM account_days WHERE subscriptionStatusCode = 'Active' GROUP BY 1, 2"""

DAILY_ACTIVE_USERS_SQL = f"""WITH k AS (SELECT *, {DEVICE} AS Device FROM hits
  WHERE customer_id IS NOT NULL AND lower(product) IN ({_products}))
SELECT activity_date, Device, CAST(count(DISTINCT customer_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS hits,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions FROM k GROUP BY 1, 2
UNION ALL
SELECT activity_date, 'All', CAST(count(DISTINCT customer_id) AS BIGINT), CAST(count(*) AS BIGINT),
  CAST(count(DISTINCT session_id) AS BIGINT) FROM k GROUP BY 1"""

PRODUCT_WEEKLY_KPIS_SQL = f"""WITH {MASTER_CTE}
SELECT period_active, Product, CAST(count(DISTINCT userid) AS BIGINT) AS users,
  CAST(coalesce(sum(events), 0) AS BIGINT) AS events, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
  CAST(coalesce(sum(views_from_search), 0) AS BIGINT) AS views_from_search,
  CASE WHEN coalesce(sum(views), 0) <> 0 THEN coalesce(sum(views_from_search), 0) / sum(views) END AS search_share,
  CAST(coalesce(sum(video_starts), 0) AS BIGINT) AS video_starts, CAST(coalesce(sum(video_completes), 0) AS BIGINT) AS video_completes,
  CASE WHEN coalesce(sum(video_starts), 0) <> 0 THEN coalesce(sum(video_completes), 0) / sum(video_starts) END AS completion_rate,
  coalesce(sum(dwell_mins), 0) AS dwell_mins
FROM master GROUP BY 1, 2"""

SECTION_REACH_WEEKLY_SQL = f"""WITH {DAILY_CTE}
SELECT d.period_active, d.final_Section, CAST(count(DISTINCT d.userid) FILTER (WHERE d.art_cnt > 0) AS BIGINT) AS readers,
  CAST((SELECT count(DISTINCT r.Key) FROM reads r WHERE r.period_active = d.period_active AND r.final_Section = d.final_Section) AS BIGINT) AS articles,
  CAST(sum(d.art_cnt) AS BIGINT) AS reads
FROM daily d GROUP BY 1, 2"""

TOP_ARTICLES_BY_SECTION_SQL = f"""WITH {READS_CTE},
k AS (SELECT final_Section, Key, count(DISTINCT userid) AS readers,
        count(DISTINCT (userid, activity_date)) AS reads FROM reads WHERE Key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY final_Section ORDER BY readers DESC, reads DESC, Key) AS rank FROM k)
SELECT final_Section, CAST(rank AS BIGINT) AS rank, Key, CAST(readers AS BIGINT) AS readers, CAST(reads AS BIGINT) AS reads
FROM r WHERE rank <= 10"""

ARTICLE_DWELL_SQL = f"""WITH {WINDOW_CTE}, {DIM_CTE}
SELECT content_id AS Key, CAST(count(DISTINCT customer_id) AS BIGINT) AS readers,
  CAST(count(*) FILTER (WHERE event_type = '0') AS BIGINT) AS views,
  coalesce(round(sum(time_spent_secs) FILTER (WHERE time_spent_secs > 0) / 60.0), 0) AS dwell_mins,
  CAST((SELECT count(*) FROM dim WHERE dim.Key = win.content_id) AS BIGINT) AS sections
FROM win WHERE content_id IN (SELECT Key FROM dim) GROUP BY content_id"""

DEVICE_MIX_PER_USER_SQL = f"""WITH {WINDOW_CTE},
g AS (SELECT customer_id AS userid,
  CAST(count(*) FILTER (WHERE {DEVICE} = 'Mobile') AS BIGINT) AS mobile_events,
  CAST(count(*) FILTER (WHERE {DEVICE} = 'Tablet') AS BIGINT) AS tablet_events,
  CAST(count(*) FILTER (WHERE {DEVICE} = 'Desktop') AS BIGINT) AS desktop_events,
  CAST(count(DISTINCT product) AS BIGINT) AS n_products FROM win GROUP BY 1)
SELECT userid, mobile_events, tablet_events, desktop_events,
  CAST((mobile_events > 0)::INT + (tablet_events > 0)::INT + (desktop_events > 0)::INT AS BIGINT) AS n_devices,
  CASE WHEN mobile_events >= tablet_events AND mobile_events >= desktop_events THEN 'Mobile'
       WHEN tablet_events >= desktop_events THEN 'Tablet' ELSE 'Desktop' END AS primary_device, n_products
FROM g"""

ENGAGEMENT_STREAKS_SQL = f"""WITH {WINDOW_CTE},
wk AS (SELECT DISTINCT customer_id AS userid, period_active, roll_cont_weeks FROM win),
isl AS (SELECT *, roll_cont_weeks / 7 + row_number() OVER (PARTITION BY userid ORDER BY period_active) AS island FROM wk),
runs AS (SELECT userid, island, count(*) AS len, min(roll_cont_weeks) AS end_offset FROM isl GROUP BY 1, 2)
SELECT r.userid, CAST(sum(len) AS BIGINT) AS active_weeks, CAST(max(len) AS BIGINT) AS longest_streak,
  CAST(coalesce(max(len) FILTER (WHERE end_offset = 14), 0) AS BIGINT) AS current_streak,
  (SELECT min(period_active) FROM wk WHERE wk.userid = r.userid) AS first_week,
  (SELECT max(period_active) FROM wk WHERE wk.userid = r.userid) AS last_week
FROM runs r GROUP BY r.userid"""

COHORT_RETENTION_SQL = f"""WITH {WINDOW_CTE},
wk AS (SELECT DISTINCT customer_id AS userid, period_active FROM win),
c AS (SELECT userid, min(period_active) AS cohort_week FROM wk GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, wk.period_active, CAST(datediff('day', c.cohort_week, wk.period_active) / 7 AS BIGINT) AS weeks_since,
  CAST(sz.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS users, count(*) / sz.cohort_size AS retention
FROM wk JOIN c USING (userid) JOIN sz USING (cohort_week) GROUP BY c.cohort_week, wk.period_active, sz.cohort_size"""

ALL.update({
    "hits_ingest": HITS_INGEST_SQL,
    "accounts_ingest": ACCOUNTS_INGEST_SQL,
    "hits_exact_dedupe": HITS_EXACT_DEDUPE_SQL,
    "hits_quality_report": HITS_QUALITY_REPORT_SQL,
    "accounts_quality_report": ACCOUNTS_QUALITY_REPORT_SQL,
    "late_hits_report": LATE_HITS_REPORT_SQL,
    "subscription_status_changes": SUBSCRIPTION_STATUS_CHANGES_SQL,
    "subscriber_daily_counts": SUBSCRIBER_DAILY_COUNTS_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "product_weekly_kpis": PRODUCT_WEEKLY_KPIS_SQL,
    "section_reach_weekly": SECTION_REACH_WEEKLY_SQL,
    "top_articles_by_section": TOP_ARTICLES_BY_SECTION_SQL,
    "article_dwell": ARTICLE_DWELL_SQL,
    "device_mix_per_user": DEVICE_MIX_PER_USER_SQL,
    "engagement_streaks": ENGAGEMENT_STREAKS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "hits_incremental_load": HITS_INGEST_SQL,
    "engagement_restart": ENGAGEMENT_ROLLUP_SQL,
})

_sec_out = ", ".join(f"CAST(coalesce(s.\"{section_column(lab)}\", 0) AS BIGINT) AS \"{PUBLISHED_SECTION_COLUMNS.get(section_column(lab), section_column(lab))}\"" for lab in section_labels())
_roll_cols = ["userid", "period_current", "Product_usage_duration", "Device", "Device_type", "Product", "recency"]
for _m in METRICS:
    _roll_cols += [f"{_m.prefix}_value", f"{_m.prefix}_cat"]
_roll_select = ", ".join(f"r.{c}" for c in _roll_cols)
SECTION_HISTORY_SQL = f"""WITH {ROLLUP_CTE}, {HSEC_CTE.replace(WINDOW_CTE + ',', '', 1)}
SELECT {_roll_select}, r.C_contract_start_date AS contract_start_date, r.C_Tenure_days AS Tenure_days,
  r.C_Tenure_months AS Tenure_months, r.C_Tenure_years AS Tenure_years, r.mpc_current, r.mpc_type_current,
  r.outcome_churn, {_sec_out}
FROM rollup r LEFT JOIN hsec s ON s.userid = r.userid AND s.Product_usage_duration = r.Product_usage_duration
WHERE r.Product = 'All'"""
ALL["section_history"] = SECTION_HISTORY_SQL

ACCOUNT_SNAPSHOTS_SQL = f"SELECT * FROM account_days WHERE snapshot_date BETWEEN {AS_OF} - 91 AND {AS_OF} - 1"
ALL["account_snapshots"] = ACCOUNT_SNAPSHOTS_SQL
