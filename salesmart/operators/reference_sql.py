"""Reference SQL (DuckDB dialect) stating what the operators return.

Each constant is a self-contained query over the source tables registered
as views under their own names.  The SQL restates the rules independently
of the Spark code path (row-by-row subqueries instead of compiled
expressions, window ranks instead of aggregates) so the test suite can
compare the two.  Percentages use ``round_even`` (half to even), matching
Spark's ``bround``.
"""

from __future__ import annotations

ELIGIBLE = ("data_shr_cd = '1' AND spcl_eqp_cl_nm = '1' AND tblt_exclsv_cl_cd = '1' "
            "AND second_device_nm = '1'")

_RULE_FIELD = """CASE r.field WHEN 'usim_indpnd_svc_yn' THEN d.usim_indpnd_svc_yn WHEN 'old_eqp_yn' THEN d.old_eqp_yn
      WHEN 'mdl_factory_nm' THEN d.mdl_factory_nm WHEN 'eqp_mdl_petnm_2' THEN d.eqp_mdl_petnm_2 END"""

_CLASSIFY = f"""descs AS (
  SELECT DISTINCT eqp_mdl_petnm_2, mdl_factory_nm, usim_indpnd_svc_yn, old_eqp_yn FROM line_results
),
classified AS (
  SELECT d.*,
    COALESCE((SELECT r.device_group FROM device_rules r WHERE {_RULE_FIELD} LIKE r.pattern
              ORDER BY r.rule_no LIMIT 1), 'Etc') AS device_group,
    CASE WHEN EXISTS (SELECT 1 FROM device_rules r WHERE r.device_group = 'SIMonly'
                      AND {_RULE_FIELD} LIKE r.pattern) THEN 'Y' ELSE 'N' END AS sim_only
  FROM descs d
)"""

_MODEL_LATEST = """model_latest AS (
  SELECT eqp_mdl_cd, eqp_mdl_nm, audit_dtm, versions FROM (
    SELECT eqp_mdl_cd, eqp_mdl_nm, audit_dtm,
           count(*) OVER (PARTITION BY eqp_mdl_cd) AS versions,
           row_number() OVER (PARTITION BY eqp_mdl_cd
                              ORDER BY audit_dtm DESC NULLS LAST, eqp_mdl_nm DESC NULLS LAST) AS rn
    FROM model_master WHERE del_flag = 'N') WHERE rn = 1
)"""

_COLOUR = """colour_lookup AS (
  SELECT cm.eqp_mdl_cd, cm.color_cd, cc.color_nm
  FROM (SELECT eqp_mdl_cd, max(color_cd) AS color_cd FROM color_master WHERE del_flag = 'N' GROUP BY 1) cm
  LEFT JOIN (SELECT color_cd, max(color_nm) AS color_nm FROM color_codes GROUP BY 1) cc
    ON cm.color_cd = cc.color_cd
)"""


def _storage(code_storage: str, name: str, series: str) -> str:
    tb, gb, bare = r"_([0-9]+)(TB|T)$", r"_([0-9]+)(GB|G)$", r"_(64|128|256|512|1024|2048)$"
    return f"""COALESCE({code_storage},
    CASE WHEN regexp_matches({name}, '{tb}')
         THEN CAST(TRY_CAST(regexp_extract({name}, '{tb}', 1) AS BIGINT) * 1024 AS VARCHAR) END,
    CASE WHEN regexp_matches({name}, '{gb}') THEN regexp_extract({name}, '{gb}', 1) END,
    CASE WHEN regexp_matches({name}, '{bare}') AND ({series} IS NULL OR {series} NOT LIKE '%Orbit%')
         THEN regexp_extract({name}, '{bare}', 1) END,
    CASE WHEN {series} LIKE '%Flip8%' OR {series} LIKE '%Fold8%' THEN '256' END)"""


# --- canonical HQ of raw organisation names -------------------------------------------------------

_HQ_OF = """(SELECT h.hq FROM hq_rules h WHERE h.hq = {s} LIMIT 1)"""
_HQ_PREFIX = """(SELECT h.hq FROM hq_rules h WHERE starts_with(replace({s}, ' ', ''), replace(h.prefix, ' ', ''))
    ORDER BY h.hq_rank LIMIT 1)"""


def _hq_map(source: str = "device_mart") -> str:
    s = "regexp_replace(n.mkt_div_org_nm, '^\\s+|\\s+$', '', 'g')"
    return f"""hq_map AS (
  SELECT n.mkt_div_org_nm, COALESCE({_HQ_OF.format(s=s)}, {_HQ_PREFIX.format(s=s)}) AS hq
  FROM (SELECT DISTINCT mkt_div_org_nm FROM {source}) n
)"""


def _norm(source: str = "device_mart") -> str:
    return f"""{_hq_map(source)},
norm AS (
  SELECT d.exec_dt, d.exec_ym, m.hq, d.device_group, d.sim_only, d.scrb_type, d.chnl_l, d.agree_type,
         CAST(SUM(COALESCE(d.sales_cnt, 0)) AS BIGINT) AS sales_cnt
  FROM {source} d JOIN hq_map m ON d.mkt_div_org_nm = m.mkt_div_org_nm
  WHERE m.hq IS NOT NULL
  GROUP BY ALL
)"""


_PERIOD = """per AS (
  SELECT m.ym || '01' AS ps, (SELECT max(exec_dt) FROM norm WHERE exec_ym = m.ym) AS pe
  FROM (SELECT max(exec_ym) AS ym FROM norm) m
),
p AS (SELECT n.* FROM norm n, per WHERE n.exec_dt BETWEEN per.ps AND per.pe)"""

_GROUP_POS = ("COALESCE(list_position(['Nova26','Nova25','Orbit17','Orbit16','Fold8','Fold7','Quark6','Wide',"
              "'A17','Folder2','SIMonly','Etc'], {c}), 13)")
_SCRB_POS = "COALESCE(list_position(['NEW','MNO_PORT','MVNO_PORT','UPGRADE','UPG','NEW_010','MNP'], {c}), 8)"


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN 0.0 ELSE round_even(CAST({part} AS DOUBLE) / {whole} * 100, 1) END"


_REPORT = "WITH " + _norm() + ",\n" + _PERIOD

# --- build ------------------------------------------------------------------------------------


CLASSIFY_DEVICE = f"WITH {_CLASSIFY} SELECT * FROM classified"

MODEL_LATEST = f"WITH {_MODEL_LATEST} SELECT * FROM model_latest"

COLOUR_LOOKUP = f"WITH {_COLOUR} SELECT * FROM colour_lookup"

EXTRACT_STORAGE = f"""WITH {_MODEL_LATEST}
SELECT f.eqp_mdl_cd, f.eqp_mdl_petnm_2, ml.eqp_mdl_nm,
       {_storage('sc.storage', 'ml.eqp_mdl_nm', 'f.eqp_mdl_petnm_2')} AS storage
FROM (SELECT DISTINCT eqp_mdl_cd, eqp_mdl_petnm_2 FROM line_results) f
LEFT JOIN model_latest ml ON f.eqp_mdl_cd = ml.eqp_mdl_cd
LEFT JOIN storage_codes sc ON f.eqp_mdl_cd = sc.eqp_mdl_cd"""


MART_COMPACTION = "SELECT * FROM device_mart"

# --- normalisation ----------------------------------------------------------------------------

MART_NORMALISE = "WITH " + _norm() + "\nSELECT * FROM norm"


HQ_CANONICAL_MAP = "WITH " + _hq_map() + """
SELECT d.mkt_div_org_nm, m.hq, count(*) AS n_rows, CAST(SUM(COALESCE(d.sales_cnt, 0)) AS BIGINT) AS sales
FROM device_mart d JOIN hq_map m ON d.mkt_div_org_nm IS NOT DISTINCT FROM m.mkt_div_org_nm
GROUP BY 1, 2"""

DROPPED_ORGS = "WITH " + _hq_map() + """
SELECT d.mkt_div_org_nm, count(*) AS n_rows, CAST(SUM(COALESCE(d.sales_cnt, 0)) AS BIGINT) AS sales
FROM device_mart d JOIN hq_map m ON d.mkt_div_org_nm IS NOT DISTINCT FROM m.mkt_div_org_nm
WHERE m.hq IS NULL GROUP BY 1"""

PREFIX_FILTER_CHECK = "WITH " + _hq_map() + """
SELECT d.exec_ym,
  CAST(SUM(CASE WHEN m.hq IS NOT NULL THEN COALESCE(d.sales_cnt, 0) ELSE 0 END) AS BIGINT) AS canonical_total,
  CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM hq_rules h WHERE d.mkt_div_org_nm LIKE h.prefix || '%'
                                                      OR d.mkt_div_org_nm = h.hq)
           THEN COALESCE(d.sales_cnt, 0) ELSE 0 END) AS BIGINT) AS prefix_total,
  CAST(SUM(CASE WHEN m.hq IS NOT NULL THEN COALESCE(d.sales_cnt, 0) ELSE 0 END) AS BIGINT)
  - CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM hq_rules h WHERE d.mkt_div_org_nm LIKE h.prefix || '%'
                                                        OR d.mkt_div_org_nm = h.hq)
             THEN COALESCE(d.sales_cnt, 0) ELSE 0 END) AS BIGINT) AS diff
FROM device_mart d JOIN hq_map m ON d.mkt_div_org_nm IS NOT DISTINCT FROM m.mkt_div_org_nm
GROUP BY 1"""

SIM_ONLY_SHARE = "WITH " + _norm() + f"""
SELECT exec_ym, CAST(SUM(CASE WHEN device_group = 'SIMonly' THEN sales_cnt ELSE 0 END) AS BIGINT) AS sim_only_sales,
       CAST(SUM(sales_cnt) AS BIGINT) AS total,
       {_pct("SUM(CASE WHEN device_group = 'SIMonly' THEN sales_cnt ELSE 0 END)", "SUM(sales_cnt)")} AS share
FROM norm GROUP BY 1"""

# --- quality ----------------------------------------------------------------------------------

MART_PROFILE = """
SELECT count(*) AS n_rows, min(exec_dt) AS min_dt, max(exec_dt) AS max_dt,
       CAST(count(DISTINCT exec_ym) AS BIGINT) AS months,
       CAST(COALESCE(SUM(COALESCE(sales_cnt, 0)), 0) AS BIGINT) AS total_sales,
       CAST([] AS VARCHAR[]) AS missing_columns
FROM device_mart"""

FILL_RATE = f"""
SELECT exec_ym, device_group, count(*) AS rows_total,
       count(*) FILTER (WHERE storage IS NOT NULL AND storage <> '') AS storage_filled,
       count(*) FILTER (WHERE ext_dim_1 IS NOT NULL) AS color_filled,
       round_even(count(*) FILTER (WHERE storage IS NOT NULL AND storage <> '') * CAST(100 AS DOUBLE) / count(*), 1) AS sto_pct,
       round_even(count(*) FILTER (WHERE ext_dim_1 IS NOT NULL) * CAST(100 AS DOUBLE) / count(*), 1) AS clr_pct
FROM device_mart GROUP BY 1, 2"""

DUPLICATE_KEYS = f"""WITH {_MODEL_LATEST}
SELECT 'model_raw' AS check_name, eqp_mdl_cd AS key_value, count(*) AS cnt
  FROM model_master WHERE del_flag = 'N' GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'model_latest', eqp_mdl_cd, count(*) FROM model_latest GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'color_master', eqp_mdl_cd, count(*) FROM color_master WHERE del_flag = 'N' GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'color_codes', color_cd, count(*) FROM color_codes GROUP BY 2 HAVING count(*) > 1"""

RECONCILE_TOTALS = f"""
WITH src AS (
  SELECT proc_ym AS ym,
    CAST(SUM(CASE WHEN {ELIGIBLE} THEN COALESCE(new_010_rslt_cnt, 0) + COALESCE(mnp_in_rslt_cnt, 0)
                                     + COALESCE(eqp_chg_rslt_cnt, 0) ELSE 0 END) AS BIGINT) AS source_total,
    count(*) FILTER (WHERE {ELIGIBLE}) AS source_rows
  FROM line_results GROUP BY 1),
tgt AS (SELECT exec_ym AS ym, CAST(SUM(COALESCE(sales_cnt, 0)) AS BIGINT) AS mart_total, count(*) AS mart_rows
        FROM device_mart GROUP BY 1)
SELECT COALESCE(s.ym, t.ym) AS ym, COALESCE(source_total, 0) AS source_total,
       COALESCE(source_rows, 0) AS source_rows, COALESCE(mart_total, 0) AS mart_total,
       COALESCE(mart_rows, 0) AS mart_rows, COALESCE(mart_total, 0) - COALESCE(source_total, 0) AS diff
FROM src s FULL OUTER JOIN tgt t ON s.ym = t.ym"""

UNKNOWN_VALUES = """
SELECT 'device_group' AS axis, device_group AS value, count(*) AS n_rows FROM device_mart
  WHERE device_group IS NOT NULL AND device_group NOT IN (SELECT device_group FROM device_rules UNION SELECT 'Etc')
  GROUP BY 2
UNION ALL
SELECT 'chnl_l', chnl_l, count(*) FROM device_mart
  WHERE chnl_l IS NOT NULL AND chnl_l NOT IN ('Retail', 'Wholesale', 'Special', 'Business') GROUP BY 2
UNION ALL
SELECT 'agree_type', agree_type, count(*) FROM device_mart
  WHERE agree_type IS NOT NULL AND agree_type NOT IN ('Selective', 'Subsidy', 'None') GROUP BY 2"""

ATTRIBUTE_COMBOS = """
SELECT raw_series_nm, storage, ext_dim_1 AS color, CAST(SUM(COALESCE(sales_cnt, 0)) AS BIGINT) AS sales
FROM device_mart WHERE device_group = 'Fold8' AND exec_ym = '202608' GROUP BY 1, 2, 3"""

STORAGE_PREVIEW = f"""
SELECT DISTINCT f.eqp_mdl_petnm_2, m.eqp_mdl_nm,
       {_storage('sc.storage', 'm.eqp_mdl_nm', 'f.eqp_mdl_petnm_2')} AS storage_extracted
FROM (SELECT DISTINCT eqp_mdl_cd, eqp_mdl_petnm_2 FROM line_results WHERE proc_ym = '202607' AND {ELIGIBLE}) f
JOIN model_master m ON f.eqp_mdl_cd = m.eqp_mdl_cd AND m.del_flag = 'N'
LEFT JOIN storage_codes sc ON f.eqp_mdl_cd = sc.eqp_mdl_cd
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 300"""

EARLY_CODE_USAGE = """
SELECT proc_ym, eqp_mdl_cd, eqp_mdl_petnm_2, count(*) AS c FROM line_results
WHERE eqp_mdl_cd IN (SELECT eqp_mdl_cd FROM storage_codes) AND proc_ym < '202608'
GROUP BY 1, 2, 3"""

LATE_CORRECTIONS_MISSED = f"""
WITH r AS (
  SELECT proc_ym, proc_dt,
    COALESCE(new_010_rslt_cnt, 0) + COALESCE(mnp_in_rslt_cnt, 0) + COALESCE(eqp_chg_rslt_cnt, 0) AS s,
    (year(load_dtm AT TIME ZONE 'UTC') * 12 + month(load_dtm AT TIME ZONE 'UTC'))
      - (CAST(substr(proc_ym, 1, 4) AS INTEGER) * 12 + CAST(substr(proc_ym, 5, 2) AS INTEGER)) >= 2 AS missed,
    date_diff('day', CAST(TRY_STRPTIME(proc_dt, '%Y%m%d') AS DATE), CAST(load_dtm AT TIME ZONE 'UTC' AS DATE)) AS lag
  FROM line_results WHERE {ELIGIBLE})
SELECT proc_ym, count(*) AS n_rows, count(*) FILTER (WHERE missed) AS late_rows,
       CAST(COALESCE(SUM(s) FILTER (WHERE missed), 0) AS BIGINT) AS late_sales,
       CAST(max(lag) FILTER (WHERE missed) AS INTEGER) AS max_lag_days
FROM r GROUP BY 1"""

FACT_VALIDATION = """
WITH r AS (
  SELECT *, COALESCE(new_010_rslt_cnt, 0) + COALESCE(mnp_in_rslt_cnt, 0) + COALESCE(eqp_chg_rslt_cnt, 0) AS s,
    (new_010_rslt_cnt IS NOT NULL)::INT + (mnp_in_rslt_cnt IS NOT NULL)::INT
      + (eqp_chg_rslt_cnt IS NOT NULL)::INT AS k,
    row_number() OVER (PARTITION BY rslt_id) AS copy_no
  FROM line_results),
checks AS (
  SELECT proc_ym, 'counts_none' AS check_name, s FROM r WHERE k = 0
  UNION ALL SELECT proc_ym, 'counts_many', s FROM r WHERE k >= 2
  UNION ALL SELECT proc_ym, 'flag_value', s FROM r
    WHERE NOT (COALESCE(data_shr_cd IN ('1', '2'), FALSE) AND COALESCE(spcl_eqp_cl_nm IN ('1', '2'), FALSE)
           AND COALESCE(tblt_exclsv_cl_cd IN ('1', '2'), FALSE) AND COALESCE(second_device_nm IN ('1', '2'), FALSE))
  UNION ALL SELECT proc_ym, 'month_mismatch', s FROM r WHERE proc_ym IS DISTINCT FROM substr(proc_dt, 1, 6)
  UNION ALL SELECT proc_ym, 'bad_date', s FROM r
    WHERE proc_dt IS NULL OR NOT regexp_full_match(proc_dt, '[0-9]{8}')
       OR TRY_STRPTIME(proc_dt, '%Y%m%d') IS NULL
       OR strftime(TRY_STRPTIME(proc_dt, '%Y%m%d'), '%Y%m%d') <> proc_dt
  UNION ALL SELECT proc_ym, 'repeat', s FROM r WHERE copy_no > 1)
SELECT proc_ym, check_name, count(*) AS n_rows, CAST(SUM(s) AS BIGINT) AS sales FROM checks GROUP BY 1, 2"""

MONTH_SPINE = """
WITH ref AS (SELECT strptime(max(exec_ym) || '01', '%Y%m%d') AS r FROM device_mart),
b AS (SELECT r, least(r - INTERVAL 12 MONTH, TIMESTAMP '2025-01-01') AS s FROM ref)
SELECT strftime(m, '%Y%m') AS ym, m >= r - INTERVAL 1 MONTH AS recent
FROM b, generate_series(s, r, INTERVAL 1 MONTH) t(m)"""

SMOKE_PROBE = """
SELECT 'line_results' AS source, count(*) > 0 AS ok FROM (SELECT 1 FROM line_results LIMIT 1)
UNION ALL SELECT 'model_master', count(*) > 0 FROM (SELECT 1 FROM model_master LIMIT 1)
UNION ALL SELECT 'color_master', count(*) > 0 FROM (SELECT 1 FROM color_master LIMIT 1)
UNION ALL SELECT 'color_codes', count(*) > 0 FROM (SELECT 1 FROM color_codes LIMIT 1)
UNION ALL SELECT 'storage_codes', count(*) > 0 FROM (SELECT 1 FROM storage_codes LIMIT 1)
UNION ALL SELECT 'device_rules', count(*) > 0 FROM (SELECT 1 FROM device_rules LIMIT 1)"""

# --- report blocks (default selectors, period = latest month) -----------------------------------

MART_SLICE = _REPORT + "\nSELECT * FROM p"

OPERATING_DAYS = "WITH " + _norm() + """
SELECT exec_dt, CAST(SUM(sales_cnt) AS BIGINT) AS total, SUM(sales_cnt) >= 10 AS operating FROM norm GROUP BY 1"""

PREV_OPERATING_DAY = "WITH " + _norm() + """,
od AS (SELECT exec_dt, CAST(SUM(sales_cnt) AS BIGINT) AS total, SUM(sales_cnt) >= 10 AS operating
       FROM norm GROUP BY 1)
SELECT d.exec_dt, d.total, d.operating, p.exec_dt AS prev_op_dt, p.total AS prev_total,
       d.total - p.total AS change
FROM od d LEFT JOIN LATERAL (
  SELECT exec_dt, total FROM od o WHERE o.operating AND o.exec_dt < d.exec_dt ORDER BY o.exec_dt DESC LIMIT 1
) p ON TRUE"""

KPI_TOTAL = _REPORT + """
SELECT per.ps AS period_start, per.pe AS period_end,
       CAST(COALESCE((SELECT SUM(sales_cnt) FROM p), 0) AS BIGINT) AS total_sales
FROM per"""

BY_GROUP = _REPORT + f""",
g AS (SELECT DISTINCT device_group FROM norm),
s AS (SELECT g.device_group, CAST(COALESCE(SUM(p.sales_cnt), 0) AS BIGINT) AS sales
      FROM g LEFT JOIN p ON g.device_group = p.device_group GROUP BY 1)
SELECT device_group, sales, {_pct('sales', 'SUM(sales) OVER ()')} AS share,
       device_group = 'SIMonly' AS is_sim_only,
       CAST(row_number() OVER (ORDER BY sales DESC, {_GROUP_POS.format(c='device_group')}, device_group)
            AS INTEGER) AS rank
FROM s"""

TOP3_GROUPS = f"SELECT device_group, sales, share, rank FROM ({BY_GROUP}) WHERE rank <= 3"

_CELLS = """,
hqs AS (SELECT DISTINCT hq FROM norm),
grps AS (SELECT DISTINCT device_group FROM norm),
cells AS (
  SELECT h.hq, g.device_group,
         CAST(COALESCE((SELECT SUM(sales_cnt) FROM p WHERE p.hq = h.hq AND p.device_group = g.device_group), 0)
              AS BIGINT) AS sales
  FROM hqs h, grps g)"""

HQ_GROUP_STACKED = _REPORT + _CELLS + """
SELECT hq, device_group, sales, CAST(SUM(sales) OVER (PARTITION BY hq) AS BIGINT) AS hq_total FROM cells"""

MATRIX = _REPORT + _CELLS + f"""
SELECT hq, device_group, sales, {_pct('sales', 'SUM(sales) OVER (PARTITION BY hq)')} AS ratio_in_hq FROM cells"""

HQ_PORTFOLIO = _REPORT + _CELLS + f""",
t AS (SELECT *, SUM(sales) OVER (PARTITION BY hq) AS hq_total,
             SUM(sales) OVER (PARTITION BY device_group) AS g_total, SUM(sales) OVER () AS p_total FROM cells),
sh AS (SELECT *, {_pct('sales', 'hq_total')} AS share_in_hq, {_pct('g_total', 'p_total')} AS company_share FROM t)
SELECT hq, device_group, sales, CAST(hq_total AS BIGINT) AS hq_total, share_in_hq, company_share,
       round_even(share_in_hq - company_share, 1) AS over_index,
       CAST(row_number() OVER (PARTITION BY hq ORDER BY sales DESC,
            {_GROUP_POS.format(c='device_group')}, device_group) AS INTEGER) AS rank_in_hq
FROM sh"""

GROUP_BY_HQ = _REPORT + _CELLS + f""",
t AS (SELECT *, SUM(sales) OVER (PARTITION BY hq) AS hq_total,
             SUM(sales) OVER (PARTITION BY device_group) AS g_total, SUM(sales) OVER () AS p_total FROM cells),
rows_ AS (
  SELECT device_group, hq, sales, {_pct('sales', 'g_total')} AS share_of_group,
         {_pct('sales', 'hq_total')} AS share_in_hq FROM t
  UNION ALL
  SELECT '__ALL__', hq, CAST(max(hq_total) AS BIGINT), {_pct('max(hq_total)', 'max(p_total)')},
         CASE WHEN max(hq_total) > 0 THEN 100.0 ELSE 0.0 END FROM t GROUP BY hq)
SELECT r.*, CAST(row_number() OVER (PARTITION BY device_group ORDER BY sales DESC,
       (SELECT min(hq_rank) FROM hq_rules h WHERE h.hq = r.hq), hq) AS INTEGER) AS rank_in_group
FROM rows_ r"""

BY_SUBSCRIPTION = _REPORT + f""",
s AS (SELECT scrb_type, CAST(SUM(sales_cnt) AS BIGINT) AS sales FROM p GROUP BY 1)
SELECT scrb_type, sales, {_pct('sales', 'SUM(sales) OVER ()')} AS share,
       CAST(row_number() OVER (ORDER BY sales DESC, {_SCRB_POS.format(c='scrb_type')}, scrb_type) AS INTEGER)
         AS rank
FROM s"""

_KEPT_DAYS = """,
od AS (SELECT exec_dt, SUM(sales_cnt) >= 10 AS operating FROM norm GROUP BY 1),
kept AS (SELECT exec_dt FROM od WHERE operating OR NOT (SELECT bool_or(operating) FROM od)),
cw AS (SELECT CASE WHEN date_diff('day', strptime(ps, '%Y%m%d'), strptime(pe, '%Y%m%d')) < 2
                   THEN strftime(strptime(pe, '%Y%m%d') - INTERVAL 29 DAY, '%Y%m%d') ELSE ps END AS ws,
              pe AS we FROM per)"""

DAILY_SERIES = _REPORT + _KEPT_DAYS + """
SELECT n.exec_dt, CAST(SUM(n.sales_cnt) AS BIGINT) AS sales, cw.ws AS wstart, cw.we AS wend
FROM norm n, cw WHERE n.exec_dt BETWEEN cw.ws AND cw.we AND n.exec_dt IN (SELECT exec_dt FROM kept)
GROUP BY n.exec_dt, cw.ws, cw.we"""

ALERT_MONTH_SERIES = _REPORT + _KEPT_DAYS + """
SELECT n.exec_dt, CAST(SUM(n.sales_cnt) AS BIGINT) AS total
FROM norm n, per WHERE substr(n.exec_dt, 1, 6) = substr(per.pe, 1, 6)
  AND n.exec_dt IN (SELECT exec_dt FROM kept)
GROUP BY 1"""

RESOLVE_COMPARE = "WITH " + _norm() + """,
od AS (SELECT exec_dt, SUM(sales_cnt) >= 10 AS operating FROM norm GROUP BY 1),
pd AS (SELECT COALESCE(max(exec_dt) FILTER (WHERE operating AND exec_dt < '20260831'), '20260830') AS e FROM od)
SELECT 'none' AS mode, CAST(NULL AS VARCHAR) AS cmp_start, CAST(NULL AS VARCHAR) AS cmp_end
UNION ALL SELECT 'prev_day', strftime(strptime(e, '%Y%m%d') - INTERVAL 30 DAY, '%Y%m%d'), e FROM pd
UNION ALL SELECT 'prev_weekday', '20260725', '20260824'
UNION ALL SELECT 'prev_month', '20260701', '20260731'
UNION ALL SELECT 'prev_year', '20250801', '20250831'
UNION ALL SELECT 'custom', NULL, NULL"""

# --- SKU drill-down ---------------------------------------------------------------------------

_SKU_BODY = """r AS (
  SELECT d.exec_dt, d.raw_series_nm, d.sub_model, d.storage, m.hq, d.scrb_type, d.agree_type, d.ext_dim_1,
         CAST(SUM(COALESCE(d.sales_cnt, 0)) AS BIGINT) AS sales_cnt
  FROM device_mart d JOIN hq_map m ON d.mkt_div_org_nm = m.mkt_div_org_nm
  WHERE m.hq IS NOT NULL AND d.device_group = '{group}' AND d.exec_dt BETWEEN '20260801' AND '20260831'
  GROUP BY ALL),
x AS (
  SELECT r.*, COALESCE(regexp_replace(raw_series_nm, '^\\s+|\\s+$', '', 'g'), '') AS series,
    concat_ws(' ',
      CASE WHEN lower(regexp_replace(sub_model, '^\\s+|\\s+$', '', 'g')) IN ('', '-', 'none', 'nan') THEN NULL
           ELSE regexp_replace(sub_model, '^\\s+|\\s+$', '', 'g') END,
      CASE WHEN lower(regexp_replace(storage, '^\\s+|\\s+$', '', 'g')) IN ('', '-', 'none', 'nan') THEN NULL
           ELSE regexp_replace(storage, '^\\s+|\\s+$', '', 'g') END) AS variant
  FROM r),
y AS (
  SELECT x.*, CASE WHEN contains(series, 'Ultra') THEN 'Ultra' WHEN contains(series, 'Flip') THEN 'Flip'
                   WHEN contains(series, 'Fold') THEN 'Fold' END AS model,
         CASE WHEN lower(regexp_replace(ext_dim_1, '^\\s+|\\s+$', '', 'g')) IN ('', 'nan') THEN NULL
              ELSE regexp_replace(ext_dim_1, '^\\s+|\\s+$', '', 'g') END AS colour
  FROM x)"""
_SKU_ROWS = "WITH " + _hq_map() + ",\n" + _SKU_BODY

SKU_SCAN = _SKU_ROWS.format(group="Nova26") + "\nSELECT * FROM r"

SKU_SUMMARY = _SKU_ROWS.format(group="Nova26") + f""",
s AS (SELECT series, variant, CAST(SUM(sales_cnt) AS BIGINT) AS sales FROM y GROUP BY 1, 2)
SELECT series, variant,
       CASE WHEN series = '' AND variant = '' THEN 'Nova26'
            ELSE concat_ws(' ', NULLIF(series, ''), NULLIF(variant, '')) END AS sku,
       sales, {_pct('sales', 'SUM(sales) OVER ()')} AS share,
       CAST(row_number() OVER (ORDER BY sales DESC, series, variant) AS INTEGER) AS rank
FROM s"""

MODEL_SUMMARY = _SKU_ROWS.format(group="Fold8") + f""",
s AS (SELECT model, CAST(SUM(sales_cnt) AS BIGINT) AS sales FROM y GROUP BY 1),
t AS (SELECT *, {_pct('sales', 'SUM(sales) OVER ()')} AS share FROM s)
SELECT model, sales, share, CAST(list_position(['Flip', 'Fold', 'Ultra'], model) AS INTEGER) AS ord
FROM t WHERE model IS NOT NULL"""

MODEL_COLOURS = _SKU_ROWS.format(group="Fold8") + f""",
s AS (SELECT model, colour, CAST(SUM(sales_cnt) AS BIGINT) AS sales FROM y
      WHERE model IS NOT NULL AND colour IS NOT NULL GROUP BY 1, 2)
SELECT model, colour, sales, {_pct('sales', 'SUM(sales) OVER (PARTITION BY model)')} AS share,
       CAST(row_number() OVER (PARTITION BY model ORDER BY sales DESC, colour) AS INTEGER) AS rank
FROM s"""

MODEL_MIX = _SKU_ROWS.format(group="Fold8") + """
SELECT model, 'scrb_type' AS dim, scrb_type AS value, CAST(SUM(sales_cnt) AS BIGINT) AS sales
  FROM y WHERE model IS NOT NULL AND scrb_type IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT model, 'agree_type', agree_type, CAST(SUM(sales_cnt) AS BIGINT)
  FROM y WHERE model IS NOT NULL AND agree_type IS NOT NULL GROUP BY 1, 3"""

_NORM_HQS = "WITH " + _norm() + ",\nax AS (SELECT DISTINCT hq FROM norm),\n" + _SKU_BODY.format(group="Fold8")

MODEL_HQ_HEAT = _NORM_HQS + """
SELECT m.model, ax.hq,
       CAST(COALESCE((SELECT SUM(sales_cnt) FROM y WHERE y.model = m.model AND y.hq = ax.hq), 0) AS BIGINT) AS sales
FROM (SELECT DISTINCT model FROM y WHERE model IS NOT NULL) m, ax"""

_SKU_NORM_HQS = "WITH " + _norm() + ",\nax AS (SELECT DISTINCT hq FROM norm),\n" + _SKU_BODY.format(group="Nova26")

SKU_HQ_DETAIL = _SKU_NORM_HQS + """,
k AS (SELECT DISTINCT series, variant FROM y),
g AS (SELECT k.series, k.variant, ax.hq,
        CAST(COALESCE((SELECT SUM(sales_cnt) FROM y WHERE y.series = k.series AND y.variant = k.variant
                       AND y.hq = ax.hq), 0) AS BIGINT) AS sales
      FROM k, ax)
SELECT series, variant,
       CASE WHEN series = '' AND variant = '' THEN 'Nova26'
            ELSE concat_ws(' ', NULLIF(series, ''), NULLIF(variant, '')) END AS sku,
       hq, sales, CAST(SUM(sales) OVER (PARTITION BY series, variant) AS BIGINT) AS sku_total
FROM g"""

# --- remote exports ---------------------------------------------------------------------------

TYPED_RESULT = r"""
WITH j AS (
  SELECT r.exec_id, r.row_no, c.ordinal, c.col_name, c.col_type, lower(c.col_type) AS t,
         CASE WHEN c.ordinal >= 1 AND c.ordinal <= len(r.cells) THEN r.cells[c.ordinal] END AS cell
  FROM gateway_rows r JOIN gateway_columns c ON r.exec_id = c.exec_id),
k AS (
  SELECT *, regexp_replace(cell, '^\s+|\s+$', '', 'g') AS x,
    cell IS NULL OR cell = '' AS empty FROM j),
v AS (
  SELECT *,
    NOT empty AND t IN ('integer', 'int', 'bigint', 'smallint', 'tinyint')
      AND regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL AS int_ok,
    NOT empty AND t IN ('double', 'float', 'real', 'decimal')
      AND (regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
           OR regexp_full_match(lower(x), '[+-]?(nan|inf)')) AS float_ok,
    NOT empty AND t IN ('boolean', 'bool') AS bool_ok
  FROM k)
SELECT exec_id, row_no, ordinal, col_name, col_type,
  CASE WHEN int_ok THEN CAST(x AS BIGINT) END AS int_value,
  CASE WHEN float_ok THEN CAST(x AS DOUBLE) END AS float_value,
  CASE WHEN bool_ok THEN lower(cell) IN ('true', 't', '1', 'yes') END AS bool_value,
  CASE WHEN NOT empty AND NOT COALESCE(int_ok OR float_ok OR bool_ok, FALSE) THEN cell END AS text_value
FROM v"""


# --- comparison window, daily decompositions, movers, alerts ------------------------------------

_CMP = """,
od AS (SELECT exec_dt, SUM(sales_cnt) >= 10 AS operating FROM norm GROUP BY 1),
kept AS (SELECT exec_dt FROM od WHERE operating OR NOT (SELECT bool_or(operating) FROM od)),
cw AS (SELECT CASE WHEN date_diff('day', strptime(ps, '%Y%m%d'), strptime(pe, '%Y%m%d')) < 2
                   THEN strftime(strptime(pe, '%Y%m%d') - INTERVAL 29 DAY, '%Y%m%d') ELSE ps END AS ws,
              pe AS we FROM per),
ce AS (SELECT ps, pe, COALESCE((SELECT max(exec_dt) FROM od WHERE operating AND exec_dt < per.pe),
                              strftime(strptime(pe, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')) AS ce FROM per),
win AS (SELECT ps, pe, ce,
               strftime(strptime(ce, '%Y%m%d')
                        - to_days(CAST(date_diff('day', strptime(ps, '%Y%m%d'), strptime(pe, '%Y%m%d')) AS INTEGER)),
                        '%Y%m%d') AS cs FROM ce),
cmp AS (SELECT n.* FROM norm n, win WHERE n.exec_dt BETWEEN win.cs AND win.ce),
hqs AS (SELECT DISTINCT hq FROM norm),
grps AS (SELECT DISTINCT device_group FROM norm),
hqr AS (SELECT hq, min(hq_rank) AS r FROM hq_rules GROUP BY 1)"""

_REPORT_CMP = _REPORT + _CMP


def _delta(c: str, m: str) -> str:
    return f"CASE WHEN {m} = 0 THEN NULL ELSE round_even(CAST({c} - {m} AS DOUBLE) / {m} * 100, 1) END"


OVERVIEW_COMPARE = _REPORT_CMP + f""",
pg AS (SELECT device_group, SUM(sales_cnt) AS s FROM p GROUP BY 1),
cg AS (SELECT device_group, SUM(sales_cnt) AS s FROM cmp GROUP BY 1),
ph AS (SELECT hq, SUM(sales_cnt) AS s FROM p GROUP BY 1),
ch AS (SELECT hq, SUM(sales_cnt) AS s FROM cmp GROUP BY 1),
ps_ AS (SELECT scrb_type, SUM(sales_cnt) AS s FROM p GROUP BY 1),
cs_ AS (SELECT scrb_type, SUM(sales_cnt) AS s FROM cmp GROUP BY 1),
u AS (
  SELECT 'total' AS dim, '__ALL__' AS value, COALESCE((SELECT SUM(sales_cnt) FROM p), 0) AS c,
         COALESCE((SELECT SUM(sales_cnt) FROM cmp), 0) AS m
  UNION ALL SELECT 'group', g.device_group, COALESCE(pg.s, 0), COALESCE(cg.s, 0)
    FROM grps g LEFT JOIN pg ON g.device_group = pg.device_group LEFT JOIN cg ON g.device_group = cg.device_group
  UNION ALL SELECT 'hq', h.hq, COALESCE(ph.s, 0), COALESCE(ch.s, 0)
    FROM hqs h LEFT JOIN ph ON h.hq = ph.hq LEFT JOIN ch ON h.hq = ch.hq
  UNION ALL SELECT 'scrb', ps_.scrb_type, ps_.s, COALESCE(cs_.s, 0)
    FROM ps_ LEFT JOIN cs_ ON ps_.scrb_type = cs_.scrb_type)
SELECT dim, value, CAST(c AS BIGINT) AS cur_sales, CAST(m AS BIGINT) AS cmp_sales,
       CAST(c - m AS BIGINT) AS delta_abs, {_delta('c', 'm')} AS delta_pct
FROM u"""

_CHART_DAYS = """,
days AS (SELECT DISTINCT n.exec_dt FROM norm n, cw
         WHERE n.exec_dt BETWEEN cw.ws AND cw.we AND n.exec_dt IN (SELECT exec_dt FROM kept)),
dg AS (SELECT exec_dt, hq, device_group, SUM(sales_cnt) AS s FROM norm
       WHERE exec_dt IN (SELECT exec_dt FROM days) GROUP BY 1, 2, 3)"""

DAILY_GROUP_SERIES = _REPORT_CMP + _CHART_DAYS + """,
scopes AS (SELECT '__ALL__' AS scope UNION SELECT hq FROM hqs),
allg AS (SELECT exec_dt, device_group, SUM(s) AS s FROM dg GROUP BY 1, 2)
SELECT sc.scope, d.exec_dt, g.device_group,
       CAST(COALESCE(CASE WHEN sc.scope = '__ALL__' THEN a.s ELSE x.s END, 0) AS BIGINT) AS sales
FROM scopes sc CROSS JOIN days d CROSS JOIN grps g
LEFT JOIN dg x ON x.exec_dt = d.exec_dt AND x.device_group = g.device_group AND x.hq = sc.scope
LEFT JOIN allg a ON a.exec_dt = d.exec_dt AND a.device_group = g.device_group"""

GROUP_BY_HQ_DAILY = _REPORT_CMP + _CHART_DAYS + f""",
gg AS (SELECT device_group FROM grps UNION SELECT '__ALL__'),
hqday AS (SELECT exec_dt, hq, SUM(s) AS s FROM dg GROUP BY 1, 2),
grid AS (
  SELECT g.device_group, h.hq, d.exec_dt,
         CAST(COALESCE(CASE WHEN g.device_group = '__ALL__' THEN hd.s ELSE x.s END, 0) AS BIGINT) AS sales
  FROM gg g CROSS JOIN hqs h CROSS JOIN days d
  LEFT JOIN dg x ON x.exec_dt = d.exec_dt AND x.hq = h.hq AND x.device_group = g.device_group
  LEFT JOIN hqday hd ON hd.exec_dt = d.exec_dt AND hd.hq = h.hq),
t AS (SELECT *, SUM(CASE WHEN device_group <> '__ALL__' THEN sales ELSE 0 END)
                  OVER (PARTITION BY exec_dt, hq) AS hq_day,
             SUM(sales) OVER (PARTITION BY exec_dt, device_group) AS g_day FROM grid)
SELECT device_group, hq, exec_dt, sales,
       CASE WHEN device_group = '__ALL__' THEN CASE WHEN sales > 0 THEN 100.0 ELSE 0.0 END
            ELSE {_pct('sales', 'hq_day')} END AS share_in_hq,
       {_pct('sales', 'g_day')} AS share_of_group
FROM t"""

MOVERS = _REPORT_CMP + f""",
pc AS (SELECT hq, device_group, SUM(sales_cnt) AS s FROM p GROUP BY 1, 2),
cc AS (SELECT hq, device_group, SUM(sales_cnt) AS s FROM cmp GROUP BY 1, 2),
d AS (SELECT h.hq, g.device_group, COALESCE(pc.s, 0) AS cur, COALESCE(pc.s, 0) - COALESCE(cc.s, 0) AS diff
      FROM hqs h CROSS JOIN grps g
      LEFT JOIN pc ON pc.hq = h.hq AND pc.device_group = g.device_group
      LEFT JOIN cc ON cc.hq = h.hq AND cc.device_group = g.device_group),
dd AS (SELECT d.*, {_GROUP_POS.format(c='d.device_group')} AS gpos, hqr.r AS hpos FROM d LEFT JOIN hqr ON d.hq = hqr.hq),
t AS (SELECT hq, SUM(diff) AS diff, min(hpos) AS hpos FROM dd GROUP BY 1),
picks AS (
  SELECT 'hq' AS scope, hq AS subject, 'up' AS direction, device_group AS mover, diff,
         row_number() OVER (PARTITION BY hq ORDER BY diff DESC, cur DESC, gpos, device_group) AS rn FROM dd
  UNION ALL
  SELECT 'hq', hq, 'down', device_group, diff,
         row_number() OVER (PARTITION BY hq ORDER BY diff ASC, cur DESC, gpos, device_group) FROM dd
  UNION ALL
  SELECT 'group', device_group, 'up', hq, diff,
         row_number() OVER (PARTITION BY device_group ORDER BY diff DESC, hpos, hq) FROM dd
  UNION ALL
  SELECT 'group', device_group, 'down', hq, diff,
         row_number() OVER (PARTITION BY device_group ORDER BY diff ASC, hpos, hq) FROM dd
  UNION ALL
  SELECT 'all', '__ALL__', 'up', hq, diff, row_number() OVER (ORDER BY diff DESC, hpos, hq) FROM t
  UNION ALL
  SELECT 'all', '__ALL__', 'down', hq, diff, row_number() OVER (ORDER BY diff ASC, hpos, hq) FROM t)
SELECT scope, subject, direction, mover, CAST(diff AS BIGINT) AS diff FROM picks WHERE rn = 1"""

_PAIRS = """,
daily AS (SELECT exec_dt, SUM(sales_cnt) AS total FROM p WHERE exec_dt IN (SELECT exec_dt FROM kept) GROUP BY 1),
pairs AS (SELECT * FROM (
            SELECT exec_dt, lag(exec_dt) OVER (ORDER BY exec_dt) AS prev_dt, total AS cur_total,
                   lag(total) OVER (ORDER BY exec_dt) AS prev_total FROM daily) WHERE prev_dt IS NOT NULL),
hd AS (SELECT hq, exec_dt, SUM(sales_cnt) AS s FROM p GROUP BY 1, 2),
phq AS (SELECT DISTINCT p.hq, hqr.r FROM p LEFT JOIN hqr ON p.hq = hqr.hq),
contrib AS (
  SELECT pr.exec_dt, pr.prev_dt, h.hq,
         COALESCE(a.s, 0) - COALESCE(b.s, 0) AS change,
         row_number() OVER (PARTITION BY pr.exec_dt ORDER BY
           CASE WHEN pr.cur_total > pr.prev_total THEN COALESCE(a.s, 0) - COALESCE(b.s, 0)
                ELSE COALESCE(b.s, 0) - COALESCE(a.s, 0) END DESC, h.r, h.hq) AS pos
  FROM pairs pr CROSS JOIN phq h
  LEFT JOIN hd a ON a.hq = h.hq AND a.exec_dt = pr.exec_dt
  LEFT JOIN hd b ON b.hq = h.hq AND b.exec_dt = pr.prev_dt)"""

TOP_CONTRIBUTORS = _REPORT_CMP + _PAIRS + """
SELECT exec_dt, prev_dt, CAST(pos AS INTEGER) AS pos, hq, CAST(change AS BIGINT) AS change
FROM contrib WHERE pos <= 2"""

_JUMPS_KEPT = _REPORT_CMP + _PAIRS + """,
j AS (SELECT *, CAST(cur_total - prev_total AS DOUBLE) / prev_total * 100 AS raw FROM pairs WHERE prev_total > 0),
lv AS (SELECT *, CASE WHEN abs(raw) >= 15 THEN 'urgent' WHEN abs(raw) >= 8 THEN 'warn'
                      WHEN abs(raw) >= 5 THEN 'info' END AS level FROM j),
k AS (SELECT *, row_number() OVER (ORDER BY abs(raw) DESC, exec_dt) AS keep FROM lv WHERE level IS NOT NULL)
SELECT k.exec_dt, k.prev_dt, CAST(k.cur_total AS BIGINT) AS cur_total, CAST(k.prev_total AS BIGINT) AS prev_total,
       round_even(k.raw, 1) AS pct, k.level,
       COALESCE((SELECT list(c.hq ORDER BY c.pos) FROM contrib c WHERE c.exec_dt = k.exec_dt AND c.pos <= 2),
                []) AS contributors, keep
FROM k WHERE keep <= 6"""

_SKEWS_KEPT = f"""WITH port AS ({HQ_PORTFOLIO}),
hqr AS (SELECT hq, min(hq_rank) AS r FROM hq_rules GROUP BY 1),
lv AS (SELECT port.*, CASE WHEN abs(over_index) >= 5 THEN 'urgent' WHEN abs(over_index) >= 3 THEN 'warn'
                           WHEN abs(over_index) >= 1.5 THEN 'info' END AS level, hqr.r
       FROM port LEFT JOIN hqr ON port.hq = hqr.hq),
k AS (SELECT *, row_number() OVER (ORDER BY abs(over_index) DESC, r, rank_in_hq) AS keep
      FROM lv WHERE level IS NOT NULL)
SELECT hq, device_group, share_in_hq, company_share, over_index, level, keep FROM k WHERE keep <= 4"""

ALERT_TOP_GROUP = f"""WITH bg AS ({BY_GROUP})
SELECT device_group, share AS company_share, 'info' AS level FROM (
  SELECT *, row_number() OVER (ORDER BY share DESC, {_GROUP_POS.format(c='device_group')}, device_group) AS rn
  FROM bg WHERE device_group <> 'SIMonly') WHERE rn = 1"""


def _sku_top(group: str, keep: int) -> str:
    return (_SKU_SUMMARY_TMPL.format(group=group)
            + f"""
SELECT '{group}' AS device_group, sku, sales, share,
       CASE WHEN share >= 45 THEN 'warn' ELSE 'info' END AS level, {keep} AS keep
FROM summ WHERE rank = 1 AND share >= 35""")


_SKU_SUMMARY_TMPL = (_SKU_ROWS + """,
s AS (SELECT series, variant, CAST(SUM(sales_cnt) AS BIGINT) AS sales FROM y GROUP BY 1, 2),
summ AS (
  SELECT series, variant,
         CASE WHEN series = '' AND variant = '' THEN '{group}'
              ELSE concat_ws(' ', NULLIF(series, ''), NULLIF(variant, '')) END AS sku,
         sales, """ + _pct("sales", "SUM(sales) OVER ()").replace("{", "{{").replace("}", "}}") + """ AS share,
         row_number() OVER (ORDER BY sales DESC, series, variant) AS rank
  FROM s)""")

_SKU_KEPT = f"SELECT * FROM ({_sku_top('Nova26', 1)}) UNION ALL SELECT * FROM ({_sku_top('Orbit17', 2)})"
ALERT_SKU_CONCENTRATION = f"SELECT device_group, sku, sales, share, level FROM ({_SKU_KEPT})"

SKU_TOP_HQ = _SKU_SUMMARY_TMPL.format(group="Nova26") + """
SELECT CAST(COALESCE((SELECT SUM(sales_cnt) FROM y), 0) AS BIGINT) AS total,
       (SELECT sku FROM summ WHERE rank = 1) AS top_sku,
       (SELECT hq FROM (SELECT hq, SUM(sales_cnt) AS s FROM y GROUP BY 1) ORDER BY s DESC, hq LIMIT 1) AS top_hq"""

MODEL_DAILY = "WITH " + _norm() + """,
od AS (SELECT exec_dt, SUM(sales_cnt) >= 10 AS operating FROM norm GROUP BY 1),
kept AS (SELECT exec_dt FROM od WHERE operating OR NOT (SELECT bool_or(operating) FROM od)),
""" + _SKU_BODY.format(group="Fold8") + """,
m AS (SELECT * FROM y WHERE model IS NOT NULL),
cells AS (SELECT exec_dt, model, SUM(sales_cnt) AS s FROM m WHERE exec_dt IN (SELECT exec_dt FROM kept) GROUP BY 1, 2),
days AS (SELECT DISTINCT exec_dt FROM cells),
models AS (SELECT DISTINCT model FROM m)
SELECT d.exec_dt, ms.model, CAST(COALESCE(c.s, 0) AS BIGINT) AS sales
FROM days d CROSS JOIN models ms LEFT JOIN cells c ON c.exec_dt = d.exec_dt AND c.model = ms.model"""

COLOUR_DETAIL = _NORM_HQS + """,
k AS (SELECT model, variant, colour, hq, SUM(sales_cnt) AS s FROM y
      WHERE model IS NOT NULL AND colour IS NOT NULL GROUP BY 1, 2, 3, 4),
lines AS (SELECT DISTINCT model, variant, colour FROM k),
g AS (SELECT l.model, l.variant, l.colour, ax.hq, CAST(COALESCE(k.s, 0) AS BIGINT) AS sales
      FROM lines l CROSS JOIN ax
      LEFT JOIN k ON k.model = l.model AND k.variant = l.variant AND k.colour = l.colour AND k.hq = ax.hq),
t AS (SELECT *, CAST(SUM(sales) OVER (PARTITION BY model, variant, colour) AS BIGINT) AS total FROM g)
SELECT * FROM t WHERE total <> 0"""

SKU_COMPARE = "WITH " + _norm() + """,
od AS (SELECT exec_dt, SUM(sales_cnt) >= 10 AS operating FROM norm GROUP BY 1),
ce AS (SELECT COALESCE((SELECT max(exec_dt) FROM od WHERE operating AND exec_dt < '20260831'), '20260830') AS ce),
win AS (SELECT strftime(strptime(ce, '%Y%m%d') - INTERVAL 30 DAY, '%Y%m%d') AS cs, ce FROM ce),
rr AS (
  SELECT d.exec_dt, COALESCE(d.sales_cnt, 0) AS s,
         CASE WHEN contains(x, 'Ultra') THEN 'Ultra' WHEN contains(x, 'Flip') THEN 'Flip'
              WHEN contains(x, 'Fold') THEN 'Fold' END AS model
  FROM (SELECT *, COALESCE(regexp_replace(raw_series_nm, '^\\s+|\\s+$', '', 'g'), '') AS x FROM device_mart) d
  JOIN hq_map m ON d.mkt_div_org_nm = m.mkt_div_org_nm
  WHERE m.hq IS NOT NULL AND d.device_group = 'Fold8'),
cur AS (SELECT model, SUM(s) AS s, count(*) AS n FROM rr WHERE exec_dt BETWEEN '20260801' AND '20260831' GROUP BY 1),
cmp AS (SELECT model, SUM(s) AS s FROM rr, win WHERE exec_dt BETWEEN win.cs AND win.ce GROUP BY 1),
base AS (SELECT COALESCE(SUM(s), 0) AS b FROM cmp),
u AS (
  SELECT cur.model, cur.s AS c, COALESCE(cmp.s, 0) AS m FROM cur LEFT JOIN cmp ON cur.model = cmp.model
  WHERE cur.model IS NOT NULL AND cur.n > 0
  UNION ALL
  SELECT '__TOTAL__', COALESCE((SELECT SUM(s) FROM cur), 0), (SELECT b FROM base))
SELECT model, CAST(c AS BIGINT) AS cur_sales, CAST(m AS BIGINT) AS cmp_sales, CAST(c - m AS BIGINT) AS delta_abs,
       """ + _delta("c", "m") + """ AS delta_pct, (SELECT b FROM base) = 0 AS base_zero
FROM u"""

ALERT_SALES_JUMP = (f"SELECT exec_dt, prev_dt, cur_total, prev_total, pct, level, contributors "
                    f"FROM ({_JUMPS_KEPT})")

ALERT_HQ_SKEW = f"SELECT hq, device_group, share_in_hq, company_share, over_index, level FROM ({_SKEWS_KEPT})"

_LAST_DAY = _REPORT + "\nSELECT COALESCE((SELECT max(exec_dt) FROM p), (SELECT pe FROM per)) AS d"

ALERT_FEED = f"""
WITH ld AS ({_LAST_DAY}),
u AS (
  SELECT level, 'sales' AS category, CAST(NULL AS VARCHAR) AS hq, CAST(NULL AS VARCHAR) AS device_group,
         pct AS metric, exec_dt AS alert_dt, keep FROM ({_JUMPS_KEPT})
  UNION ALL
  SELECT level, 'hq', hq, device_group, over_index, (SELECT d FROM ld), keep FROM ({_SKEWS_KEPT})
  UNION ALL
  SELECT level, 'sku', NULL, device_group, share, (SELECT d FROM ld), keep FROM ({_SKU_KEPT})
  UNION ALL
  SELECT level, 'group', NULL, device_group, company_share, (SELECT d FROM ld), 1 FROM ({ALERT_TOP_GROUP}))
SELECT CAST(row_number() OVER (ORDER BY list_position(['urgent', 'warn', 'info'], level), alert_dt DESC,
                                        list_position(['sales', 'hq', 'sku', 'group'], category), keep) AS INTEGER)
         AS ord,
       level, category, hq, device_group, CAST(metric AS DOUBLE) AS metric, alert_dt
FROM u"""


def _expected_mart_columns() -> str:
    from ..schemas import MART_SCHEMA
    return ", ".join(f"('{f.name}', '{f.dataType.simpleString()}')" for f in MART_SCHEMA.fields)


MART_SCHEMA_CHECK = f"""
WITH expected(column_name, expected_type) AS (VALUES {_expected_mart_columns()}),
actual AS (
  SELECT column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean'
              WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'DATE' THEN 'date'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              ELSE lower(data_type) END AS actual_type,
         CAST(ordinal_position AS INTEGER) AS col_position
  FROM information_schema.columns WHERE table_name = 'device_mart')
SELECT COALESCE(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type, a.col_position,
       CASE WHEN a.column_name IS NULL THEN 'missing' WHEN e.column_name IS NULL THEN 'extra'
            WHEN e.expected_type = a.actual_type THEN 'ok' ELSE 'type' END AS status
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name"""

MART_WINDOW = "WITH " + _norm() + """
SELECT * FROM norm
WHERE exec_ym BETWEEN least(strftime(strptime((SELECT max(exec_ym) FROM norm) || '01', '%Y%m%d')
                                     - INTERVAL 12 MONTH, '%Y%m'), '202501')
                  AND (SELECT max(exec_ym) FROM norm)"""



# --- prepared figures, selectors and comparisons under several settings ----------------------------

_NO_SETTING = "('all', 'MNP_ALL', '__ALL__', '__B2C__')"

REPORT_CUBE = "WITH " + _norm() + f""",
monthly AS (SELECT exec_ym, hq, device_group, scrb_type, chnl_l, agree_type, SUM(sales_cnt) AS s FROM norm GROUP BY ALL),
scrbs AS (SELECT DISTINCT scrb_type, scrb_type AS scrb FROM norm WHERE scrb_type NOT IN {_NO_SETTING} AND scrb_type <> 'UPGRADE'
          UNION SELECT DISTINCT scrb_type, 'all' FROM norm
          UNION SELECT DISTINCT scrb_type, 'MNP_ALL' FROM norm WHERE scrb_type IN ('MNO_PORT', 'MVNO_PORT', 'MNP')
          UNION SELECT DISTINCT scrb_type, 'UPGRADE' FROM norm WHERE scrb_type IN ('UPGRADE', 'UPG')),
channels AS (SELECT DISTINCT chnl_l, chnl_l AS channel FROM norm WHERE chnl_l NOT IN {_NO_SETTING}
             UNION SELECT DISTINCT chnl_l, 'all' FROM norm),
agrees AS (SELECT DISTINCT agree_type, agree_type AS agree FROM norm WHERE agree_type NOT IN {_NO_SETTING}
           UNION SELECT DISTINCT agree_type, 'all' FROM norm),
areas AS (SELECT DISTINCT hq, hq AS area FROM norm UNION SELECT DISTINCT hq, '__ALL__' FROM norm
          UNION SELECT DISTINCT hq, '__B2C__' FROM hq_rules WHERE b2c),
kinds AS (SELECT DISTINCT device_group, device_group AS kind FROM norm WHERE device_group NOT IN {_NO_SETTING}
          UNION SELECT DISTINCT device_group, '__ALL__' FROM norm),
c AS (SELECT m.exec_ym, scrb, channel, agree, area AS hq, kind AS device_group, CAST(SUM(m.s) AS BIGINT) AS sales
      FROM monthly m JOIN scrbs USING (scrb_type) JOIN areas USING (hq) JOIN kinds USING (device_group)
      JOIN channels ch ON ch.chnl_l IS NOT DISTINCT FROM m.chnl_l
      JOIN agrees a ON a.agree_type IS NOT DISTINCT FROM m.agree_type GROUP BY ALL)
SELECT c.*, {_pct('c.sales', 't.sales')} AS share_in_hq
FROM c JOIN c t ON t.device_group = '__ALL__' AND (t.exec_ym, t.scrb, t.channel, t.agree, t.hq)
                 = (c.exec_ym, c.scrb, c.channel, c.agree, c.hq)"""

SELECTOR_VALUES = "WITH " + _norm() + f""",
v AS (SELECT DISTINCT 'scrb_type' AS selector, scrb_type AS value,
             COALESCE(list_position(['NEW','MNO_PORT','MVNO_PORT','UPGRADE','MNP','UPG','NEW_010'], scrb_type), 8) AS pos
      FROM norm
      UNION SELECT 'chnl_l', chnl_l, COALESCE(list_position(['Retail','Wholesale','Special','Business'], chnl_l), 5) FROM norm
      UNION SELECT 'agree_type', agree_type, COALESCE(list_position(['Selective','Subsidy','None'], agree_type), 4) FROM norm
      UNION SELECT 'hq', hq, (SELECT min(hq_rank) FROM hq_rules h WHERE h.hq = norm.hq) FROM norm
      UNION SELECT 'device_group', device_group, {_GROUP_POS.format(c='device_group')} FROM norm)
SELECT selector, value, CAST(row_number() OVER (PARTITION BY selector ORDER BY pos, value) AS INTEGER) AS ord
FROM v WHERE value IS NOT NULL"""

HQ_RULE_GAPS = "WITH " + _hq_map() + """,
r AS (SELECT d.mkt_div_org_cd AS cd, d.mkt_div_org_nm AS nm, m.hq, COALESCE(d.sales_cnt, 0) AS s
      FROM device_mart d JOIN hq_map m ON d.mkt_div_org_nm IS NOT DISTINCT FROM m.mkt_div_org_nm
      WHERE d.mkt_div_org_cd IS NOT NULL)
SELECT cd AS mkt_div_org_cd, nm AS mkt_div_org_nm,
       (SELECT o.hq FROM r o WHERE o.cd = r.cd AND o.hq IS NOT NULL GROUP BY o.hq
        ORDER BY count(*) DESC, (SELECT min(hq_rank) FROM hq_rules h WHERE h.hq = o.hq) LIMIT 1) AS suggested_hq,
       (SELECT count(DISTINCT o.hq) FROM r o WHERE o.cd = r.cd) AS n_hqs,
       count(*) AS n_rows, CAST(SUM(s) AS BIGINT) AS lost_sales
FROM r WHERE hq IS NULL AND cd IN (SELECT cd FROM r WHERE hq IS NOT NULL) GROUP BY cd, nm"""

DAILY_SERIES_BY_HQ = _REPORT_CMP + _CHART_DAYS + """
SELECT h.hq, d.exec_dt, CAST(COALESCE((SELECT SUM(s) FROM dg WHERE dg.hq = h.hq AND dg.exec_dt = d.exec_dt), 0) AS BIGINT) AS sales
FROM hqs h, days d"""

HQ_GROUP_COMPARE = _REPORT_CMP + f""",
u AS (SELECT h.hq, g.device_group,
             COALESCE((SELECT SUM(sales_cnt) FROM p WHERE p.hq = h.hq AND p.device_group = g.device_group), 0) AS c,
             COALESCE((SELECT SUM(sales_cnt) FROM cmp WHERE cmp.hq = h.hq AND cmp.device_group = g.device_group), 0) AS m
      FROM hqs h, grps g)
SELECT hq, device_group, CAST(c AS BIGINT) AS cur_sales, CAST(m AS BIGINT) AS cmp_sales, CAST(c - m AS BIGINT) AS delta_abs,
       {_delta('c', 'm')} AS delta_pct
FROM u"""

REPORT_COMPARE_MODES = _REPORT_CMP + f""",
w AS (SELECT mode, cmp_start, cmp_end FROM ({RESOLVE_COMPARE}) WHERE cmp_start IS NOT NULL),
dims AS (SELECT 'total' AS dim, '__ALL__' AS value UNION SELECT 'group', device_group FROM grps
         UNION SELECT 'hq', hq FROM hqs UNION SELECT 'scrb', scrb_type FROM p),
tagged AS (SELECT exec_dt, sales_cnt, unnest([{{'dim': 'total', 'value': '__ALL__'}}, {{'dim': 'group', 'value': device_group}},
                                              {{'dim': 'hq', 'value': hq}}, {{'dim': 'scrb', 'value': scrb_type}}]) AS t FROM norm),
u AS (SELECT w.mode, d.dim, d.value, w.cmp_start, w.cmp_end,
             COALESCE(SUM(n.sales_cnt) FILTER (WHERE n.exec_dt BETWEEN per.ps AND per.pe), 0) AS c,
             COALESCE(SUM(n.sales_cnt) FILTER (WHERE n.exec_dt BETWEEN w.cmp_start AND w.cmp_end), 0) AS m
      FROM w CROSS JOIN per CROSS JOIN dims d LEFT JOIN tagged n ON n.t.dim = d.dim AND n.t.value = d.value GROUP BY ALL)
SELECT mode, dim, value, cmp_start, cmp_end, CAST(c AS BIGINT) AS cur_sales, CAST(m AS BIGINT) AS cmp_sales,
       CAST(c - m AS BIGINT) AS delta_abs, {_delta('c', 'm')} AS delta_pct
FROM u"""

_LABEL = ("CASE WHEN device_group = 'Etc' THEN 'Other' WHEN device_group = 'A17' THEN 'A17/16 group' "
          "WHEN device_group = 'Folder2' THEN 'Folder2' WHEN " + _GROUP_POS.format(c="device_group")
          + " < 13 THEN device_group || ' group' ELSE device_group END")

ALERT_MESSAGES = f"""
WITH feed AS ({ALERT_FEED}),
m AS (
  SELECT 'sales' AS category, exec_dt AS dt, NULL AS hq, NULL AS device_group,
         'Company sales ' || CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS title,
         format('{{:,}} vs {{:,}} ({{:+.1f}}%)', cur_total, prev_total, pct) AS detail, contributors AS drivers
  FROM ({_JUMPS_KEPT})
  UNION ALL SELECT 'hq', NULL, hq, device_group,
         hq || ': ' || {_LABEL} || CASE WHEN over_index > 0 THEN ' over' ELSE ' under' END,
         format('{{:.1f}}% vs company {{:.1f}}% ({{:+.1f}})', share_in_hq, company_share, over_index), NULL FROM ({_SKEWS_KEPT})
  UNION ALL SELECT 'sku', NULL, NULL, device_group, sku || ' dominates',
         format('{{:.1f}}% of {{}} ({{:,}})', share, {_LABEL}, sales), NULL FROM ({_SKU_KEPT})
  UNION ALL SELECT 'group', NULL, NULL, device_group, {_LABEL} || ' leads',
         format('{{:.1f}}% of company sales', company_share), NULL FROM ({ALERT_TOP_GROUP}))
SELECT f.ord, f.level, f.category, f.alert_dt, m.title, m.detail, m.drivers
FROM feed f JOIN m ON m.category = f.category AND m.hq IS NOT DISTINCT FROM f.hq
  AND m.device_group IS NOT DISTINCT FROM f.device_group AND (m.dt IS NULL OR m.dt = f.alert_dt)"""

# --- corrections and drift in the raw fact ------------------------------------------------------

_CNT_ROWS = f"""cnts AS (
  SELECT *, unnest([new_010_rslt_cnt, mnp_in_rslt_cnt, eqp_chg_rslt_cnt]) AS cnt
  FROM line_results WHERE {ELIGIBLE} AND proc_ym >= '202501'),
typed AS (
  SELECT r.*, c.device_group, c.sim_only FROM cnts r JOIN classified c
    ON (r.eqp_mdl_petnm_2, r.mdl_factory_nm, r.usim_indpnd_svc_yn, r.old_eqp_yn)
       IS NOT DISTINCT FROM (c.eqp_mdl_petnm_2, c.mdl_factory_nm, c.usim_indpnd_svc_yn, c.old_eqp_yn)
  WHERE r.cnt IS NOT NULL)"""

SALES_RESTATEMENT = f"WITH {_CLASSIFY}, {_hq_map('line_results')}, {_CNT_ROWS}," + f"""
r AS (SELECT t.proc_ym, m.hq, t.device_group, t.cnt,
             strftime((t.load_dtm AT TIME ZONE 'UTC') - INTERVAL 1 DAY, '%Y%m') AS a,
             strftime(date_trunc('month', t.load_dtm AT TIME ZONE 'UTC') - INTERVAL 1 MONTH, '%Y%m') AS b
      FROM typed t JOIN hq_map m ON t.mkt_div_org_nm = m.mkt_div_org_nm WHERE m.hq IS NOT NULL),
s AS (SELECT proc_ym AS exec_ym, hq, device_group,
             CAST(COALESCE(SUM(cnt) FILTER (WHERE proc_ym >= a), 0) AS BIGINT) AS first_sales,
             CAST(COALESCE(SUM(cnt) FILTER (WHERE proc_ym >= b), 0) AS BIGINT) AS refreshed_sales,
             CAST(SUM(cnt) AS BIGINT) AS final_sales FROM r GROUP BY ALL)
SELECT *, final_sales - first_sales AS change, {_delta('final_sales', 'first_sales')} AS change_pct FROM s"""

SERIES_GROUP_DRIFT = f"WITH {_CLASSIFY}, {_CNT_ROWS}," + f"""
t AS (SELECT * FROM typed WHERE sim_only = 'N'),
usual AS (SELECT eqp_mdl_cd, device_group AS usual_group,
                 row_number() OVER (PARTITION BY eqp_mdl_cd ORDER BY count(*) DESC, {_GROUP_POS.format(c='device_group')},
                                                                   device_group) AS rn
          FROM t GROUP BY 1, 2)
SELECT t.eqp_mdl_cd, t.eqp_mdl_petnm_2, t.device_group, u.usual_group, count(*) AS n_rows, CAST(SUM(cnt) AS BIGINT) AS sales,
       min(proc_dt) AS first_dt, max(proc_dt) AS last_dt
FROM t JOIN usual u ON u.eqp_mdl_cd = t.eqp_mdl_cd AND u.rn = 1 AND u.usual_group <> t.device_group
GROUP BY 1, 2, 3, 4"""

STREAM_LATE_ARRIVALS = f"""
WITH r AS (SELECT proc_ym, load_dtm AT TIME ZONE 'UTC' AS t FROM line_results WHERE {ELIGIBLE} AND proc_ym >= '202501')
SELECT strftime(t, '%Y%m%d') AS arrival_dt, count(*) AS n_rows,
       count(*) FILTER (WHERE proc_ym < strftime(t, '%Y%m')) AS closed_rows,
       count(DISTINCT proc_ym) FILTER (WHERE proc_ym < strftime(t, '%Y%m')) AS closed_months,
       min(proc_ym) FILTER (WHERE proc_ym < strftime(t, '%Y%m')) AS oldest_ym
FROM r GROUP BY 1"""
