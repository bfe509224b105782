"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant reads the landed tables registered as views under their own
names and returns the same rows as the query of the same name. The tests run
them on DuckDB and compare with the Spark jobs; they are a statement of what a
query computes, not a second implementation to run in production.
"""

# Clean setting names: blanks removed, lower-cased, identical rows once.
_VARS = """
v AS (
  SELECT DISTINCT collection_id,
         lower(regexp_replace(variable_name, '[ \t]', '', 'g')) AS name,
         variable_value AS value
  FROM server_variables
),
w AS (
  SELECT collection_id,
         max(CASE WHEN name = 'version' THEN value END) AS version,
         max(CASE WHEN name = 'innodb_version' THEN value END) AS innodb_version,
         max(CASE WHEN name = 'show_compatibility_56' THEN value END) AS compat56,
         max(CASE WHEN name = 'innodb_stats_persistent' THEN value END) AS persistent,
         max(CASE WHEN name = 'innodb_stats_traditional' THEN value END) AS traditional,
         max(CASE WHEN name = 'innodb_stats_persistent_sample_pages' THEN value END) AS ppages,
         max(CASE WHEN name = 'innodb_stats_transient_sample_pages' THEN value END) AS tpages
  FROM v GROUP BY collection_id
),
p AS (
  SELECT *,
         CASE WHEN innodb_version IS NULL THEN NULL
              WHEN length(innodb_version) - length(replace(innodb_version, '.', '')) >= 2
                THEN split_part(innodb_version, '.', 1) || '.' || split_part(innodb_version, '.', 2)
              ELSE innodb_version END AS major_version,
         coalesce(contains(lower(version), 'mariadb'), false) AS is_mariadb
  FROM w
)
"""

SERVER_PROFILE = "WITH " + _VARS + """
SELECT collection_id, version, innodb_version, major_version, is_mariadb, compat56 FROM p
"""

SUPPORTED_SERVERS = "WITH " + _VARS + """
SELECT collection_id, major_version,
       coalesce(major_version IN ('5.6', '5.7', '8.0', '10.4', '10.5', '10.6'), false) AS supported,
       CASE WHEN coalesce(major_version IN ('5.6', '5.7', '8.0', '10.4', '10.5', '10.6'), false) THEN NULL
            WHEN major_version IS NULL THEN 'no_version' ELSE 'unsupported_version' END AS reason
FROM p
"""

COUNTER_SOURCE = "WITH " + _VARS + """
SELECT collection_id, major_version,
       CASE WHEN major_version = '8.0' OR (major_version = '5.7' AND compat56 = '0')
            THEN 'performance_schema' ELSE 'information_schema' END AS counter_source
FROM p
"""

LOAD_SERVER_VARIABLES = """
SELECT collection_id, lower(regexp_replace(variable_name, '[ \t]', '', 'g')) AS name,
       max(variable_value) AS value
FROM server_variables GROUP BY 1, 2
"""

STATS_SAMPLING = "WITH " + _VARS + """,
q AS (
  SELECT *, coalesce(upper(persistent) IN ('1', 'ON'), false) AS p_on,
            coalesce(upper(traditional) IN ('1', 'ON'), false) AS t_on
  FROM p
)
SELECT collection_id,
       CASE WHEN p_on THEN 'persistent' WHEN is_mariadb THEN (CASE WHEN t_on THEN 'dynamic' END)
            ELSE 'transient' END AS method,
       CASE WHEN p_on THEN (CASE WHEN regexp_matches(trim(ppages), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ppages) AS BIGINT) END)
            WHEN is_mariadb THEN NULL
            ELSE (CASE WHEN regexp_matches(trim(tpages), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(tpages) AS BIGINT) END)
       END AS pages
FROM q
"""

# Exact half-up hundredths: (200|n| + |d|) // (2|d|), sign restored, 0 when d = 0.
HEALTH_METRICS = "WITH " + _VARS + """,
src AS (
  SELECT collection_id,
         CASE WHEN major_version = '8.0' OR (major_version = '5.7' AND compat56 = '0') THEN true ELSE false END AS ps
  FROM p
),
st AS (
  SELECT collection_id, lower(regexp_replace(variable_name, '[ \t]', '', 'g')) AS name,
         CASE WHEN regexp_matches(regexp_replace(variable_value, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,20}$')
              THEN CAST(regexp_replace(variable_value, '^[ \t]+|[ \t]+$', '', 'g') AS HUGEINT) END AS value
  FROM (SELECT DISTINCT * FROM status_counters)
),
ev AS (
  SELECT collection_id, lower(regexp_replace(event_name, '[ \t]', '', 'g')) AS name, CAST(count_star AS HUGEINT) AS value
  FROM (SELECT DISTINCT * FROM statement_counters)
),
c AS (
  SELECT s.collection_id, s.ps,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'uptime'), 0) AS uptime,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'qcache_hits'), 0) AS qc,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'innodb_buffer_pool_reads'), 0) AS bp_reads,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'innodb_buffer_pool_read_requests'), 0) AS bp_req,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'key_reads'), 0) AS k_reads,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'key_read_requests'), 0) AS k_req,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'innodb_log_waits'), 0) AS log_waits,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'sort_merge_passes'), 0) AS smp,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'created_tmp_disk_tables'), 0) AS tmp_disk,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'created_tmp_tables'), 0) AS tmp_all,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'com_select'), 0) AS com_select,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'com_insert'), 0)
      + coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'com_insert_select'), 0) AS com_ins,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'com_delete'), 0)
      + coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'com_delete_multi'), 0) AS com_del,
    coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'com_update'), 0)
      + coalesce((SELECT sum(value) FROM st WHERE st.collection_id = s.collection_id AND name = 'com_update_multi'), 0) AS com_upd,
    coalesce((SELECT sum(value) FROM ev WHERE ev.collection_id = s.collection_id AND name = 'statement/sql/select'), 0) AS ps_select,
    coalesce((SELECT sum(value) FROM ev WHERE ev.collection_id = s.collection_id AND name IN ('statement/sql/insert', 'statement/sql/insert_select')), 0) AS ps_ins,
    coalesce((SELECT sum(value) FROM ev WHERE ev.collection_id = s.collection_id AND name IN ('statement/sql/delete', 'statement/sql/delete_multi')), 0) AS ps_del,
    coalesce((SELECT sum(value) FROM ev WHERE ev.collection_id = s.collection_id AND name IN ('statement/sql/update', 'statement/sql/update_multi')), 0) AS ps_upd
  FROM src s
),
r AS (
  SELECT collection_id, uptime, qc, bp_reads, bp_req, k_reads, k_req, log_waits, smp, tmp_disk, tmp_all,
         CASE WHEN ps THEN ps_select ELSE com_select END AS sel,
         CASE WHEN ps THEN ps_ins ELSE com_ins END AS ins,
         CASE WHEN ps THEN ps_del ELSE com_del END AS del,
         CASE WHEN ps THEN ps_upd ELSE com_upd END AS upd
  FROM c
)
SELECT collection_id,
  CASE WHEN bp_req = 0 THEN 100.0 ELSE sign(bp_req - bp_reads) * ((200 * abs(100 * (bp_req - bp_reads)) + bp_req) // (2 * bp_req)) / 100.0 END AS bufferpool_hit_ratio,
  CASE WHEN k_req = 0 THEN 100.0 ELSE sign(k_req - k_reads) * ((200 * abs(100 * (k_req - k_reads)) + k_req) // (2 * k_req)) / 100.0 END AS key_cache_hit_ratio,
  CASE WHEN uptime = 0 THEN 0.0 ELSE ((200 * log_waits + uptime) // (2 * uptime)) / 100.0 END AS idb_log_waits_per_sec,
  CASE WHEN uptime = 0 THEN 0.0 ELSE ((200 * smp + uptime) // (2 * uptime)) / 100.0 END AS sort_merge_passes_per_sec,
  CASE WHEN tmp_all = 0 THEN 0.0 ELSE CAST((200 * tmp_disk + tmp_all) // (2 * tmp_all) AS DOUBLE) END AS tmp_tables_on_disk_perc,
  CASE WHEN uptime = 0 THEN 0.0 ELSE ((200 * (sel + qc) + uptime) // (2 * uptime)) / 100.0 END AS select_rate,
  CASE WHEN uptime = 0 THEN 0.0 ELSE ((200 * ins + uptime) // (2 * uptime)) / 100.0 END AS insert_rate,
  CASE WHEN uptime = 0 THEN 0.0 ELSE ((200 * del + uptime) // (2 * uptime)) / 100.0 END AS delete_rate,
  CASE WHEN uptime = 0 THEN 0.0 ELSE ((200 * upd + uptime) // (2 * uptime)) / 100.0 END AS update_rate,
  CASE WHEN sel + qc = 0 THEN 0.0 ELSE CAST((200 * qc + (sel + qc)) // (2 * (sel + qc)) AS DOUBLE) END AS qchit_ratio
FROM r
"""

SLOW_LOG_INVENTORY = """
WITH live AS (SELECT collection_id FROM collections WHERE status <> 'failed'),
f AS (SELECT collection_id, count(DISTINCT file_path) AS files FROM log_files GROUP BY 1),
s AS (SELECT collection_id, sum(size_bytes) AS total_bytes
      FROM (SELECT DISTINCT collection_id, file_path, size_bytes FROM log_files WHERE size_bytes IS NOT NULL)
      GROUP BY 1),
l AS (SELECT collection_id, count(*) AS landed_lines
      FROM (SELECT DISTINCT collection_id, file_path, line_no FROM slow_log_lines) GROUP BY 1),
j AS (
  SELECT live.collection_id, coalesce(f.files, 0) AS files, CAST(s.total_bytes AS BIGINT) AS total_bytes,
         coalesce(l.landed_lines, 0) AS landed_lines
  FROM live LEFT JOIN f USING (collection_id) LEFT JOIN s USING (collection_id) LEFT JOIN l USING (collection_id)
)
SELECT collection_id, files, total_bytes,
       CAST((CAST(total_bytes AS HUGEINT) * 100 // 1073741824) / 100.0 AS DECIMAL(20, 2)) AS size_gib,
       landed_lines,
       CASE WHEN files = 0 THEN 'missing' WHEN landed_lines = 0 THEN 'empty'
            WHEN total_bytes > 1073741824 THEN 'large' ELSE 'ok' END AS flag
FROM j
"""

COST_CONSTANT_OVERRIDES = """
SELECT collection_id, cost_table, engine_name, device_type, cost_name, cost_value, default_value,
       CASE WHEN default_value IS NULL OR default_value = 0 THEN NULL ELSE cost_value / default_value END AS factor
FROM (SELECT DISTINCT * FROM cost_constants)
WHERE cost_value IS NOT NULL AND (default_value IS NULL OR cost_value <> default_value)
"""

LOAD_PLAN_TEXT = """
WITH d AS (SELECT DISTINCT collection_id, file_name, line_no, line FROM plan_lines),
last AS (SELECT collection_id, file_name, max(line_no) AS line_no FROM d GROUP BY 1, 2)
SELECT d.* FROM d
WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.collection_id = d.collection_id AND last.file_name = d.file_name
                  AND last.line_no = d.line_no AND d.line = '')
"""

LOAD_SLOW_LOG_TABLE = """
WITH d AS (SELECT DISTINCT * FROM slow_log_rows)
SELECT collection_id, start_time,
       CASE WHEN strpos(user_host, '[') > 0 THEN substr(user_host, 1, strpos(user_host, '[') - 1) ELSE user_host END AS user_name,
       thread_id,
       CASE WHEN regexp_matches(query_time, '^[0-9]{2,}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}$')
            THEN ((CAST(split_part(query_time, ':', 1) AS BIGINT) * 60 + CAST(split_part(query_time, ':', 2) AS BIGINT)) * 60
                  + CAST(split_part(split_part(query_time, ':', 3), '.', 1) AS BIGINT)) * 1000000
                  + CAST(split_part(query_time, '.', 2) AS BIGINT) END AS query_time_us,
       CASE WHEN regexp_matches(lock_time, '^[0-9]{2,}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}$')
            THEN ((CAST(split_part(lock_time, ':', 1) AS BIGINT) * 60 + CAST(split_part(lock_time, ':', 2) AS BIGINT)) * 60
                  + CAST(split_part(split_part(lock_time, ':', 3), '.', 1) AS BIGINT)) * 1000000
                  + CAST(split_part(lock_time, '.', 2) AS BIGINT) END AS lock_time_us,
       rows_sent, rows_examined, CASE WHEN db = '' THEN NULL ELSE db END AS db, sql_text
FROM d
"""

FLEET_VERSION_CENSUS = "WITH " + _VARS + """,
j AS (
  SELECT p.collection_id, lower(trim(c.server_host)) AS host, p.major_version,
         CASE WHEN p.is_mariadb THEN 'mariadb'
              WHEN regexp_matches(p.version, '^[0-9]+\\.[0-9]+\\.[0-9]+-[0-9]+$') THEN 'percona'
              ELSE 'mysql' END AS flavor
  FROM p JOIN collections c USING (collection_id)
)
SELECT major_version, flavor, count(*) AS collections, count(DISTINCT host) AS servers,
       coalesce(major_version IN ('5.6', '5.7', '8.0', '10.4', '10.5', '10.6'), false) AS supported
FROM j GROUP BY 1, 2
"""


# Settings resolved per name (largest non-NULL value), and the profile columns.
_SETTINGS = r"""
v AS (
  SELECT collection_id, lower(regexp_replace(variable_name, '[ \t]', '', 'g')) AS name, max(variable_value) AS value
  FROM server_variables GROUP BY 1, 2
),
pv AS (
  SELECT collection_id,
         max(CASE WHEN name = 'version' THEN value END) AS version,
         max(CASE WHEN name = 'innodb_version' THEN value END) AS innodb_version
  FROM v GROUP BY 1
),
q AS (
  SELECT collection_id, version,
         CASE WHEN innodb_version IS NULL THEN NULL
              WHEN length(innodb_version) - length(replace(innodb_version, '.', '')) >= 2
                THEN split_part(innodb_version, '.', 1) || '.' || split_part(innodb_version, '.', 2)
              ELSE innodb_version END AS major_version,
         coalesce(contains(lower(version), 'mariadb'), false) AS mariadb
  FROM pv
)
"""

MISSING_VARIABLES = "WITH " + _SETTINGS + r""",
persist AS (SELECT collection_id, max(CASE WHEN name = 'innodb_stats_persistent' THEN value END) AS pval FROM v GROUP BY 1),
spec(name, severity, rule) AS (VALUES
  ('version', 'error', 'always'), ('innodb_version', 'error', 'always'),
  ('innodb_stats_on_metadata', 'error', 'always'), ('tmp_table_size', 'error', 'always'),
  ('max_heap_table_size', 'error', 'always'), ('sort_buffer_size', 'error', 'always'),
  ('join_buffer_size', 'error', 'always'), ('max_sort_length', 'error', 'always'),
  ('innodb_stats_persistent', 'error', 'always'), ('innodb_stats_auto_recalc', 'error', 'always'),
  ('innodb_stats_include_delete_marked', 'error', 'always'), ('innodb_stats_method', 'error', 'always'),
  ('innodb_stats_persistent_sample_pages', 'error', 'always'),
  ('innodb_stats_transient_sample_pages', 'error', 'always'), ('optimizer_switch', 'error', 'always'),
  ('long_query_time', 'error', 'always'), ('min_examined_row_limit', 'error', 'always'),
  ('log_output', 'error', 'always'), ('slow_query_log_file', 'error', 'always'),
  ('transaction_isolation', 'error', 'is80'), ('tx_isolation', 'error', 'not80'),
  ('innodb_stats_traditional', 'error', 'mariadb_transient'), ('use_stat_tables', 'error', 'mariadb_transient'),
  ('query_cache_type', 'warning', 'always'), ('query_cache_size', 'warning', 'always'),
  ('query_cache_limit', 'warning', 'always'), ('innodb_stats_sample_pages', 'warning', 'always'),
  ('slow_query_log', 'warning', 'always'), ('log_slow_admin_statements', 'warning', 'always'),
  ('log_slow_slave_statements', 'warning', 'always'), ('show_compatibility_56', 'warning', 'is57')
),
need AS (
  SELECT q.collection_id, spec.name, spec.severity
  FROM q JOIN persist USING (collection_id) CROSS JOIN spec
  WHERE spec.rule = 'always'
     OR (spec.rule = 'is80' AND coalesce(q.major_version = '8.0', false))
     OR (spec.rule = 'not80' AND NOT coalesce(q.major_version = '8.0', false))
     OR (spec.rule = 'is57' AND coalesce(q.major_version = '5.7', false))
     OR (spec.rule = 'mariadb_transient' AND q.mariadb AND NOT coalesce(upper(persist.pval) IN ('1', 'ON'), false))
)
SELECT collection_id, name AS variable_name, severity FROM need
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.collection_id = need.collection_id AND v.name = need.name
                  AND v.value IS NOT NULL)
"""

STATS_CONF_REPORT = "WITH " + _SETTINGS + r""",
spec(position, name, is_flag, extra) AS (VALUES
  (1, 'innodb_stats_persistent', true, false), (2, 'innodb_stats_auto_recalc', true, false),
  (3, 'innodb_stats_include_delete_marked', true, false), (4, 'innodb_stats_method', false, false),
  (5, 'innodb_stats_on_metadata', true, false), (6, 'innodb_stats_persistent_sample_pages', false, false),
  (7, 'innodb_stats_sample_pages', false, false), (8, 'innodb_stats_transient_sample_pages', false, false),
  (9, 'innodb_stats_traditional', true, true), (10, 'use_stat_tables', false, true)
),
persist AS (SELECT collection_id, max(CASE WHEN name = 'innodb_stats_persistent' THEN value END) AS pval FROM v GROUP BY 1)
SELECT q.collection_id, CAST(spec.position AS INTEGER) AS position, spec.name,
       CASE WHEN spec.is_flag AND upper(v.value) = 'ON' THEN '1'
            WHEN spec.is_flag AND upper(v.value) = 'OFF' THEN '0' ELSE v.value END AS value
FROM q JOIN persist USING (collection_id) CROSS JOIN spec
LEFT JOIN v ON v.collection_id = q.collection_id AND v.name = spec.name
WHERE NOT spec.extra OR (q.mariadb AND NOT coalesce(upper(persist.pval) IN ('1', 'ON'), false))
"""

SLOW_LOG_SETTINGS = "WITH " + _SETTINGS + r""",
w AS (
  SELECT collection_id,
    max(CASE WHEN name = 'slow_query_log' THEN value END) AS sql_log,
    regexp_replace(max(CASE WHEN name = 'long_query_time' THEN value END), '^[ \t]+|[ \t]+$', '', 'g') AS lqt,
    max(CASE WHEN name = 'log_slow_admin_statements' THEN value END) AS adm,
    max(CASE WHEN name = 'log_slow_slave_statements' THEN value END) AS slv,
    regexp_replace(max(CASE WHEN name = 'min_examined_row_limit' THEN value END), '^[ \t]+|[ \t]+$', '', 'g') AS mer,
    max(CASE WHEN name = 'log_output' THEN value END) AS log_output,
    max(CASE WHEN name = 'slow_query_log_file' THEN value END) AS slow_query_log_file
  FROM v GROUP BY 1
),
f AS (
  SELECT *,
    upper(regexp_replace(sql_log, '^[ \t]+|[ \t]+$', '', 'g')) AS f_log,
    upper(regexp_replace(adm, '^[ \t]+|[ \t]+$', '', 'g')) AS f_adm,
    upper(regexp_replace(slv, '^[ \t]+|[ \t]+$', '', 'g')) AS f_slv
  FROM w
)
SELECT collection_id,
  CASE WHEN f_log IN ('1', 'ON') THEN true WHEN f_log IN ('0', 'OFF') THEN false END AS slow_query_log,
  NOT coalesce(sql_log IN ('1', 'ON'), false) AS log_off_warning,
  CASE WHEN regexp_matches(lqt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
       THEN CAST(round(CAST(lqt AS DECIMAL(30, 12)) * 1000000) AS BIGINT) END AS long_query_time_us,
  CASE WHEN f_adm IN ('1', 'ON') THEN true WHEN f_adm IN ('0', 'OFF') THEN false END AS log_slow_admin_statements,
  CASE WHEN f_slv IN ('1', 'ON') THEN true WHEN f_slv IN ('0', 'OFF') THEN false END AS log_slow_slave_statements,
  CASE WHEN regexp_matches(mer, '^[+-]?[0-9]+$') THEN TRY_CAST(mer AS BIGINT) END AS min_examined_row_limit,
  log_output, slow_query_log_file
FROM f
"""

COST_MODEL_REPORT = "WITH " + _SETTINGS + r""",
d AS (SELECT DISTINCT * FROM cost_constants)
SELECT q.collection_id, d.cost_table, d.engine_name, d.device_type, d.cost_name, d.cost_value, d.default_value,
       coalesce(d.cost_value, d.default_value) AS effective_value, CAST(NULL AS VARCHAR) AS note
FROM q JOIN d USING (collection_id)
WHERE (q.mariadb AND d.cost_table = 'optimizer_costs')
   OR (NOT q.mariadb AND NOT coalesce(q.major_version = '5.6', false) AND d.cost_table IN ('server_cost', 'engine_cost'))
UNION ALL
SELECT collection_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'MySQL 5.6 does not support cost tables'
FROM q WHERE NOT mariadb AND coalesce(major_version = '5.6', false)
"""

LOAD_COUNTERS = r"""
WITH u AS (
  SELECT collection_id, 'status' AS source,
         lower(regexp_replace(variable_name, '^[ \t]+|[ \t]+$', '', 'g')) AS name,
         CASE WHEN regexp_matches(regexp_replace(variable_value, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{1,20}$')
              THEN CAST(regexp_replace(variable_value, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(20, 0)) END AS value
  FROM (SELECT DISTINCT * FROM status_counters)
  UNION ALL
  SELECT collection_id, 'statement', lower(event_name), count_star FROM (SELECT DISTINCT * FROM statement_counters)
)
SELECT collection_id, source, name, CAST(sum(value) AS DECIMAL(20, 0)) AS value FROM u GROUP BY 1, 2, 3
"""

COUNTER_VALIDATION = r"""
WITH u AS (
  SELECT collection_id, 'status' AS source, lower(regexp_replace(variable_name, '^[ \t]+|[ \t]+$', '', 'g')) AS name,
         variable_value AS raw
  FROM (SELECT DISTINCT * FROM status_counters)
  UNION ALL
  SELECT collection_id, 'statement', lower(event_name), CAST(count_star AS VARCHAR)
  FROM (SELECT DISTINCT * FROM statement_counters)
),
t AS (SELECT *, regexp_replace(raw, '^[ \t]+|[ \t]+$', '', 'g') AS tv FROM u),
g AS (
  SELECT collection_id, source, name, count(DISTINCT raw) AS value_count,
         bool_or(source = 'status' AND NOT regexp_matches(tv, '^[0-9]+$')) AS nan,
         bool_or(regexp_matches(tv, '^[0-9]+$') AND (length(ltrim(tv, '0')) > 20
                 OR (length(ltrim(tv, '0')) = 20 AND ltrim(tv, '0') > '18446744073709551615'))) AS oor
  FROM t GROUP BY 1, 2, 3
)
SELECT collection_id, source, name, problem, value_count FROM (
  SELECT *, 'not_a_number' AS problem FROM g WHERE nan
  UNION ALL SELECT *, 'out_of_range' FROM g WHERE oor
  UNION ALL SELECT *, 'conflict' FROM g WHERE value_count >= 2
)
"""

# Literal extraction: single-quoted values anywhere, double-quoted values in
# condition payloads; the shape rule as plain SQL.
_LITERALS = r"""
d AS (SELECT DISTINCT collection_id, file_name, line_no, line FROM plan_lines),
qe AS (
  SELECT collection_id, file_name, line_no,
         list_filter(regexp_extract_all(line, '''((?:[^''\\]|\\.|'''')*)''', 1), lambda x: x <> '') AS vals
  FROM d
),
pay AS (
  SELECT collection_id, file_name, line_no,
         regexp_replace(regexp_replace(regexp_extract(line, '^[^:]*:(.*)$', 1), '^[ \t]+|[ \t]+$', '', 'g'), ',$', '') AS p
  FROM d
  WHERE contains(line, ':') AND (contains(line, 'attached_condition') OR contains(line, 'Message:')
     OR contains(line, 'expanded_query') OR contains(line, 'original_condition')
     OR contains(line, 'resulting_condition') OR contains(line, 'attached')
     OR contains(line, 'constant_condition_in_bnl'))
),
ce AS (
  SELECT collection_id, file_name, line_no,
         list_filter(regexp_extract_all(replace(CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                                                     THEN substr(p, 2, length(p) - 2) ELSE p END, '\"', '"'),
                                        '"([^"]*)"', 1), lambda x: x <> '') AS vals
  FROM pay
),
qo AS (SELECT collection_id, file_name, line_no, vals, unnest(range(1, len(vals) + 1)) AS i FROM qe),
co AS (SELECT collection_id, file_name, line_no, vals, unnest(range(1, len(vals) + 1)) AS i FROM ce),
occ AS (
  SELECT collection_id, file_name, line_no, CAST(i AS INTEGER) AS occurrence, vals[i] AS value FROM qo
  UNION ALL
  SELECT collection_id, file_name, line_no, CAST(i AS INTEGER) AS occurrence, vals[i] AS value FROM co
)
"""

_SHAPE = r"""
CASE WHEN regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date' ELSE
  (CASE WHEN left(value, 1) IN ('%', '_') THEN left(value, 1) ELSE '' END)
  || (CASE WHEN regexp_matches(value, '^[0-9]+$') THEN 'intfloat'
           WHEN regexp_matches(value, '^[0-9.,]+$') THEN 'float' ELSE 'alpha' END)
  || (CASE WHEN contains(CASE WHEN length(value) > 2 THEN substr(value, 2, length(value) - 2) ELSE '' END, '%')
           THEN '-perc' ELSE '' END)
  || (CASE WHEN contains(CASE WHEN length(value) > 2 THEN substr(value, 2, length(value) - 2) ELSE '' END, '_')
           THEN '-unders' ELSE '' END)
  || (CASE WHEN right(value, 1) IN ('%', '_') THEN right(value, 1) ELSE '' END)
END
"""

QUOTED_LITERALS = "WITH " + _LITERALS + r"""
SELECT collection_id, file_name, line_no, CAST(i AS INTEGER) AS occurrence, vals[i] AS value FROM qo
"""

CONDITION_LITERALS = "WITH " + _LITERALS + r"""
SELECT collection_id, file_name, line_no, CAST(i AS INTEGER) AS occurrence, vals[i] AS value FROM co
"""

LITERAL_DICTIONARY = "WITH " + _LITERALS + """
SELECT collection_id, value, """ + _SHAPE + """ AS shape FROM (SELECT DISTINCT collection_id, value FROM occ)
"""

LITERAL_SHAPES = "WITH " + _LITERALS + """
SELECT value, """ + _SHAPE + """ AS shape FROM (SELECT DISTINCT value FROM occ)
"""

LITERAL_SHAPE_CENSUS = "WITH " + _LITERALS + """
SELECT collection_id, shape, count(*) AS occurrences, count(DISTINCT value) AS distinct_values,
       count(DISTINCT file_name) AS files
FROM (SELECT *, """ + _SHAPE + """ AS shape FROM occ) GROUP BY 1, 2
"""

SERVER_RESTARTS_IN_LOGS = r"""
WITH d AS (SELECT DISTINCT collection_id, file_path, line_no, line FROM slow_log_lines),
h AS (SELECT collection_id, file_path, min(line_no) AS first_hash FROM d WHERE starts_with(line, '# ') GROUP BY 1, 2)
SELECT d.collection_id, d.file_path, d.line_no, trim(regexp_extract(d.line, ', Version: ([^ (]*)', 1)) AS banner_version
FROM d JOIN h USING (collection_id, file_path)
WHERE contains(d.line, ', Version: ') AND ends_with(d.line, 'started with:') AND d.line_no > h.first_hash
"""

FULL_SCAN_PLAN_TABLES = r"""
WITH d AS (SELECT DISTINCT collection_id, file_name, line_no, line FROM plan_lines),
s AS (
  SELECT *, max(CASE WHEN regexp_matches(line, '"table_name":\s*"([^"]*)"') THEN line_no END)
              OVER (PARTITION BY collection_id, file_name ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span
  FROM d
),
t AS (
  SELECT collection_id, file_name, line_no AS span, regexp_extract(line, '"table_name":\s*"([^"]*)"', 1) AS table_name
  FROM d WHERE regexp_matches(line, '"table_name":\s*"([^"]*)"')
),
g AS (
  SELECT collection_id, file_name, span, bool_or(contains(line, '"access_type": "ALL"')) AS full_scan,
         max(TRY_CAST(CASE WHEN regexp_matches(line, '"rows_examined_per_scan":\s*([0-9]+)')
                      THEN regexp_extract(line, '"rows_examined_per_scan":\s*([0-9]+)', 1) END AS BIGINT)) AS n
  FROM s WHERE span IS NOT NULL GROUP BY 1, 2, 3
)
SELECT g.collection_id, t.table_name, count(DISTINCT g.file_name) AS plans, max(g.n) AS max_rows_per_scan
FROM g JOIN t USING (collection_id, file_name, span) WHERE g.full_scan GROUP BY 1, 2
"""

_LATEST = """
hosts AS (SELECT collection_id, lower(trim(server_host)) AS host, collected_at, status FROM collections)
"""

CONFIG_DRIFT = "WITH " + _SETTINGS + "," + _LATEST + r""",
latest AS (
  SELECT collection_id FROM (
    SELECT collection_id, row_number() OVER (PARTITION BY host ORDER BY collected_at DESC, collection_id DESC) AS rn
    FROM hosts WHERE collection_id IN (SELECT collection_id FROM v)) WHERE rn = 1
),
r AS (
  SELECT q.major_version, v.name,
         CASE WHEN upper(v.value) = 'ON' THEN '1' WHEN upper(v.value) = 'OFF' THEN '0' ELSE v.value END AS value
  FROM v JOIN latest USING (collection_id) JOIN q USING (collection_id)
  WHERE v.name NOT IN ('version', 'innodb_version', 'hostname', 'server_id', 'slow_query_log_file', 'datadir')
),
n AS (SELECT major_version, name, value, count(*) AS n FROM r GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY major_version, name) AS servers,
         row_number() OVER (PARTITION BY major_version, name ORDER BY n DESC, value IS NULL, value) AS rk
  FROM n
)
SELECT major_version, name, CAST(servers AS BIGINT) AS servers, value AS modal_value,
       CAST(servers - n AS BIGINT) AS deviating
FROM ranked WHERE rk = 1
"""

OPTIMIZER_FLAG_DRIFT = "WITH " + _SETTINGS + "," + _LATEST + r""",
sw AS (SELECT collection_id, max(CASE WHEN name = 'optimizer_switch' THEN value END) AS sw FROM v GROUP BY 1),
c AS (
  SELECT sw.collection_id, h.host, h.collected_at, sw.sw, q.major_version
  FROM sw JOIN hosts h USING (collection_id) JOIN q USING (collection_id) WHERE sw.sw IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY collected_at DESC, collection_id DESC) AS rn
                 FROM c) WHERE rn = 1
),
pieces AS (
  SELECT collection_id, major_version, unnest(string_split(sw, ',')) AS piece,
         unnest(range(1, len(string_split(sw, ',')) + 1)) AS pos
  FROM latest
),
f AS (
  SELECT collection_id, major_version, pos, lower(trim(split_part(piece, '=', 1))) AS flag,
         lower(trim(substr(piece, strpos(piece, '=') + 1))) AS state
  FROM pieces WHERE strpos(piece, '=') > 0
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collection_id, flag ORDER BY pos DESC) AS rn FROM f)
  WHERE rn = 1
)
SELECT major_version, flag, count(*) FILTER (WHERE state = 'on') AS servers_on,
       count(*) FILTER (WHERE state = 'off') AS servers_off,
       count(*) FILTER (WHERE state NOT IN ('on', 'off')) AS servers_other
FROM last GROUP BY 1, 2
"""

CONFIG_CHANGES = "WITH " + _SETTINGS + "," + _LATEST + r""",
vn AS (
  SELECT collection_id, name,
         CASE WHEN upper(value) = 'ON' THEN '1' WHEN upper(value) = 'OFF' THEN '0' ELSE value END AS value
  FROM v
),
pairs AS (
  SELECT host, collection_id,
         lag(collection_id) OVER (PARTITION BY host ORDER BY collected_at, collection_id) AS previous_collection_id
  FROM hosts WHERE status <> 'failed' AND collection_id IN (SELECT collection_id FROM v)
),
names AS (
  SELECT DISTINCT p.host, p.collection_id, p.previous_collection_id, x.name
  FROM pairs p JOIN vn x ON x.collection_id = p.collection_id OR x.collection_id = p.previous_collection_id
  WHERE p.previous_collection_id IS NOT NULL
)
SELECT n.host, n.collection_id, n.previous_collection_id, n.name, o.value AS old_value, w.value AS new_value
FROM names n
LEFT JOIN vn o ON o.collection_id = n.previous_collection_id AND o.name = n.name
LEFT JOIN vn w ON w.collection_id = n.collection_id AND w.name = n.name
WHERE o.value IS DISTINCT FROM w.value
"""


# Text-log records: each line's record start and carried database, from
# window functions over the whole file (a statement of the result; the Spark
# job computes the same per block).
_FILE_EVENTS = r"""
d AS (SELECT DISTINCT collection_id, file_path, line_no, line FROM slow_log_lines),
k AS (
  SELECT *, CASE
    WHEN starts_with(line, '# User@Host: ') THEN 'uh'
    WHEN starts_with(line, '# Time:') THEN 'time'
    WHEN starts_with(line, '# Query_time:') THEN 'qt'
    WHEN starts_with(line, '# administrator command:') THEN 'admin'
    WHEN starts_with(line, '# ') THEN 'hdr'
    WHEN (contains(line, ', Version: ') AND contains(line, 'started with:')) OR starts_with(line, 'Tcp port:')
         OR regexp_matches(line, '^Time\s+Id') THEN 'banner'
    WHEN regexp_matches(line, '(?i)^use\s+(\S+?)\s*;\s*$') THEN 'use'
    WHEN regexp_matches(line, '^SET timestamp=([0-9]+);') THEN 'set'
    ELSE 'text' END AS kind
  FROM d
),
rl AS (
  SELECT *,
    last_value(CASE WHEN kind = 'uh' THEN line_no WHEN kind IN ('time', 'banner') THEN -line_no END IGNORE NULLS)
      OVER w AS rec,
    last_value(CASE WHEN kind = 'use' THEN regexp_extract(line, '(?i)^use\s+(\S+?)\s*;\s*$', 1)
                    WHEN kind = 'hdr' AND regexp_extract(line, '(?:^|\s)Schema: (\S+)', 1) <> ''
                      THEN regexp_extract(line, '(?:^|\s)Schema: (\S+)', 1)
                    WHEN kind = 'banner' THEN '' END IGNORE NULLS) OVER w AS prior_db
  FROM k
  WINDOW w AS (PARTITION BY collection_id, file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r1 AS (
  SELECT collection_id, file_path, rec AS line_no, count(*) AS line_count,
    max(CASE WHEN kind = 'uh' THEN line END) AS uh,
    max(CASE WHEN kind = 'uh' THEN prior_db END) AS pdb,
    arg_min(line, line_no) FILTER (WHERE kind = 'qt') AS qt,
    min(line_no) FILTER (WHERE kind = 'set') AS set_no,
    arg_min(line, line_no) FILTER (WHERE kind = 'set') AS set_line,
    max(line_no) FILTER (WHERE kind IN ('qt', 'hdr', 'use')) AS last_head,
    arg_max(regexp_extract(line, '(?:^|\s)Schema: (\S+)', 1), line_no)
      FILTER (WHERE kind = 'hdr' AND regexp_matches(line, '(?:^|\s)Schema: (\S+)')) AS schema_db
  FROM rl WHERE rec > 0 GROUP BY 1, 2, 3
),
r2 AS (SELECT *, coalesce(set_no, greatest(line_no, coalesce(last_head, line_no))) AS head_end FROM r1),
body AS (
  SELECT r2.collection_id, r2.file_path, r2.line_no,
    string_agg(CASE WHEN l.kind = 'admin' THEN substr(l.line, 3) ELSE l.line END, chr(10) ORDER BY l.line_no)
      FILTER (WHERE l.line_no > r2.head_end) AS stmt,
    count(*) FILTER (WHERE l.line_no > r2.head_end) AS n_stmt,
    arg_max(regexp_extract(l.line, '(?i)^use\s+(\S+?)\s*;\s*$', 1), l.line_no)
      FILTER (WHERE l.kind = 'use' AND l.line_no <= r2.head_end) AS own_use
  FROM r2 JOIN rl l ON l.collection_id = r2.collection_id AND l.file_path = r2.file_path
                   AND l.rec = r2.line_no AND l.kind <> 'uh'
  GROUP BY 1, 2, 3
),
records AS (
  SELECT r2.*, body.stmt, coalesce(body.n_stmt, 0) AS n_stmt, body.own_use
  FROM r2 LEFT JOIN body USING (collection_id, file_path, line_no)
),
file_events AS (
  SELECT collection_id, file_path, line_no,
    CASE WHEN regexp_extract(set_line, '^SET timestamp=([0-9]+);', 1) <> ''
         THEN to_timestamp(CAST(regexp_extract(set_line, '^SET timestamp=([0-9]+);', 1) AS BIGINT)) END AS start_time,
    regexp_extract(uh, '^# User@Host: ([^\[]*)', 1) AS user_name,
    TRY_CAST(regexp_extract(uh, 'Id:\s*([0-9]+)', 1) AS BIGINT) AS thread_id,
    CAST(CAST(NULLIF(regexp_extract(qt, 'Query_time:\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DECIMAL(30, 6)) * 1000000 AS BIGINT) AS query_time_us,
    CAST(CAST(NULLIF(regexp_extract(qt, 'Lock_time:\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DECIMAL(30, 6)) * 1000000 AS BIGINT) AS lock_time_us,
    TRY_CAST(NULLIF(regexp_extract(qt, 'Rows_sent:\s*([0-9]+)', 1), '') AS BIGINT) AS rows_sent,
    TRY_CAST(NULLIF(regexp_extract(qt, 'Rows_examined:\s*([0-9]+)', 1), '') AS BIGINT) AS rows_examined,
    coalesce(own_use, NULLIF(schema_db, ''), NULLIF(pdb, '')) AS db,
    regexp_replace(stmt, ';$', '') AS sql_text
  FROM records WHERE qt IS NOT NULL AND n_stmt > 0
),
table_events AS (
""" + LOAD_SLOW_LOG_TABLE.replace("WITH d AS (SELECT DISTINCT * FROM slow_log_rows)",
                                  "SELECT * FROM (WITH d AS (SELECT DISTINCT * FROM slow_log_rows)") + r""")
),
events AS (
  SELECT collection_id, 'file' AS source, file_path, line_no, start_time, user_name, thread_id, query_time_us,
         lock_time_us, rows_sent, rows_examined, db, sql_text FROM file_events
  UNION ALL
  SELECT collection_id, 'table', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), start_time, user_name, thread_id,
         query_time_us, lock_time_us, rows_sent, rows_examined, db, sql_text FROM table_events
)
"""

PARSE_SLOW_LOG_TEXT = "WITH " + _FILE_EVENTS + """
SELECT * FROM file_events
"""

SLOW_EVENTS_UNIFIED = "WITH " + _FILE_EVENTS + """
SELECT * FROM events
"""

HOURLY_SLOW_LOAD = "WITH " + _FILE_EVENTS + """
SELECT collection_id, to_timestamp(CAST(floor(epoch(start_time) / 3600) * 3600 AS BIGINT)) AS hour,
       count(*) AS queries, CAST(sum(query_time_us) AS BIGINT) AS total_time_us, max(query_time_us) AS max_time_us,
       count(DISTINCT user_name) AS users
FROM events WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

EMPTY_DIGESTS = "WITH " + _FILE_EVENTS + """
SELECT collection_id, 'empty_digest' AS code, 'error' AS severity FROM collections
WHERE status <> 'failed' AND collection_id NOT IN (SELECT collection_id FROM events)
"""

BELOW_THRESHOLD_EVENTS = "WITH " + _FILE_EVENTS + r""",
lqt AS (
  SELECT collection_id,
         regexp_replace(max(variable_value), '^[ \t]+|[ \t]+$', '', 'g') AS v
  FROM server_variables WHERE lower(regexp_replace(variable_name, '[ \t]', '', 'g')) = 'long_query_time' GROUP BY 1
),
t AS (
  SELECT collection_id, CAST(round(CAST(v AS DECIMAL(30, 12)) * 1000000) AS BIGINT) AS threshold_us FROM lqt
  WHERE regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
)
SELECT e.collection_id, t.threshold_us, count(*) AS events,
       count(*) FILTER (WHERE e.query_time_us < t.threshold_us) AS below,
       count(*) FILTER (WHERE e.query_time_us < t.threshold_us) / count(*) AS below_share
FROM events e JOIN t USING (collection_id) GROUP BY 1, 2
"""


OPTIMIZER_SWITCH_REPORT = "WITH " + _SETTINGS + r""",
sw AS (SELECT collection_id, max(CASE WHEN name = 'optimizer_switch' THEN value END) AS raw FROM v GROUP BY 1),
s AS (SELECT * FROM sw WHERE raw IS NOT NULL),
pieces AS (
  SELECT collection_id, unnest(string_split(raw, ',')) AS piece, unnest(range(1, len(string_split(raw, ',')) + 1)) AS i
  FROM s
),
kept AS (
  SELECT collection_id, i,
         regexp_replace(split_part(piece, '=', 1), '^[ \t]+|[ \t]+$', '', 'g') AS name,
         regexp_replace(substr(piece, strpos(piece, '=') + 1), '^[ \t]+|[ \t]+$', '', 'g') AS value
  FROM pieces
  WHERE strpos(piece, '=') > 0 AND regexp_replace(split_part(piece, '=', 1), '^[ \t]+|[ \t]+$', '', 'g') <> ''
)
SELECT collection_id, CAST(0 AS INTEGER) AS position, 'optimizer_switch' AS name, raw AS value FROM s
UNION ALL
SELECT collection_id, CAST(row_number() OVER (PARTITION BY collection_id ORDER BY i) AS INTEGER), name, value FROM kept
"""


def _hundredths_text(h: str) -> str:
    """Exact two-decimal text of an integer count of hundredths."""
    return (f"(CASE WHEN {h} < 0 THEN '-' ELSE '' END || CAST(abs({h}) // 100 AS VARCHAR) || '.' || "
            f"lpad(CAST(abs({h}) % 100 AS VARCHAR), 2, '0'))")


# The metrics in hundredths: the same counters as HEALTH_METRICS, kept as integers.
_METRIC_HUNDREDTHS = HEALTH_METRICS[:HEALTH_METRICS.index("SELECT collection_id,\n  CASE WHEN bp_req")].rstrip() + """,
h AS (
  SELECT collection_id,
    CASE WHEN bp_req = 0 THEN 10000 ELSE sign(bp_req - bp_reads) * ((200 * abs(100 * (bp_req - bp_reads)) + bp_req) // (2 * bp_req)) END AS bufferpool_hit_ratio,
    CASE WHEN k_req = 0 THEN 10000 ELSE sign(k_req - k_reads) * ((200 * abs(100 * (k_req - k_reads)) + k_req) // (2 * k_req)) END AS key_cache_hit_ratio,
    CASE WHEN uptime = 0 THEN 0 ELSE (200 * log_waits + uptime) // (2 * uptime) END AS idb_log_waits_per_sec,
    CASE WHEN uptime = 0 THEN 0 ELSE (200 * smp + uptime) // (2 * uptime) END AS sort_merge_passes_per_sec,
    CASE WHEN tmp_all = 0 THEN 0 ELSE ((200 * tmp_disk + tmp_all) // (2 * tmp_all)) * 100 END AS tmp_tables_on_disk_perc,
    CASE WHEN uptime = 0 THEN 0 ELSE (200 * (sel + qc) + uptime) // (2 * uptime) END AS select_rate,
    CASE WHEN uptime = 0 THEN 0 ELSE (200 * ins + uptime) // (2 * uptime) END AS insert_rate,
    CASE WHEN uptime = 0 THEN 0 ELSE (200 * del + uptime) // (2 * uptime) END AS delete_rate,
    CASE WHEN uptime = 0 THEN 0 ELSE (200 * upd + uptime) // (2 * uptime) END AS update_rate,
    CASE WHEN sel + qc = 0 THEN 0 ELSE ((200 * qc + (sel + qc)) // (2 * (sel + qc))) * 100 END AS qchit_ratio
  FROM r
)"""

_GENERAL_ROWS = (
    ("version", "g.version"), ("innodb_version", "g.innodb_version"),
    *[(m, _hundredths_text(f"h.{m}")) for m in (
        "bufferpool_hit_ratio", "key_cache_hit_ratio", "idb_log_waits_per_sec", "sort_merge_passes_per_sec",
        "tmp_tables_on_disk_perc", "select_rate", "insert_rate", "delete_rate", "update_rate", "qchit_ratio")],
    ("transaction_isolation", "CASE WHEN coalesce(p.major_version = '8.0', false) THEN g.transaction_isolation "
                              "ELSE g.tx_isolation END"),
    ("innodb_stats_on_metadata", "CASE WHEN upper(g.innodb_stats_on_metadata) = 'ON' THEN '1' "
                                 "WHEN upper(g.innodb_stats_on_metadata) = 'OFF' THEN '0' "
                                 "ELSE g.innodb_stats_on_metadata END"),
    *[(n, f"g.{n}") for n in ("query_cache_type", "query_cache_size", "query_cache_limit", "tmp_table_size",
                              "max_heap_table_size", "sort_buffer_size", "join_buffer_size", "max_sort_length")],
)

GENERAL_INFO_REPORT = _METRIC_HUNDREDTHS + """,
vv AS (
  SELECT collection_id, lower(regexp_replace(variable_name, '[ \t]', '', 'g')) AS name, max(variable_value) AS value
  FROM server_variables GROUP BY 1, 2
),
g AS (
  SELECT collection_id, """ + ",\n         ".join(
    f"max(CASE WHEN name = '{n}' THEN value END) AS {n}" for n in (
        "version", "innodb_version", "transaction_isolation", "tx_isolation", "innodb_stats_on_metadata",
        "query_cache_type", "query_cache_size", "query_cache_limit", "tmp_table_size", "max_heap_table_size",
        "sort_buffer_size", "join_buffer_size", "max_sort_length")) + """
  FROM vv GROUP BY 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT g.collection_id, CAST({i + 1} AS INTEGER) AS position, '{name}' AS name, {expr} AS value\n"
    f"FROM g JOIN p USING (collection_id) LEFT JOIN h USING (collection_id)"
    for i, (name, expr) in enumerate(_GENERAL_ROWS))


_METRIC_NAMES = ("bufferpool_hit_ratio", "key_cache_hit_ratio", "idb_log_waits_per_sec", "sort_merge_passes_per_sec",
                 "tmp_tables_on_disk_perc", "select_rate", "insert_rate", "delete_rate", "update_rate", "qchit_ratio")

METRIC_OUTLIERS = "WITH hm AS (" + HEALTH_METRICS + "),\nprof AS (" + SERVER_PROFILE + "),\nlong AS (\n" + \
    "\n  UNION ALL\n".join(f"  SELECT collection_id, '{m}' AS metric, {m} AS value FROM hm" for m in _METRIC_NAMES) + \
    """
),
j AS (SELECT l.*, prof.major_version FROM long l JOIN prof USING (collection_id)),
q AS (
  SELECT major_version, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM j WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT j.collection_id, j.metric, j.major_version, j.value, q.q1, q.q3,
       CASE WHEN j.value < q.q1 - 3 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS direction
FROM j JOIN q ON q.major_version = j.major_version AND q.metric = j.metric
WHERE j.value < q.q1 - 3 * (q.q3 - q.q1) OR j.value > q.q3 + 3 * (q.q3 - q.q1)
"""

SLOW_LOG_QUARANTINE = "WITH " + _FILE_EVENTS + r""",
bad AS (
  SELECT collection_id, file_path, line_no, CASE WHEN qt IS NULL THEN 'no_timing' ELSE 'no_statement' END AS reason,
         CAST(line_count AS BIGINT) AS line_count
  FROM records WHERE qt IS NULL OR n_stmt = 0
),
first_uh AS (SELECT collection_id, file_path, min(line_no) FILTER (WHERE kind = 'uh') AS f FROM k GROUP BY 1, 2),
stray AS (
  SELECT k.collection_id, k.file_path, min(k.line_no) AS line_no, 'stray_text' AS reason, CAST(1 AS BIGINT) AS line_count
  FROM k JOIN first_uh USING (collection_id, file_path)
  WHERE (first_uh.f IS NULL OR k.line_no < first_uh.f) AND k.kind NOT IN ('banner', 'time')
  GROUP BY 1, 2
)
SELECT * FROM bad UNION ALL SELECT * FROM stray
"""


ISSUES_REPORT = f"""
SELECT DISTINCT * FROM (
  SELECT collection_id, 'error' AS severity, 'collection_failed' AS code, CAST(NULL AS VARCHAR) AS detail
  FROM collections WHERE status = 'failed'
  UNION ALL SELECT collection_id, 'error', reason, major_version FROM ({SUPPORTED_SERVERS}) WHERE NOT supported
  UNION ALL SELECT collection_id, severity, 'missing_variable', variable_name FROM ({MISSING_VARIABLES})
  UNION ALL SELECT collection_id, 'error', 'log_missing', NULL FROM ({SLOW_LOG_INVENTORY}) WHERE flag = 'missing'
  UNION ALL SELECT collection_id, 'warning', 'log_large', CAST(size_gib AS VARCHAR)
            FROM ({SLOW_LOG_INVENTORY}) WHERE flag = 'large'
  UNION ALL SELECT collection_id, 'warning', 'slow_log_off', NULL FROM ({SLOW_LOG_SETTINGS}) WHERE log_off_warning
  UNION ALL SELECT collection_id, 'error', 'empty_digest', NULL FROM ({EMPTY_DIGESTS})
  UNION ALL SELECT collection_id, 'warning', 'counter_' || problem, name FROM ({COUNTER_VALIDATION})
  UNION ALL SELECT collection_id, 'warning', 'malformed_record', file_path || ':' || CAST(line_no AS VARCHAR)
            FROM ({SLOW_LOG_QUARANTINE})
)
"""


_ALL_REPORTS = f"""
SELECT collection_id, 'general_info' AS report, position, name, value FROM ({GENERAL_INFO_REPORT})
UNION ALL SELECT collection_id, 'stats_conf', position, name, value FROM ({STATS_CONF_REPORT})
UNION ALL SELECT collection_id, 'optimizer_switch', position, name, value FROM ({OPTIMIZER_SWITCH_REPORT})
"""

SETTINGS_REPORT_JOB = f"""
SELECT * FROM ({_ALL_REPORTS})
WHERE collection_id NOT IN (SELECT collection_id FROM ({ISSUES_REPORT}) WHERE severity = 'error')
"""

WRITE_REPORT_CSV = f"""
SELECT collection_id, report, count(*) AS lines FROM ({_ALL_REPORTS}) GROUP BY 1, 2
"""


# Fingerprints in RE2: the number rule's lookarounds become captured delimiters,
# applied twice (a delimiter consumed by one number can hide only the next one).
_NUMBER = r"'(^|[^a-z0-9_])(0x[0-9a-f]+|[0-9]+(?:\.[0-9]*)?(?:e[+-]?[0-9]+)?)([^a-z0-9_]|\z)', '\1?\3', 'g'"
_CLASSED = _FILE_EVENTS + r""",
fp1 AS (
  SELECT *, regexp_replace(sql_text,
    '(?s)(''(?:[^''\\]|\\.?|'''')*(?:''|\z)|"(?:[^"\\]|\\.?|"")*(?:"|\z)|`[^`]*(?:`|\z))|/\*.*?(?:\*/|\z)|-- [^\n]*|#[^\n]*',
    '\1', 'g') AS s1
  FROM events
),
fp2 AS (
  SELECT *, lower(regexp_replace(s1, '(?s)''(?:[^''\\]|\\.?|'''')*(?:''|\z)|"(?:[^"\\]|\\.?|"")*(?:"|\z)', '?', 'g')) AS s2
  FROM fp1
),
fp3 AS (SELECT *, regexp_replace(regexp_replace(s2, """ + _NUMBER + "), " + _NUMBER + r""") AS s3 FROM fp2),
fp4 AS (
  SELECT *, regexp_replace(regexp_replace(s3, '\(\s*\?(?:\s*,\s*\?)*\s*\)', '(?+)', 'g'),
                           '\(\?\+\)(?:\s*,\s*\(\?\+\))+', '(?+)', 'g') AS s4
  FROM fp3
),
classed AS (
  SELECT * EXCLUDE (s1, s2, s3, s4, fingerprint0), fingerprint0 AS fingerprint,
         upper(substr(md5(fingerprint0), 1, 16)) AS class_id
  FROM (SELECT *, trim(regexp_replace(trim(regexp_replace(s4, '\s+', ' ', 'g')), ';\z', '')) AS fingerprint0 FROM fp4)
)
"""

FINGERPRINT_QUERIES = "WITH " + _CLASSED + """
SELECT collection_id, source, file_path, line_no, start_time, sql_text, fingerprint, class_id FROM classed
"""

_MEASURES = ("query_time_us", "lock_time_us", "rows_sent", "rows_examined")


def _digest(keys: str, extra: str) -> str:
    """Per-class statistics over ``classed`` grouped by ``keys`` (a comma list)."""
    stats = ",\n    ".join(
        f"CAST(sum({m}) AS BIGINT) AS {m}_sum, min({m}) AS {m}_min, max({m}) AS {m}_max, avg({m}) AS {m}_avg"
        for m in _MEASURES)
    ranked = ",\n    ".join(
        f"row_number() OVER (PARTITION BY {keys} ORDER BY {m}) AS rn_{m}, count({m}) OVER (PARTITION BY {keys}) AS n_{m}"
        for m in _MEASURES)
    pcts = ",\n    ".join(
        f"max({m}) FILTER (WHERE {m} IS NOT NULL AND rn_{m} = greatest(1, CAST(ceil(CAST({p} AS DECIMAL(10, 4)) * n_{m}) AS BIGINT))) AS {m}_{name}"
        for m in _MEASURES for name, p in (("median", "0.5"), ("p95", "0.95")))
    cols = ", ".join(f"{m}_sum, {m}_min, {m}_max, {m}_avg, {m}_median, {m}_p95" for m in _MEASURES)
    return f"""
stats AS (
  SELECT {keys}, min(fingerprint) AS fingerprint, count(*) AS query_count, min(start_time) AS first_seen,
    max(start_time) AS last_seen,
    {stats}{extra}
  FROM classed GROUP BY {keys}
),
ranked AS (SELECT *, {ranked} FROM classed),
pct AS (SELECT {keys}, {pcts} FROM ranked GROUP BY {keys}),
digest AS (
  SELECT {keys}, fingerprint, query_count, first_seen, last_seen, {cols}{', ' + extra.split(' AS ')[-1].strip() if extra else ''}
  FROM stats JOIN pct USING ({keys})
)"""


QUERY_DIGEST = "WITH " + _CLASSED + "," + _digest(
    "collection_id, class_id",
    ",\n    coalesce(list_sort(list_distinct(list(db) FILTER (WHERE db IS NOT NULL))), CAST([] AS VARCHAR[])) AS db_list") + """
SELECT collection_id, class_id, fingerprint, query_count, first_seen, last_seen, """ + ", ".join(
    f"{m}_sum, {m}_min, {m}_max, {m}_avg, {m}_median, {m}_p95" for m in _MEASURES) + """,
  query_time_us_sum / sum(query_time_us_sum) OVER (PARTITION BY collection_id) AS time_share,
  CAST(row_number() OVER (PARTITION BY collection_id ORDER BY query_time_us_sum DESC NULLS LAST, class_id) AS INTEGER) AS rank,
  db_list
FROM digest
"""


FLEET_QUERY_DIGEST = "WITH " + _CLASSED + "," + _digest(
    "class_id", ",\n    count(DISTINCT collection_id) AS collections") + """
SELECT collections, class_id, fingerprint, query_count, first_seen, last_seen, """ + ", ".join(
    f"{m}_sum, {m}_min, {m}_max, {m}_avg, {m}_median, {m}_p95" for m in _MEASURES) + """,
  query_time_us_sum / sum(query_time_us_sum) OVER () AS time_share,
  CAST(row_number() OVER (ORDER BY query_time_us_sum DESC NULLS LAST, class_id) AS INTEGER) AS rank
FROM digest
"""

QUERY_TIME_HISTOGRAM = "WITH " + _CLASSED + """
SELECT collection_id, class_id,
  CASE WHEN query_time_us >= 10000000 THEN '10s+' WHEN query_time_us >= 1000000 THEN '1s'
       WHEN query_time_us >= 100000 THEN '100ms' WHEN query_time_us >= 10000 THEN '10ms'
       WHEN query_time_us >= 1000 THEN '1ms' WHEN query_time_us >= 100 THEN '100us'
       WHEN query_time_us >= 10 THEN '10us' ELSE '1us' END AS bucket,
  count(*) AS events
FROM classed WHERE query_time_us IS NOT NULL GROUP BY 1, 2, 3
"""

LOCK_BOUND_CLASSES = "WITH " + _CLASSED + """,
per AS (SELECT collection_id, class_id, CAST(sum(lock_time_us) AS BIGINT) AS lock_us,
               CAST(sum(query_time_us) AS BIGINT) AS time_us FROM classed GROUP BY 1, 2)
SELECT collection_id, class_id, lock_us, time_us, lock_us / time_us AS lock_share
FROM per WHERE time_us > 0 AND lock_us >= 0.5 * time_us
"""

USER_BREAKDOWN = "WITH " + _CLASSED + """
SELECT collection_id, user_name, count(*) AS queries, CAST(sum(query_time_us) AS BIGINT) AS total_time_us,
       CAST(sum(rows_examined) AS BIGINT) AS rows_examined, count(DISTINCT class_id) AS classes
FROM classed GROUP BY 1, 2
"""

WASTEFUL_SCAN_CLASSES = "WITH " + _CLASSED + """,
per AS (SELECT collection_id, class_id, CAST(sum(rows_examined) AS BIGINT) AS examined,
               CAST(sum(rows_sent) AS BIGINT) AS sent FROM classed GROUP BY 1, 2),
r AS (SELECT *, examined / greatest(coalesce(sent, 0), 1) AS ratio FROM per WHERE examined > 0)
SELECT collection_id, class_id, examined, sent, ratio,
       CAST(row_number() OVER (PARTITION BY collection_id ORDER BY ratio DESC, examined DESC, class_id) AS INTEGER) AS rank
FROM r
"""

CLASS_BY_SERVER = "WITH " + _CLASSED + """
SELECT e.class_id, lower(trim(c.server_host)) AS host, count(*) AS queries,
       CAST(sum(e.query_time_us) AS BIGINT) AS total_time_us, max(e.query_time_us) AS max_time_us,
       count(DISTINCT e.collection_id) AS collections
FROM classed e JOIN collections c USING (collection_id) GROUP BY 1, 2
"""

TOP_QUERY_CLASSES = "WITH " + _CLASSED + """,
per AS (
  SELECT e.class_id, min(e.fingerprint) AS fingerprint, CAST(sum(e.query_time_us) AS BIGINT) AS total_time_us,
         count(*) AS queries, count(DISTINCT lower(trim(c.server_host))) AS servers
  FROM classed e LEFT JOIN collections c USING (collection_id) GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_time_us DESC NULLS LAST, class_id) AS rn,
         total_time_us / sum(total_time_us) OVER () AS share
  FROM per
)
SELECT CAST(rn AS INTEGER) AS rank, class_id, fingerprint, total_time_us, queries, servers, share
FROM ranked WHERE rn <= 20
"""

APPROX_HEAVY_CLASSES = "WITH " + _CLASSED + """,
per AS (SELECT class_id, count(*) AS count_est FROM classed GROUP BY 1),
total AS (SELECT count(*) AS n FROM classed)
SELECT class_id, count_est, count_est / n AS share_est FROM per, total WHERE count_est >= 0.01 * n
"""

CLASS_DAILY_TREND = "WITH " + _CLASSED + """,
daily AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(start_time) / 86400) AS INTEGER) AS day
      FROM classed WHERE start_time IS NOT NULL),
dr AS (SELECT *, row_number() OVER (PARTITION BY class_id, day ORDER BY query_time_us) AS rn,
             count(query_time_us) OVER (PARTITION BY class_id, day) AS n FROM daily)
SELECT class_id, day, count(*) AS queries, CAST(sum(query_time_us) AS BIGINT) AS total_time_us,
       max(query_time_us) FILTER (WHERE query_time_us IS NOT NULL
                                 AND rn = greatest(1, CAST(ceil(CAST(0.95 AS DECIMAL(10, 4)) * n) AS BIGINT))) AS p95_time_us
FROM dr GROUP BY 1, 2
"""

EXPLAIN_WORKLIST = "WITH " + _CLASSED + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY collection_id, class_id
                               ORDER BY query_time_us DESC NULLS LAST, start_time NULLS LAST, sql_text,
                                        source, file_path NULLS FIRST, line_no NULLS FIRST) AS rn
  FROM classed
)
SELECT collection_id, class_id, sql_text, db, query_time_us FROM r WHERE rn = 1
"""

APPROX_CLASS_PERCENTILES = "WITH " + _CLASSED + """,
r AS (SELECT collection_id, class_id, query_time_us AS v,
             row_number() OVER (PARTITION BY collection_id, class_id ORDER BY query_time_us) AS rn,
             count(*) OVER (PARTITION BY collection_id, class_id) AS n
      FROM classed WHERE query_time_us IS NOT NULL)
SELECT collection_id, class_id, max(n) AS n, """ + ", ".join(
    f"max(v) FILTER (WHERE rn = greatest(1, CAST(ceil(CAST({p} AS DECIMAL(10, 4)) * n) AS BIGINT))) AS {name}"
    for name, p in (("p50", "0.5"), ("p95", "0.95"), ("p99", "0.99"))) + """
FROM r GROUP BY 1, 2
"""


_PAIRS = """,
hc AS (SELECT collection_id, lower(trim(server_host)) AS host, collected_at FROM collections
       WHERE collection_id IN (SELECT collection_id FROM classed)),
pairs AS (SELECT host, collection_id,
                 lag(collection_id) OVER (PARTITION BY host ORDER BY collected_at, collection_id) AS previous_collection_id
          FROM hc)
"""

NEW_QUERY_CLASSES = "WITH " + _CLASSED + _PAIRS + """,
per AS (SELECT collection_id, class_id, count(*) AS queries FROM classed GROUP BY 1, 2)
SELECT p.host, p.collection_id, p.previous_collection_id, per.class_id, per.queries
FROM pairs p JOIN per USING (collection_id)
WHERE p.previous_collection_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM per q WHERE q.collection_id = p.previous_collection_id AND q.class_id = per.class_id)
"""

REGRESSED_QUERY_CLASSES = "WITH " + _CLASSED + _PAIRS + """,
pr AS (SELECT collection_id, class_id, query_time_us AS v,
              row_number() OVER (PARTITION BY collection_id, class_id ORDER BY query_time_us) AS rn,
              count(*) OVER (PARTITION BY collection_id, class_id) AS n
       FROM classed WHERE query_time_us IS NOT NULL),
p95 AS (SELECT collection_id, class_id,
               max(v) FILTER (WHERE rn = greatest(1, CAST(ceil(CAST(0.95 AS DECIMAL(10, 4)) * n) AS BIGINT))) AS p95
        FROM pr GROUP BY 1, 2)
SELECT p.host, p.collection_id, p.previous_collection_id, nw.class_id, od.p95 AS old_p95, nw.p95 AS new_p95,
       nw.p95 / od.p95 AS ratio
FROM pairs p JOIN p95 nw ON nw.collection_id = p.collection_id
JOIN p95 od ON od.collection_id = p.previous_collection_id AND od.class_id = nw.class_id
WHERE od.p95 > 0 AND nw.p95 >= 2 * od.p95
"""

COLLECTION_SUMMARY = "WITH " + _CLASSED + f""",
per_class AS (SELECT collection_id, class_id, count(*) AS n, sum(query_time_us) AS t FROM classed GROUP BY 1, 2),
per_coll AS (SELECT collection_id, CAST(sum(n) AS BIGINT) AS events, count(*) AS classes FROM per_class GROUP BY 1),
top AS (SELECT collection_id, class_id AS top_class_id FROM (
          SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY t DESC NULLS LAST, class_id) AS rn
          FROM per_class) WHERE rn = 1),
sup AS ({SUPPORTED_SERVERS}),
inv AS ({SLOW_LOG_INVENTORY}),
errs AS (
  SELECT collection_id, count(*) AS errors FROM (
    SELECT collection_id FROM sup WHERE NOT supported
    UNION ALL SELECT collection_id FROM ({MISSING_VARIABLES}) WHERE severity = 'error'
    UNION ALL SELECT collection_id FROM ({EMPTY_DIGESTS})
  ) GROUP BY 1
)
SELECT c.collection_id, lower(trim(c.server_host)) AS host, c.status, sup.major_version, sup.supported,
       inv.flag AS log_flag, coalesce(per_coll.events, 0) AS events, coalesce(per_coll.classes, 0) AS classes,
       top.top_class_id, coalesce(errs.errors, 0) AS errors
FROM collections c LEFT JOIN sup USING (collection_id) LEFT JOIN inv USING (collection_id)
LEFT JOIN per_coll USING (collection_id) LEFT JOIN top USING (collection_id) LEFT JOIN errs USING (collection_id)
"""

APPROX_DISTINCT_CLASSES = "WITH " + _CLASSED + """
SELECT lower(trim(c.server_host)) AS host, CAST(count(DISTINCT e.class_id) AS DOUBLE) AS classes_est,
       CAST(count(DISTINCT e.user_name) AS DOUBLE) AS users_est
FROM classed e JOIN collections c USING (collection_id) WHERE c.server_host IS NOT NULL GROUP BY 1
"""

STREAMING_CLASS_TOTALS = "WITH " + _CLASSED + """
SELECT collection_id, class_id, count(*) AS queries, CAST(sum(query_time_us) AS BIGINT) AS total_time_us,
       max(query_time_us) AS max_time_us, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM classed WHERE source = 'table' GROUP BY 1, 2
"""

STREAMING_WINDOW_LOAD = "WITH " + _FILE_EVENTS + """
SELECT collection_id, to_timestamp(CAST(floor(epoch(start_time) / 300) * 300 AS BIGINT)) AS window_start,
       to_timestamp(CAST(floor(epoch(start_time) / 300) * 300 + 300 AS BIGINT)) AS window_end,
       count(*) AS queries, CAST(sum(query_time_us) AS BIGINT) AS total_time_us
FROM table_events WHERE start_time IS NOT NULL GROUP BY 1, 2, 3
"""

STREAMING_FIRST_SEEN_CLASSES = "WITH " + _CLASSED + """,
hv AS (SELECT lower(trim(c.server_host)) AS host, e.class_id, e.start_time, e.collection_id
       FROM classed e JOIN collections c USING (collection_id) WHERE e.start_time IS NOT NULL),
fr AS (SELECT *, row_number() OVER (PARTITION BY host, class_id ORDER BY start_time, collection_id) AS rn FROM hv)
SELECT host, class_id, start_time AS first_seen, collection_id AS first_collection_id FROM fr WHERE rn = 1
"""


_TNAME = r"(?:`[^`]*`|[a-z0-9_$]+)"
_TQUAL = _TNAME + r"(?:\." + _TNAME + ")?"
_TITEM = _TQUAL + r"(?:\s+(?:as\s+)?" + _TNAME + ")?"
# Table identifiers per class, then qualified with the dbs of its events.
_TABLES = _CLASSED + r""",
fps AS (SELECT DISTINCT class_id, fingerprint FROM classed),
named AS (
  SELECT class_id, list_distinct(list_filter(
      regexp_extract_all(fingerprint, '(?:^|[^a-z0-9_$])(?:from|join|into)\s+(""" + _TQUAL + r""")', 1)
      || regexp_extract_all(fingerprint, '^update\s+(""" + _TQUAL + r""")', 1)
      || flatten(list_transform(
           regexp_extract_all(fingerprint, '(?:^|[^a-z0-9_$])from\s+(""" + _TITEM + r"""(?:\s*,\s*""" + _TITEM + r""")+)', 1),
           lambda l: list_transform(string_split_regex(l, '\s*,\s*'), lambda it: regexp_extract(it, '^(""" + _TQUAL + r""")', 1)))),
      lambda x: x <> '')) AS names
  FROM fps
),
parts AS (
  SELECT class_id, string_split(replace(n, '`', ''), '.') AS p FROM (SELECT class_id, unnest(names) AS n FROM named)
),
qualified AS (SELECT class_id, '`' || p[1] || '`.`' || p[2] || '`' AS table_name FROM parts WHERE len(p) = 2),
bare AS (SELECT class_id, p[1] AS t FROM parts WHERE len(p) = 1)
"""

TABLE_REFERENCES = "WITH " + _TABLES + """,
cdb AS (SELECT DISTINCT collection_id, class_id, db FROM classed WHERE db IS NOT NULL),
cc AS (SELECT DISTINCT collection_id, class_id FROM classed),
refs AS (
  SELECT cc.collection_id, q.table_name FROM cc JOIN qualified q USING (class_id)
  UNION SELECT cdb.collection_id, '`' || cdb.db || '`.`' || b.t || '`' FROM cdb JOIN bare b USING (class_id)
)
SELECT DISTINCT collection_id, table_name, 'SHOW CREATE TABLE ' || table_name || '\\G' AS command FROM refs
"""

SCHEMA_INFO = "WITH " + TABLE_REFERENCES[len("WITH "):].replace(
    "SELECT DISTINCT collection_id, table_name, 'SHOW CREATE TABLE '",
    ",\ntr AS (SELECT DISTINCT collection_id, table_name, 'SHOW CREATE TABLE '", 1).rstrip() + r"""),
defs AS (SELECT collection_id, table_name, min(ddl) AS ddl FROM table_definitions GROUP BY 1, 2),
meta AS (SELECT collection_id, max(variable_value) AS m FROM server_variables
         WHERE lower(regexp_replace(variable_name, '[ \t]', '', 'g')) = 'innodb_stats_on_metadata' GROUP BY 1)
SELECT tr.collection_id, tr.table_name, defs.ddl, coalesce(upper(meta.m) IN ('1', 'ON'), false) AS defer_advised
FROM tr LEFT JOIN defs USING (collection_id, table_name) LEFT JOIN meta USING (collection_id)
"""

MISSING_TABLE_DEFINITIONS = "WITH " + TABLE_REFERENCES[len("WITH "):].replace(
    "SELECT DISTINCT collection_id, table_name, 'SHOW CREATE TABLE '",
    ",\ntr AS (SELECT DISTINCT collection_id, table_name, 'SHOW CREATE TABLE '", 1).rstrip() + r"""),
defined AS (SELECT DISTINCT collection_id, table_name FROM table_definitions)
SELECT collection_id, table_name, 'no_definition' AS kind FROM tr
WHERE collection_id IN (SELECT collection_id FROM defined)
  AND (collection_id, table_name) NOT IN (SELECT collection_id, table_name FROM defined)
UNION ALL
SELECT collection_id, table_name, 'unused_definition' FROM defined
WHERE (collection_id, table_name) NOT IN (SELECT collection_id, table_name FROM tr)
"""

HOT_TABLES = "WITH " + _TABLES + """,
ev AS (SELECT collection_id, class_id, db, query_time_us, row_number() OVER () AS eid FROM classed),
et AS (
  SELECT ev.eid, ev.collection_id, ev.query_time_us, q.table_name FROM ev JOIN qualified q USING (class_id)
  UNION SELECT ev.eid, ev.collection_id, ev.query_time_us, '`' || ev.db || '`.`' || b.t || '`'
        FROM ev JOIN bare b USING (class_id) WHERE ev.db IS NOT NULL
)
SELECT table_name, count(*) AS queries, CAST(sum(query_time_us) AS BIGINT) AS total_time_us,
       count(DISTINCT collection_id) AS collections
FROM et GROUP BY 1
"""

STREAMING_LOG_INGEST = PARSE_SLOW_LOG_TEXT

WRITE_DIGEST_JSON = "WITH " + _CLASSED + """
SELECT collection_id, count(DISTINCT class_id) AS classes, count(*) AS total_queries FROM classed GROUP BY 1
"""

SLOW_LOG_DIGEST_JOB = f"""
SELECT collection_id, class_id, fingerprint, query_count, first_seen, last_seen, query_time_us_sum,
       query_time_us_p95, time_share, rank
FROM ({QUERY_DIGEST})
WHERE collection_id NOT IN (SELECT collection_id FROM ({ISSUES_REPORT}) WHERE severity = 'error')
"""

# The fingerprint chain again, over the statements on the plans' 'Query:' lines.
_PLAN_CLASSED = (
    _CLASSED[len(_FILE_EVENTS):].lstrip(",\n")
    .replace("fp1", "pfp1").replace("fp2", "pfp2").replace("fp3", "pfp3").replace("fp4", "pfp4")
    .replace("FROM events", "FROM pq").replace("classed AS (", "pclassed AS (", 1)
)
# Full-scan table spans per plan file (as in FULL_SCAN_PLAN_TABLES, file kept).
_SPANS = r"""
pd AS (SELECT DISTINCT collection_id, file_name, line_no, line FROM plan_lines),
psp AS (
  SELECT *, max(CASE WHEN regexp_matches(line, '"table_name":\s*"([^"]*)"') THEN line_no END)
              OVER (PARTITION BY collection_id, file_name ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span
  FROM pd
),
ptn AS (
  SELECT collection_id, file_name, line_no AS span, regexp_extract(line, '"table_name":\s*"([^"]*)"', 1) AS table_name
  FROM pd WHERE regexp_matches(line, '"table_name":\s*"([^"]*)"')
),
pg AS (
  SELECT collection_id, file_name, span, bool_or(contains(line, '"access_type": "ALL"')) AS full_scan,
         max(TRY_CAST(CASE WHEN regexp_matches(line, '"rows_examined_per_scan":\s*([0-9]+)')
                      THEN regexp_extract(line, '"rows_examined_per_scan":\s*([0-9]+)', 1) END AS BIGINT)) AS n
  FROM psp WHERE span IS NOT NULL GROUP BY 1, 2, 3
),
fs AS (SELECT pg.collection_id, pg.file_name, ptn.table_name, pg.n FROM pg JOIN ptn USING (collection_id, file_name, span)
       WHERE pg.full_scan)"""

INDEX_CANDIDATES = "WITH " + _CLASSED + "," + _SPANS + r""",
plan_text AS (SELECT DISTINCT collection_id, file_name, line_no, line FROM plan_lines),
plan_begin AS (
  SELECT collection_id, file_name, min(line_no) AS query_at FROM plan_text WHERE starts_with(line, 'Query: ') GROUP BY 1, 2
),
plan_body AS (
  SELECT collection_id, file_name, min(line_no) AS body_at FROM plan_text JOIN plan_begin USING (collection_id, file_name)
  WHERE line_no > query_at AND trim(line) = '{' GROUP BY 1, 2
),
pq AS (
  SELECT collection_id, file_name, substr(string_agg(line, chr(10) ORDER BY line_no), 8) AS sql_text
  FROM plan_text JOIN plan_begin USING (collection_id, file_name) LEFT JOIN plan_body USING (collection_id, file_name)
  WHERE line_no >= query_at AND (body_at IS NULL OR line_no < body_at) GROUP BY 1, 2
),
""" + _PLAN_CLASSED + r""",
pc AS (SELECT DISTINCT collection_id, file_name, class_id FROM pclassed),
pt AS (
  SELECT fs.collection_id, pc.class_id, fs.table_name, count(DISTINCT fs.file_name) AS plans,
         max(fs.n) AS max_rows_per_scan
  FROM fs JOIN pc USING (collection_id, file_name) GROUP BY 1, 2, 3
),
tm AS (SELECT collection_id, class_id, count(*) AS query_count, CAST(sum(query_time_us) AS BIGINT) AS query_time_us_sum
       FROM classed GROUP BY 1, 2)
SELECT collection_id, class_id, table_name, plans, max_rows_per_scan, query_count, query_time_us_sum,
       row_number() OVER (PARTITION BY collection_id ORDER BY query_time_us_sum DESC NULLS LAST, class_id, table_name)
         AS rank
FROM pt JOIN tm USING (collection_id, class_id)
"""

SERVER_CLASS_HISTORY = "WITH " + _CLASSED + """,
each AS (
  SELECT collection_id, lower(trim(server_host)) AS host, class_id, source, start_time, user_name, thread_id,
         query_time_us, lock_time_us, rows_sent, rows_examined, sql_text, count(*) AS n
  FROM classed JOIN collections USING (collection_id) WHERE start_time IS NOT NULL GROUP BY ALL
),
once AS (SELECT * EXCLUDE (collection_id, n), max(n) AS most, sum(n) AS n FROM each GROUP BY ALL)
SELECT host, CAST(start_time AS DATE) AS day, class_id, CAST(sum(most) AS BIGINT) AS queries,
       CAST(coalesce(sum(most * query_time_us), 0) AS BIGINT) AS query_time_us, CAST(sum(n - most) AS BIGINT) AS repeats
FROM once GROUP BY ALL
"""

LOG_DELIVERY_CHECK = """
WITH sizes AS (SELECT collection_id, file_path, max(size_bytes) AS size_bytes FROM log_files GROUP BY ALL),
ends AS (SELECT collection_id, file_path, max(last_line_no) AS last_line_no FROM log_file_ends GROUP BY ALL),
lines AS (SELECT collection_id, file_path, line_no, strlen(any_value(line)) + 1 AS bytes FROM slow_log_lines GROUP BY ALL),
files AS (SELECT collection_id, file_path FROM sizes UNION SELECT collection_id, file_path FROM ends
          UNION SELECT collection_id, file_path FROM lines),
counted AS (
  SELECT collection_id, file_path, count(line_no) AS landed_lines, any_value(last_line_no) AS last_line_no,
         coalesce(any_value(last_line_no), max(line_no), 0)
           - count(line_no) FILTER (last_line_no IS NULL OR line_no <= last_line_no) AS missing_lines,
         CAST(coalesce(sum(bytes), 0) AS BIGINT) AS landed_bytes,
         greatest(any_value(size_bytes) - CAST(coalesce(sum(bytes), 0) AS BIGINT),
                  CASE WHEN any_value(size_bytes) IS NOT NULL THEN 0 END) AS missing_bytes
  FROM files LEFT JOIN sizes USING (collection_id, file_path) LEFT JOIN ends USING (collection_id, file_path)
       LEFT JOIN lines USING (collection_id, file_path)
  GROUP BY ALL
)
SELECT *, CASE WHEN missing_lines > 0 OR missing_bytes > 0 THEN 'incomplete' WHEN last_line_no IS NULL THEN 'open'
               ELSE 'complete' END AS state FROM counted
"""
