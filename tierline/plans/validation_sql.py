"""DuckDB SQL that states what the layer checks return."""

from tierline.plans.applications_sql import with_silver


LAYER_ROW_COUNTS_SQL = with_silver("""
SELECT 'bronze' AS table_name, count(*) AS row_count FROM application_records
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold_service_domain', count(DISTINCT service_domain)
  + max(CASE WHEN service_domain IS NULL THEN 1 ELSE 0 END) FROM silver
UNION ALL SELECT 'gold_state', count(DISTINCT state)
  + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) FROM silver
UNION ALL SELECT 'gold_organization', count(DISTINCT org_name)
  + max(CASE WHEN org_name IS NULL THEN 1 ELSE 0 END) FROM silver
UNION ALL SELECT 'gold_usage_channel', count(DISTINCT usage_channel)
  + max(CASE WHEN usage_channel IS NULL THEN 1 ELSE 0 END) FROM silver
UNION ALL SELECT 'gold_daily_trend', count(DISTINCT CAST(created_on AS DATE)) FROM silver""")


BRONZE_SILVER_RECONCILE_SQL = with_silver("""
SELECT b AS bronze_count, s AS silver_count, b - s AS removed, b - s >= 0 AS passed
FROM (SELECT (SELECT count(*) FROM application_records) AS b, (SELECT count(*) FROM silver) AS s)""")


GOLD_CONSISTENCY_CHECK_SQL = with_silver("""
SELECT summary, observed_total, expected_total, observed_total = expected_total AS passed FROM (
  SELECT 'service_domain' AS summary, count(*) AS observed_total,
         count(*) AS expected_total FROM silver
  UNION ALL SELECT 'state', count(*), count(*) FROM silver
  UNION ALL SELECT 'organization', count(*), count(*) FROM silver
  UNION ALL SELECT 'usage_channel', count(*), count(*) FROM silver
  UNION ALL SELECT 'daily_trend', count(created_on), count(created_on) FROM silver)""")


LAYER_VALIDATION_REPORT_SQL = with_silver("""
, counts AS (
  SELECT 'bronze' AS t, count(*) AS n FROM application_records
  UNION ALL SELECT 'silver', count(*) FROM silver
  UNION ALL SELECT 'gold_service_domain', count(*) FROM (SELECT service_domain FROM silver GROUP BY 1)
  UNION ALL SELECT 'gold_state', count(*) FROM (SELECT state FROM silver GROUP BY 1)
  UNION ALL SELECT 'gold_organization', count(*) FROM (SELECT org_name FROM silver GROUP BY 1)
  UNION ALL SELECT 'gold_usage_channel', count(*) FROM (SELECT usage_channel FROM silver GROUP BY 1)
  UNION ALL SELECT 'gold_daily_trend', count(*) FROM (
    SELECT CAST(created_on AS DATE) FROM silver WHERE created_on IS NOT NULL GROUP BY 1))
, tables AS (SELECT * FROM (VALUES (1, 'bronze'), (2, 'silver'), (3, 'gold_service_domain'),
             (4, 'gold_state'), (5, 'gold_organization'), (6, 'gold_usage_channel'),
             (7, 'gold_daily_trend')) v(i, t))
SELECT CAST(CASE WHEN i <= 2 THEN 2 * i - 1 + k ELSE 2 * i + k END AS INTEGER) AS step,
       CASE k WHEN 0 THEN 'exists' ELSE 'non_empty' END AS check_name, t AS table_name,
       CASE k WHEN 0 THEN 1 ELSE n END AS observed,
       CASE k WHEN 0 THEN true ELSE n > 0 END AS passed
FROM tables JOIN counts USING (t), (VALUES (0), (1)) w(k)
UNION ALL
SELECT 5, 'silver_not_larger', 'silver', b.n - s.n, b.n - s.n >= 0
FROM counts b, counts s WHERE b.t = 'bronze' AND s.t = 'silver'""")
