"""DuckDB SQL that states what the application report queries return.

The tests run these statements over the same parquet tables (registered as
views under their table names) and compare them with the Spark results. They
are written independently of the Spark code: JSON is read with DuckDB's JSON
functions and the survivor is picked with a window over the raw rows.
"""

_ORG_TEXT = ["org_type", "org_name", "org_website", "org_address", "pincode", "state",
             "city", "industry_type", "gst"]
ORG_FLAG_FIELDS = ["is_startup", "is_dpiit_certified", "is_interested_in_api_integration"]
APP_TEXT_FIELDS = ["application_name", "service_domain", "usage_channel", "use_case"]

# ISO-8601 date or date-time with seconds, optional fraction and offset.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}(?::?\d{2})?)?)?$"


def text_field(doc: str, field: str) -> str:
    path = f"'$.\"{field}\"'"
    return (f"CASE json_type({doc}, {path}) WHEN 'VARCHAR' THEN {doc}->>{path} "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, {path}) AS VARCHAR) END")


def flag_field(doc: str, field: str) -> str:
    path = f"'$.\"{field}\"'"
    return f"CASE WHEN json_type({doc}, {path}) = 'BOOLEAN' THEN CAST({doc}->>{path} AS BOOLEAN) END"


def iso_timestamp(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_ISO}') THEN timezone('UTC', TRY_CAST("
            f"regexp_extract({col}, '{_ISO}', 1) || 'T' || "
            f"coalesce(nullif(regexp_extract({col}, '{_ISO}', 2), ''), '00:00:00') || "
            f"coalesce(nullif(regexp_extract({col}, '{_ISO}', 3), ''), 'Z') AS TIMESTAMPTZ)) END")


def object_or_null(col: str) -> str:
    return f"CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN {col} END"


RAW_FIELDS = ["api_key_name", "email", "org", "application_details", "created_on", "updated_on",
        "hackathon_details", "parikshan_application", "plugin_details"]

PARSED_RECORDS_SQL = f"""
SELECT
  trim(api_key_name, ' ') AS api_key_name,
  trim(email, ' ') AS email,
  trim({text_field('a', 'application_name')}, ' ') AS application_name,
  {text_field('a', 'service_domain')} AS service_domain,
  {text_field('a', 'usage_channel')} AS usage_channel,
  {text_field('a', 'use_case')} AS use_case,
  {text_field('o', 'org_type')} AS org_type,
  trim({text_field('o', 'org_name')}, ' ') AS org_name,
  {', '.join(f"{text_field('o', f)} AS {f}" for f in _ORG_TEXT if f not in ('org_type', 'org_name', 'gst'))},
  {', '.join(f"{flag_field('o', f)} AS {f}" for f in ORG_FLAG_FIELDS)},
  {text_field('o', 'gst')} AS gst,
  {iso_timestamp('created_on_raw')} AS created_on,
  {iso_timestamp('updated_on_raw')} AS updated_on,
  hackathon_details, parikshan_application, plugin_details,
  timezone('UTC', _ingestion_timestamp) AS _ingestion_timestamp,
  batch_id,
  {', '.join(f'r_{c}' for c in RAW_FIELDS)}
FROM (
  SELECT *, {object_or_null('org')} AS o, {object_or_null('application_details')} AS a,
         created_on AS created_on_raw, updated_on AS updated_on_raw,
         {', '.join(f'{c} AS r_{c}' for c in RAW_FIELDS)}
  FROM application_records
)
"""

SILVER_COLUMN_LIST = (
    "api_key_name, email, application_name, service_domain, usage_channel, use_case, "
    "org_type, org_name, org_website, org_address, pincode, state, city, industry_type, "
    "is_startup, is_dpiit_certified, is_interested_in_api_integration, gst, created_on, "
    "updated_on, hackathon_details, parikshan_application, plugin_details, _ingestion_timestamp"
)

# Silver rows: one survivor per cleaned application key.
SILVER_ROWS_SQL = f"""
SELECT {SILVER_COLUMN_LIST} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY api_key_name, email, application_name
    ORDER BY updated_on DESC NULLS LAST, created_on DESC NULLS LAST,
             _ingestion_timestamp DESC NULLS LAST,
             {', '.join(f'r_{c} ASC NULLS FIRST' for c in RAW_FIELDS)}) AS rn
  FROM ({PARSED_RECORDS_SQL})
) WHERE rn = 1
"""


def with_silver(body: str) -> str:
    """Prefix ``body`` with the silver CTE; a body starting with ',' adds CTEs."""
    return f"WITH silver AS ({SILVER_ROWS_SQL})\n{body}"


SERVICE_DOMAIN_SUMMARY_SQL = with_silver("""
SELECT service_domain, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
       count(DISTINCT org_name) AS unique_organizations
FROM silver GROUP BY service_domain""")

STATE_SUMMARY_SQL = with_silver("""
SELECT state, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
       count(DISTINCT org_name) AS unique_organizations
FROM silver GROUP BY state""")

ORGANIZATION_SUMMARY_SQL = with_silver("""
SELECT org_name, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
       count(DISTINCT service_domain) AS service_domains_used
FROM silver GROUP BY org_name""")

USAGE_CHANNEL_SUMMARY_SQL = with_silver("""
SELECT usage_channel, count(*) AS total_applications, count(DISTINCT email) AS unique_users
FROM silver GROUP BY usage_channel""")

DAILY_APPLICATION_TREND_SQL = with_silver("""
SELECT strftime(created_on, '%Y-%m-%d') AS application_date, count(*) AS total_applications,
       count(DISTINCT email) AS unique_users
FROM silver WHERE created_on IS NOT NULL GROUP BY 1""")

DAILY_TREND_KOLKATA_SQL = with_silver("""
SELECT strftime(created_on + INTERVAL 330 MINUTE, '%Y-%m-%d') AS application_date,
       count(*) AS total_applications, count(DISTINCT email) AS unique_users
FROM silver WHERE created_on IS NOT NULL GROUP BY 1""")

MONTHLY_APPLICATION_TREND_SQL = with_silver("""
SELECT strftime(created_on, '%Y-%m') AS application_month, count(*) AS total_applications,
       count(DISTINCT email) AS unique_users, count(DISTINCT org_name) AS unique_organizations
FROM silver WHERE created_on IS NOT NULL GROUP BY 1""")

WEEKLY_APPLICATION_TREND_SQL = with_silver("""
SELECT CAST(date_trunc('week', created_on) AS DATE) AS week_start, count(*) AS total_applications,
       count(DISTINCT email) AS unique_users
FROM silver WHERE created_on IS NOT NULL GROUP BY 1""")

STATE_DOMAIN_MATRIX_SQL = with_silver("""
SELECT state, service_domain, count(*) AS total_applications, count(DISTINCT email) AS unique_users
FROM silver GROUP BY state, service_domain""")

CITY_SUMMARY_SQL = with_silver("""
SELECT state, city, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
       count(DISTINCT org_name) AS unique_organizations
FROM silver GROUP BY state, city""")

ORG_FLAGS_SUMMARY_SQL = with_silver("""
SELECT is_startup, is_dpiit_certified, is_interested_in_api_integration,
       count(*) AS applications, count(DISTINCT org_name) AS organizations
FROM silver GROUP BY ALL""")

INDUSTRY_TYPE_SUMMARY_SQL = with_silver("""
SELECT org_type, industry_type, count(*) AS applications, count(DISTINCT email) AS unique_users,
       count(DISTINCT org_name) AS organizations
FROM silver GROUP BY ALL""")

USER_APPLICATION_HISTORY_SQL = with_silver("""
SELECT email, count(*) AS applications, count(DISTINCT api_key_name) AS api_keys,
       count(DISTINCT org_name) AS organizations, min(created_on) AS first_created,
       max(created_on) AS last_created, max(updated_on) AS last_updated
FROM silver WHERE email IS NOT NULL GROUP BY email""")

API_KEY_REUSE_REPORT_SQL = with_silver("""
SELECT api_key_name, count(DISTINCT email) AS users, count(*) AS applications,
       count(DISTINCT org_name) AS organizations
FROM silver WHERE api_key_name IS NOT NULL GROUP BY api_key_name
HAVING count(DISTINCT email) >= 2""")

APPLICATIONS_PER_USER_DISTRIBUTION_SQL = with_silver("""
SELECT applications, count(*) AS users FROM (
  SELECT email, count(*) AS applications FROM silver WHERE email IS NOT NULL GROUP BY email)
GROUP BY applications""")

TOP_ORGANIZATIONS_SQL = with_silver("""
SELECT CAST(row_number() OVER (ORDER BY total_applications DESC, org_name) AS INTEGER) AS rank,
       org_name, total_applications, unique_users FROM (
  SELECT org_name, count(*) AS total_applications, count(DISTINCT email) AS unique_users
  FROM silver WHERE org_name IS NOT NULL AND org_name <> '' GROUP BY org_name)
ORDER BY total_applications DESC, org_name LIMIT 20""")

UPDATE_LAG_BY_DOMAIN_SQL = with_silver("""
SELECT service_domain, count(*) AS updated_rows,
       avg(epoch_us(updated_on) - epoch_us(created_on)) / 3600000000.0 AS avg_lag_hours,
       max(epoch_us(updated_on) - epoch_us(created_on)) / 3600000000.0 AS max_lag_hours
FROM silver WHERE created_on IS NOT NULL AND updated_on IS NOT NULL GROUP BY service_domain""")

SILVER_REFINE_SQL = SILVER_ROWS_SQL

# --------------------------------------------------------------------------
# trends and breakdowns

EMAIL_DOMAIN_SUMMARY_SQL = with_silver("""
SELECT CASE WHEN email LIKE '%@%' THEN lower(regexp_extract(email, '@([^@]*)$', 1)) END
         AS email_domain,
       count(*) AS applications, count(DISTINCT email) AS unique_users,
       count(DISTINCT org_name) AS organizations
FROM silver GROUP BY 1""")

CHANNEL_SHARE_BY_MONTH_SQL = with_silver("""
SELECT month, usage_channel, applications,
       applications / sum(applications) OVER (PARTITION BY month) AS share
FROM (SELECT strftime(created_on, '%Y-%m') AS month, usage_channel, count(*) AS applications
      FROM silver WHERE created_on IS NOT NULL GROUP BY 1, 2)""")

NEW_USERS_BY_DAY_SQL = with_silver("""
SELECT first_day, new_users,
       sum(new_users) OVER (ORDER BY first_day ROWS UNBOUNDED PRECEDING) AS cumulative_users
FROM (SELECT first_day, count(*) AS new_users FROM (
        SELECT email, min(CAST(created_on AS DATE)) AS first_day FROM silver
        WHERE email IS NOT NULL AND created_on IS NOT NULL GROUP BY email)
      GROUP BY first_day)""")

ROLLING_7DAY_TREND_SQL = with_silver("""
, dated AS (SELECT CAST(created_on AS DATE) AS day, email FROM silver WHERE created_on IS NOT NULL)
, days AS (SELECT day, count(*) AS applications_day FROM dated GROUP BY day)
SELECT d.day, d.applications_day, count(*) AS applications_7d,
       count(DISTINCT x.email) AS unique_users_7d
FROM days d JOIN dated x ON x.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.day, d.applications_day""")

USER_COHORT_RETENTION_SQL = with_silver("""
, active AS (SELECT DISTINCT email, date_trunc('month', created_on) AS month FROM silver
             WHERE email IS NOT NULL AND created_on IS NOT NULL)
, cohorts AS (SELECT email, min(month) AS cohort FROM active GROUP BY email)
, sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
       CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS month_offset,
       count(*) AS active_users, s.cohort_size
FROM active a JOIN cohorts c USING (email) JOIN sizes s USING (cohort)
GROUP BY c.cohort, a.month, s.cohort_size""")

ORG_TOP_DOMAIN_SQL = with_silver("""
, pairs AS (SELECT org_name, service_domain, count(*) AS n FROM silver
            WHERE org_name IS NOT NULL GROUP BY 1, 2)
, best AS (SELECT org_name, service_domain, n, row_number() OVER (
             PARTITION BY org_name ORDER BY n DESC, service_domain) AS r
           FROM pairs WHERE service_domain IS NOT NULL)
SELECT p.org_name, p.org_rows, b.service_domain AS top_service_domain,
       coalesce(b.n, 0) AS domain_rows
FROM (SELECT org_name, sum(n) AS org_rows FROM pairs GROUP BY org_name) p
LEFT JOIN best b ON b.org_name = p.org_name AND b.r = 1""")

ORG_ATTRIBUTE_CONFLICTS_SQL = with_silver("""
SELECT org_name, states, gsts, rows FROM (
  SELECT org_name,
         coalesce(list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)), []) AS states,
         coalesce(list_sort(list(DISTINCT gst) FILTER (WHERE gst IS NOT NULL)), []) AS gsts,
         count(*) AS rows
  FROM silver WHERE org_name IS NOT NULL AND org_name <> '' GROUP BY org_name)
WHERE len(states) > 1 OR len(gsts) > 1""")

# --------------------------------------------------------------------------
# gold publication and layer checks

GOLD_PUBLISH_SQL = with_silver("""
SELECT 'service_domain' AS summary, service_domain AS group_value, count(*) AS total_applications,
       count(DISTINCT email) AS unique_users, count(DISTINCT org_name) AS extra_measure
FROM silver GROUP BY service_domain
UNION ALL
SELECT 'state', state, count(*), count(DISTINCT email), count(DISTINCT org_name)
FROM silver GROUP BY state
UNION ALL
SELECT 'organization', org_name, count(*), count(DISTINCT email), count(DISTINCT service_domain)
FROM silver GROUP BY org_name
UNION ALL
SELECT 'usage_channel', usage_channel, count(*), count(DISTINCT email), NULL
FROM silver GROUP BY usage_channel
UNION ALL
SELECT 'daily_trend', strftime(created_on, '%Y-%m-%d'), count(*), count(DISTINCT email), NULL
FROM silver WHERE created_on IS NOT NULL GROUP BY 2""")


# --------------------------------------------------------------------------
# documents, latest batch, validation report, history


