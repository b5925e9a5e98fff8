"""DuckDB SQL that states what the bronze and silver audits return."""

from tierline.plans.applications_sql import (APP_TEXT_FIELDS, ORG_FLAG_FIELDS, RAW_FIELDS,
                                             SILVER_COLUMN_LIST, flag_field, iso_timestamp,
                                             object_or_null, text_field, with_silver)


_KEYED_BRONZE = f"""
SELECT *, trim(api_key_name, ' ') AS k_api, trim(email, ' ') AS k_email,
       trim({text_field('a', 'application_name')}, ' ') AS k_app
FROM (SELECT *, {object_or_null('application_details')} AS a FROM application_records)"""


DUPLICATE_KEY_REPORT_SQL = f"""
SELECT k_api AS api_key_name, k_email AS email, k_app AS application_name,
       count(*) AS bronze_rows,
       count(DISTINCT row({', '.join(RAW_FIELDS)})) AS distinct_versions,
       count(DISTINCT batch_id) AS batches
FROM ({_KEYED_BRONZE}) GROUP BY k_api, k_email, k_app HAVING count(*) >= 2"""


INGESTION_BATCH_STATS_SQL = f"""
WITH keyed AS ({_KEYED_BRONZE}),
first_seen AS (SELECT min(batch_id) AS batch_id FROM keyed GROUP BY k_api, k_email, k_app),
new_keys AS (SELECT batch_id, count(*) AS new_keys FROM first_seen GROUP BY batch_id)
SELECT b.batch_id, b.loaded_at, b.rows, b.distinct_keys, coalesce(n.new_keys, 0) AS new_keys
FROM (SELECT batch_id, timezone('UTC', max(_ingestion_timestamp)) AS loaded_at, count(*) AS rows,
             count(DISTINCT row(k_api, k_email, k_app)) AS distinct_keys
      FROM keyed GROUP BY batch_id) b
LEFT JOIN new_keys n USING (batch_id)"""


LATE_RECORD_REPORT_SQL = f"""
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE lateness > 7 * 86400000000) AS late_rows,
       max(lateness) / 3600000000.0 AS max_lateness_hours
FROM (SELECT batch_id, epoch_us(timezone('UTC', _ingestion_timestamp))
             - epoch_us({iso_timestamp('created_on')}) AS lateness
      FROM application_records)
GROUP BY batch_id"""


TIMESTAMP_PARSE_AUDIT_SQL = f"""
SELECT raw_text, {iso_timestamp('raw_text')} AS parsed,
       {iso_timestamp('raw_text')} IS NOT NULL AS parsed_ok, count(*) AS occurrences
FROM (SELECT created_on AS raw_text FROM application_records
      UNION ALL SELECT updated_on FROM application_records)
WHERE raw_text IS NOT NULL GROUP BY raw_text"""


def _is_object(col: str) -> str:
    return f"CASE WHEN json_valid({col}) THEN json_type({col}) = 'OBJECT' ELSE false END"


QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT api_key_name, email, org, application_details, created_on, updated_on, batch_id, reasons
FROM (SELECT *, list_filter([
        CASE WHEN NOT {_is_object('application_details')} THEN 'bad_application' END,
        CASE WHEN {iso_timestamp('created_on')} IS NULL THEN 'bad_created_on' END,
        CASE WHEN NOT {_is_object('org')} THEN 'bad_org' END,
        CASE WHEN coalesce(trim(email, ' '), '') = '' THEN 'missing_email' END],
        lambda x: x IS NOT NULL) AS reasons
      FROM application_records)
WHERE len(reasons) > 0"""


# Unicode White_Space as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"


NEAR_DUPLICATE_KEYS_SQL = f"""
SELECT norm_api_key_name, norm_email, norm_application_name,
       count(DISTINCT row(k_api, k_email, k_app)) AS silver_keys, count(*) AS bronze_rows
FROM (SELECT *,
        lower(regexp_replace(k_api, '^{_WS}+|{_WS}+$', '', 'g')) AS norm_api_key_name,
        lower(regexp_replace(k_email, '^{_WS}+|{_WS}+$', '', 'g')) AS norm_email,
        lower(regexp_replace(k_app, '^{_WS}+|{_WS}+$', '', 'g')) AS norm_application_name
      FROM ({_KEYED_BRONZE}))
GROUP BY 1, 2, 3 HAVING count(DISTINCT row(k_api, k_email, k_app)) >= 2"""


_NOT_TEXT = ["is_startup", "is_dpiit_certified", "is_interested_in_api_integration",
             "created_on", "updated_on", "_ingestion_timestamp"]


COLUMN_NULL_PROFILE_SQL = with_silver(f"""
, as_text AS (SELECT {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in SILVER_COLUMN_LIST.split(', '))}
              FROM silver)
, long AS (SELECT column_name, value FROM as_text UNPIVOT INCLUDE NULLS
              (value FOR column_name IN ({SILVER_COLUMN_LIST})))
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN column_name IN ({', '.join(repr(c) for c in _NOT_TEXT)}) THEN NULL
            ELSE count(*) FILTER (WHERE regexp_full_match(value, ' *')) END AS blank_count
FROM long GROUP BY column_name""")


PARSE_ORG_FIELDS_SQL = f"""
SELECT org, {', '.join(
    f"{flag_field('o', f)} AS {f}" if f in ORG_FLAG_FIELDS else f"{text_field('o', f)} AS {f}"
    for f in ["org_type", "org_name", "org_website", "org_address", "pincode", "state", "city",
              "industry_type", "is_startup", "is_dpiit_certified",
              "is_interested_in_api_integration", "gst"])}
FROM (SELECT org, {object_or_null('org')} AS o
      FROM (SELECT DISTINCT org FROM application_records WHERE org IS NOT NULL))"""


PARSE_APPLICATION_FIELDS_SQL = f"""
SELECT application_details, {', '.join(f"{text_field('a', f)} AS {f}" for f in APP_TEXT_FIELDS)}
FROM (SELECT application_details, {object_or_null('application_details')} AS a
      FROM (SELECT DISTINCT application_details FROM application_records
            WHERE application_details IS NOT NULL))"""
