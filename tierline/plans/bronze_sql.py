"""DuckDB SQL that states what the response guard and schema drift return."""

from tierline.schemas import RECORD_FIELDS

_KNOWN = ", ".join(f"'{f}'" for f in RECORD_FIELDS)

RESPONSE_BATCH_GUARD_SQL = """
SELECT response_id, http_status, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(body) AS INTEGER) END AS record_count
FROM (SELECT *, CASE
        WHEN http_status <> 200 THEN 'http_error'
        WHEN body IS NULL OR body = '' THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(body) = 0 THEN 'empty'
        WHEN list_bool_or(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                         lambda e: json_type(e) <> 'OBJECT'))
          THEN 'non_object_element'
      END AS reason
      FROM api_responses)"""

BRONZE_SCHEMA_DRIFT_SQL = f"""
WITH usable AS (
  SELECT response_id, body FROM ({RESPONSE_BATCH_GUARD_SQL}) g
  JOIN api_responses r USING (response_id) WHERE g.accepted),
records AS (
  SELECT response_id, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec FROM usable),
keys AS (SELECT response_id, unnest(json_keys(rec)) AS field_name FROM records)
SELECT response_id, field_name, CAST(count(*) AS INTEGER) AS record_count
FROM keys WHERE field_name NOT IN ({_KNOWN}) GROUP BY 1, 2"""

BRONZE_LATEST_BATCH_OVERWRITE_SQL = """
SELECT api_key_name, email, org, application_details, created_on, updated_on, hackathon_details,
       parikshan_application, plugin_details, batch_id,
       timezone('UTC', _ingestion_timestamp) AS _ingestion_timestamp
FROM application_records WHERE batch_id = (SELECT max(batch_id) FROM application_records)"""
