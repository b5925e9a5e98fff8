"""DuckDB SQL that states what silver over time returns."""

from tierline.plans.applications_sql import PARSED_RECORDS_SQL, RAW_FIELDS, SILVER_ROWS_SQL

SILVER_AS_OF_BATCH_SQL = SILVER_ROWS_SQL

SILVER_INCREMENTAL_MERGE_SQL = SILVER_ROWS_SQL


def _silver_up_to(batch_filter: str) -> str:
    """Silver rows of the bronze rows that pass ``batch_filter``."""
    return SILVER_ROWS_SQL.replace("FROM application_records\n)",
                                   f"FROM application_records WHERE {batch_filter}\n)")


GOLD_SNAPSHOT_DIFF_SQL = f"""
WITH batches AS (SELECT DISTINCT batch_id FROM application_records ORDER BY batch_id DESC LIMIT 2),
before AS (SELECT service_domain, count(*) AS n, count(DISTINCT email) AS u
           FROM ({_silver_up_to("batch_id <= (SELECT min(batch_id) FROM batches)")})
           GROUP BY service_domain),
after AS (SELECT service_domain, count(*) AS n, count(DISTINCT email) AS u
          FROM ({_silver_up_to("batch_id <= (SELECT max(batch_id) FROM batches)")})
          GROUP BY service_domain)
SELECT coalesce(b.service_domain, a.service_domain) AS service_domain,
       coalesce(b.n, 0) AS total_before, coalesce(a.n, 0) AS total_after,
       coalesce(b.u, 0) AS users_before, coalesce(a.u, 0) AS users_after,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS delta
FROM before b FULL OUTER JOIN after a ON b.service_domain IS NOT DISTINCT FROM a.service_domain"""


SILVER_CHANGE_HISTORY_SQL = f"""
WITH parsed AS ({PARSED_RECORDS_SQL}),
ordered AS (
  SELECT api_key_name, email, application_name, service_domain, usage_channel, org_name, state,
         _ingestion_timestamp,
         lag(row(service_domain, usage_channel, org_name, state)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM parsed
  WINDOW w AS (PARTITION BY api_key_name, email, application_name
               ORDER BY _ingestion_timestamp, updated_on ASC NULLS FIRST,
                        created_on ASC NULLS FIRST,
                        {', '.join(f'r_{c} DESC NULLS LAST' for c in RAW_FIELDS)})),
starts AS (
  SELECT * FROM ordered
  WHERE rn = 1 OR prev IS DISTINCT FROM row(service_domain, usage_channel, org_name, state))
SELECT api_key_name, email, application_name, service_domain, usage_channel, org_name, state,
       _ingestion_timestamp AS valid_from,
       lead(_ingestion_timestamp) OVER (PARTITION BY api_key_name, email, application_name
                                        ORDER BY rn) AS valid_to,
       lead(_ingestion_timestamp) OVER (PARTITION BY api_key_name, email, application_name
                                        ORDER BY rn) IS NULL AS is_current
FROM starts"""
