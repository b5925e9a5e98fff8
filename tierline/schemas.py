"""Column lists and schemas of the application report layers."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The nine fields of one application record, in the order the report API and
# the exports use.
RECORD_FIELDS = [
    "api_key_name", "email", "org", "application_details", "created_on",
    "updated_on", "hackathon_details", "parikshan_application", "plugin_details",
]

# Bronze (landed) table: the record fields as text plus load bookkeeping.
BRONZE_COLUMNS = RECORD_FIELDS + ["batch_id", "_ingestion_timestamp"]

# Fields of the organization JSON document.
ORG_SCHEMA = StructType([
    StructField("org_type", StringType()),
    StructField("org_name", StringType()),
    StructField("org_website", StringType()),
    StructField("org_address", StringType()),
    StructField("pincode", StringType()),
    StructField("state", StringType()),
    StructField("city", StringType()),
    StructField("industry_type", StringType()),
    StructField("is_startup", BooleanType()),
    StructField("is_dpiit_certified", BooleanType()),
    StructField("is_interested_in_api_integration", BooleanType()),
    StructField("gst", StringType()),
])

# Fields of the application details JSON document.
APPLICATION_SCHEMA = StructType([
    StructField("application_name", StringType()),
    StructField("service_domain", StringType()),
    StructField("usage_channel", StringType()),
    StructField("use_case", StringType()),
])

ORG_FIELDS = [f.name for f in ORG_SCHEMA.fields]
APPLICATION_FIELDS = [f.name for f in APPLICATION_SCHEMA.fields]
ORG_FLAGS = ["is_startup", "is_dpiit_certified", "is_interested_in_api_integration"]

# The application key of silver.
KEY = ["api_key_name", "email", "application_name"]

# Silver: one typed row per application key, in this column order.
SILVER_COLUMNS = (
    ["api_key_name", "email"]
    + APPLICATION_FIELDS
    + ORG_FIELDS
    + ["created_on", "updated_on", "hackathon_details", "parikshan_application",
       "plugin_details", "_ingestion_timestamp"]
)

SILVER_SCHEMA = StructType(
    [StructField("api_key_name", StringType()), StructField("email", StringType())]
    + list(APPLICATION_SCHEMA.fields)
    + list(ORG_SCHEMA.fields)
    + [StructField("created_on", TimestampType()),
       StructField("updated_on", TimestampType()),
       StructField("hackathon_details", StringType()),
       StructField("parikshan_application", StringType()),
       StructField("plugin_details", StringType()),
       StructField("_ingestion_timestamp", TimestampType())]
)

# One record as text fields, used to read JSON arrays of records.
RECORD_TEXT_SCHEMA = StructType([StructField(f, StringType()) for f in RECORD_FIELDS])
RECORD_ARRAY_SCHEMA = ArrayType(RECORD_TEXT_SCHEMA)

# Landed bronze rows keyed by the response they came from.
LANDED_RECORD_SCHEMA = StructType(
    [StructField("response_id", LongType())]
    + list(RECORD_TEXT_SCHEMA.fields)
    + [StructField("_ingestion_timestamp", TimestampType())]
)

# The six trip columns, in table order.
TRIP_COLUMNS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
    "fare_amount", "pickup_zip", "dropoff_zip",
]

# The five gold summaries: stored table name, group key and third measure.
GOLD_TABLES = {
    "service_domain": ("gold_service_domain", "service_domain", "unique_organizations"),
    "state": ("gold_state", "state", "unique_organizations"),
    "organization": ("gold_organization", "org_name", "service_domains_used"),
    "usage_channel": ("gold_usage_channel", "usage_channel", None),
    "daily_trend": ("gold_daily_trend", "application_date", None),
}
