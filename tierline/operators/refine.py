"""Bronze-to-silver refinement: parse, flatten, trim, type, deduplicate.

Each step is a ``DataFrame -> DataFrame`` function so jobs chain them with
``df.transform``. The expensive parts are the JSON parsing and one shuffle on
the application key; the survivor pick runs as a ``row_number`` window,
which Spark pre-limits to one row per key on the map side
(``WindowGroupLimit``), so a key that repeats millions of times ships only
one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.json_text import parse_json_object
from tierline.functions.text import trim_spaces
from tierline.functions.timestamps import parse_iso_timestamp, strict_timestamp
from tierline.operators.frames import dedup
from tierline.schemas import (APPLICATION_FIELDS, APPLICATION_SCHEMA, KEY,
                              ORG_FIELDS, ORG_SCHEMA, RECORD_FIELDS,
                              SILVER_COLUMNS)

# Raw copies of the record fields are kept under this prefix until the
# survivor is chosen, because the tie-break compares untrimmed raw text.
RAW = "_raw_"
TRIMMED = ["api_key_name", "email", "application_name", "org_name"]


def parse_records(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and clean every bronze row into silver columns (no dedup yet).

    * ``org`` and ``application_details`` become their typed fields; bad or
      non-object documents give null fields and keep the row.
    * ``api_key_name``, ``email``, ``application_name`` and ``org_name`` lose
      U+0020 spaces at both ends; nothing else is trimmed or case-folded.
    * ``created_on`` and ``updated_on`` become UTC instants from ISO-8601 text,
      null otherwise (``strict=True`` raises instead).

    The raw record fields stay available as ``_raw_<field>`` columns.
    """
    created = parse_iso_timestamp(F.col("created_on"))
    updated = parse_iso_timestamp(F.col("updated_on"))
    if strict:
        created = strict_timestamp(F.col("created_on"), created)
        updated = strict_timestamp(F.col("updated_on"), updated)

    extra = [c for c in ("batch_id",) if c in bronze.columns]
    raw = [F.col(f).alias(RAW + f) for f in RECORD_FIELDS]
    # Each document is parsed once into a struct column; the fields are read
    # from it in the next projection (Spark keeps the two projections apart
    # because the struct is used many times), so a row costs one JSON parse
    # per document rather than one per field.
    docs = bronze.select(
        *raw, *[F.col(c) for c in extra], F.col("_ingestion_timestamp"),
        parse_json_object(F.col("org"), ORG_SCHEMA).alias("_org"),
        parse_json_object(F.col("application_details"), APPLICATION_SCHEMA).alias("_app"),
        created.alias("_created"), updated.alias("_updated"))

    fields: dict[str, Column] = {
        "api_key_name": F.col(RAW + "api_key_name"),
        "email": F.col(RAW + "email"),
    }
    fields.update({f: F.col("_app")[f] for f in APPLICATION_FIELDS})
    fields.update({f: F.col("_org")[f] for f in ORG_FIELDS})
    fields.update({
        "created_on": F.col("_created"),
        "updated_on": F.col("_updated"),
        "hackathon_details": F.col(RAW + "hackathon_details"),
        "parikshan_application": F.col(RAW + "parikshan_application"),
        "plugin_details": F.col(RAW + "plugin_details"),
        "_ingestion_timestamp": F.col("_ingestion_timestamp"),
    })
    for name in TRIMMED:
        fields[name] = trim_spaces(fields[name])
    return docs.select(*[fields[c].alias(c) for c in SILVER_COLUMNS],
                       *[F.col(c) for c in extra], *[F.col(RAW + f) for f in RECORD_FIELDS])


def survivor_order(prefer: list[str] | None = None) -> list[Column]:
    """Order that puts the surviving version of a key first.

    Latest ``updated_on``, then latest ``created_on`` (missing times lose),
    then the latest load, then the smallest raw record text field by field
    (code point order, nulls first), which makes the pick deterministic.
    ``prefer`` names columns whose smallest values win before raw text counts.
    """
    return ([F.col("updated_on").desc_nulls_last(),
             F.col("created_on").desc_nulls_last(),
             F.col("_ingestion_timestamp").desc_nulls_last()]
            + [F.col(c).asc_nulls_first() for c in prefer or []]
            + [F.col(RAW + f).asc_nulls_first() for f in RECORD_FIELDS])


def keep_survivors(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one row per key (nulls equal), the first in ``survivor_order``."""
    return dedup(parsed, keys or KEY, order_by=survivor_order())


def refine(bronze: DataFrame, strict: bool = False, prefer: list[str] | None = None) -> DataFrame:
    """Silver rows: one typed, cleaned row per (api_key_name, email,
    application_name), in the 24 silver columns and those in ``prefer`` (see
    ``survivor_order``).

    Only what the key and the survivor rule need is computed before the
    shuffle (the trimmed key, the two timestamps, the raw text); the
    organization document is parsed after deduplication, for survivors only,
    which keeps both the shuffled rows and the parsing work small.
    """
    created = parse_iso_timestamp(F.col("created_on"))
    updated = parse_iso_timestamp(F.col("updated_on"))
    if strict:
        created = strict_timestamp(F.col("created_on"), created)
        updated = strict_timestamp(F.col("updated_on"), updated)
    app = parse_json_object(F.col("application_details"), APPLICATION_SCHEMA)
    keyed = bronze.select(
        *[F.col(f).alias(RAW + f) for f in RECORD_FIELDS], *(prefer or []), F.col("_ingestion_timestamp"),
        app.alias("_app"), created.alias("created_on"), updated.alias("updated_on"))
    keyed = keyed.select(
        "*",
        trim_spaces(F.col(RAW + "api_key_name")).alias("api_key_name"),
        trim_spaces(F.col(RAW + "email")).alias("email"),
        trim_spaces(F.col("_app.application_name")).alias("application_name"))
    survivors = dedup(keyed, KEY, order_by=survivor_order(prefer))
    org = survivors.select("*", parse_json_object(F.col(RAW + "org"), ORG_SCHEMA).alias("_org"))
    fields: dict[str, Column] = {k: F.col(k) for k in KEY}
    fields.update({f: F.col("_app")[f] for f in APPLICATION_FIELDS if f != "application_name"})
    fields.update({f: F.col("_org")[f] for f in ORG_FIELDS})
    fields["org_name"] = trim_spaces(fields["org_name"])
    fields.update({c: F.col(c) for c in ("created_on", "updated_on", "_ingestion_timestamp")})
    fields.update({f: F.col(RAW + f) for f in
                   ("hackathon_details", "parikshan_application", "plugin_details")})
    return org.select(*[fields[c].alias(c) for c in SILVER_COLUMNS], *(prefer or []))


def application_key(bronze: DataFrame) -> DataFrame:
    """Add the cleaned application key to raw bronze rows.

    Only ``application_details`` is parsed (for the name), so this is cheaper
    than ``parse_records`` when only keys are needed.
    """
    app = parse_json_object(F.col("application_details"), APPLICATION_SCHEMA)
    return bronze.withColumns({
        "key_api_key_name": trim_spaces(F.col("api_key_name")),
        "key_email": trim_spaces(F.col("email")),
        "key_application_name": trim_spaces(app["application_name"]),
    })
