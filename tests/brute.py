"""Plain-Python restatements of the cleaning rules, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)"
                 r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$")
# The Unicode White_Space characters.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def json_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text_field(doc, key):
    if doc is None:
        return None
    value = doc.get(key)
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def trim_spaces(text):
    return None if text is None else text.strip(" ")


def iso_utc(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    date, time, zone = m.group(1), m.group(2) or "00:00:00", m.group(3) or "Z"
    if "." in time:
        head, frac = time.split(".")
        time = f"{head}.{frac[:6].ljust(6, '0')}"
    zone = "+00:00" if zone == "Z" else zone
    if len(zone) == 3:
        zone += ":00"
    elif ":" not in zone:
        zone = zone[:3] + ":" + zone[3:]
    try:
        parsed = dt.datetime.fromisoformat(f"{date}T{time}{zone}")
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def application_key(row):
    app = json_object(row["application_details"])
    return (trim_spaces(row["api_key_name"]), trim_spaces(row["email"]),
            trim_spaces(text_field(app, "application_name")))


def normalize(text):
    return None if text is None else text.strip(WHITE_SPACE).lower()


def utc_naive(value):
    if value is None:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value
