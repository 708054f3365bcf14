"""A plain-Python statement of the bronze rules, row by row, for tests.

It parses with the standard ``json`` module and walks dictionaries, so it
shares no code with the Spark jobs it checks.
"""

import json
import math
import re
from datetime import datetime, timedelta

_ABSENT = object()
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_LOCAL_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _reject_constant(name):
    raise ValueError(name)


def parse(raw):
    try:
        return json.loads(raw, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return _ABSENT


def kind(raw):
    v = parse(raw)
    if v is _ABSENT:
        return "invalid"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _get(obj, *path):
    for key in path:
        if isinstance(key, int):
            if not isinstance(obj, list) or len(obj) <= key:
                return _ABSENT
            obj = obj[key]
        else:
            if not isinstance(obj, dict) or key not in obj:
                return _ABSENT
            obj = obj[key]
    return obj


def accepted(raw):
    env = parse(raw)
    if not isinstance(env, dict):
        return False
    checks = [
        ("city_metadata",),
        ("weather_raw_data",),
        ("weather_raw_data", "sys"),
        ("weather_raw_data", "main"),
        ("weather_raw_data", "wind"),
        ("pollution_raw_data",),
        ("pollution_raw_data", "list", 0, "main"),
        ("pollution_raw_data", "list", 0, "components"),
    ]
    for path in checks:
        v = _get(env, *path)
        if v is not _ABSENT and not isinstance(v, dict):
            return False
    for path in (("weather_raw_data", "weather"), ("pollution_raw_data", "list")):
        v = _get(env, *path)
        if v is not _ABSENT and not (isinstance(v, list) and v and isinstance(v[0], dict)):
            return False
    return True


WEATHER = {
    "city": ("city_metadata", "name"),
    "country": ("weather_raw_data", "sys", "country"),
    "temperature_c": ("weather_raw_data", "main", "temp"),
    "feels_like_c": ("weather_raw_data", "main", "feels_like"),
    "humidity_pct": ("weather_raw_data", "main", "humidity"),
    "pressure_hpa": ("weather_raw_data", "main", "pressure"),
    "wind_speed_ms": ("weather_raw_data", "wind", "speed"),
    "weather_desc": ("weather_raw_data", "weather", 0, "description"),
}
_P0 = ("pollution_raw_data", "list", 0)
POLLUTION = {
    "aqi": _P0 + ("main", "aqi"),
    "co_level": _P0 + ("components", "co"),
    "no2_level": _P0 + ("components", "no2"),
    "o3_level": _P0 + ("components", "o3"),
    "pm2_5_level": _P0 + ("components", "pm2_5"),
    "pm10_level": _P0 + ("components", "pm10"),
}


def leaf(env, path):
    """The raw JSON leaf (None for absent or null)."""
    v = _get(env, *path)
    return None if v is _ABSENT else v


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v)


def to_number(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    else:
        s = v.strip(_SPACE)
        if not _DECIMAL.fullmatch(s):
            return None
        f = float(s)
    return f if math.isfinite(f) else None


def to_int(v):
    f = to_number(v)
    if f is None or f != math.floor(f) or abs(f) > 2147483647:
        return None
    return int(f)


def strip(s):
    return None if s is None else s.strip(_SPACE)


def capitalize(s):
    return None if s is None else s[:1].upper() + s[1:].lower()


def batch_local(batch_id):
    return datetime.strptime(batch_id, "%Y%m%dT%H%M%SZ") - timedelta(hours=3)


def ingestion_text(env):
    v = leaf(env, ("ingestion_timestamp",))
    return v if isinstance(v, str) else None


def parse_local(text):
    if text is None or not _LOCAL_TS.fullmatch(text):
        return None
    try:
        return datetime.fromisoformat(text.replace(" ", "T"))
    except ValueError:
        return None


def flatten(record_seq, batch_id, raw):
    env = parse(raw)
    row = {"record_seq": record_seq, "batch_id": batch_id}
    for name, path in {**WEATHER, **POLLUTION}.items():
        row[name] = leaf(env, path)
    stamp = parse_local(ingestion_text(env))
    row["from_fallback"] = stamp is None
    row["processed_timestamp"] = stamp if stamp is not None else batch_local(batch_id)
    return row


def typed(row):
    out = dict(row)
    for m in ["temperature_c", "feels_like_c", "humidity_pct", "pressure_hpa", "wind_speed_ms",
              "co_level", "no2_level", "o3_level", "pm2_5_level", "pm10_level"]:
        out[m] = to_number(row[m])
    out["aqi"] = to_int(row["aqi"])
    out["city"] = strip(as_text(row["city"]))
    country = as_text(row["country"])
    out["country"] = strip("Unknown" if country is None else country)
    out["weather_desc"] = capitalize(strip(as_text(row["weather_desc"])))
    return out


def silver(bronze_rows):
    """bronze_rows: (record_seq, batch_id, raw) -> cleaned rows (dicts),
    plus per-batch fate counts."""
    typed_rows = [typed(flatten(s, b, r)) for s, b, r in bronze_rows if accepted(r)]
    first = {}
    for row in sorted(typed_rows, key=lambda r: r["record_seq"]):
        first.setdefault((row["batch_id"], row["city"], row["processed_timestamp"]), row)
    kept = [r for r in first.values() if r["temperature_c"] is not None and -90 < r["temperature_c"] < 60]
    return typed_rows, list(first.values()), kept
