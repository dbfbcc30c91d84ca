"""A plain-Python ingest, record by record, to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2}))?(Z|[+-]\d{2}:\d{2})?$")
KEYS = {"temperature_c": "temperature_2m", "humidity_percent": "relative_humidity_2m", "wind_speed_kmh": "wind_speed_10m"}


def _reject_constant(name):
    raise ValueError(name)


def _loads(body):
    """JSON with bare NaN allowed but not Infinity."""
    def const(name):
        if name == "NaN":
            return float("nan")
        raise ValueError(name)
    return json.loads(body, parse_constant=const)


def parse_time(s):
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0))
    except ValueError:
        return None
    if zone in (None, "Z"):
        off = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        off = sign * dt.timedelta(hours=hh, minutes=mm)
    return (t - off).replace(tzinfo=dt.timezone.utc)


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def shape_of(rec):
    """(shape, parsed dict or None) of a landed record."""
    if rec["status"] != "ok":
        return "fetch_failed", None
    body = rec["body"]
    if body is None or not body.lstrip().startswith("{"):
        return "malformed", None
    try:
        obj = _loads(body)
    except (ValueError, json.JSONDecodeError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    cur = obj.get("current", None)
    if "current" not in obj or "latitude" not in obj or "longitude" not in obj:
        return "missing_field", None
    if isinstance(cur, dict) and ("time" not in cur or any(k not in cur for k in KEYS.values())):
        return "missing_field", None
    if not isinstance(cur, dict):
        return "malformed", None
    if not _is_number(obj["latitude"]) or not _is_number(obj["longitude"]):
        return "malformed", None
    for k in KEYS.values():
        if cur[k] is not None and not _is_number(cur[k]):
            return "malformed", None
    if not isinstance(cur["time"], str):
        return "malformed", None
    t = parse_time(cur["time"])
    if t is None:
        return "malformed", None
    parsed = {
        "payload_id": rec["payload_id"],
        "location_name": rec["site_name"],
        "country": rec["country"],
        "latitude": float(obj["latitude"]),
        "longitude": float(obj["longitude"]),
        "reading_time": t,
        "fetched_at": rec["fetched_at"],
        "landed_at": rec["landed_at"],
    }
    for col, k in KEYS.items():
        parsed[col] = None if cur[k] is None else float(cur[k])
    return None, parsed


def _blank(name):
    return name is None or name.strip() == "" or all(c.isspace() for c in name)


def errors_of(p, now):
    errs = []
    t, h, w = p["temperature_c"], p["humidity_percent"], p["wind_speed_kmh"]
    if t is not None and (math.isnan(t) or not -60 <= t <= 60):
        errs.append(("temperature", "out_of_range"))
    if h is not None and (math.isnan(h) or not 0 <= h <= 100):
        errs.append(("humidity", "out_of_range"))
    if w is not None:
        if math.isnan(w) or w > 500:
            errs.append(("wind", "too_high"))
        elif w < 0:
            errs.append(("wind", "negative"))
    if p["reading_time"] is not None and p["reading_time"] > now:
        errs.append(("time", "future"))
    if _blank(p["location_name"]):
        errs.append(("name", "blank"))
    return errs


def round_half_away(x, places):
    q = Decimal(1).scaleb(-places)
    return Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP)


def conform(p):
    out = {}
    fits = True
    for col in ("temperature_c", "wind_speed_kmh"):
        v = p[col]
        if v is None:
            out[col] = None
        elif math.isnan(v) or abs(round_half_away(v, 1)) >= 1000:
            out[col] = None
            fits = False
        else:
            out[col] = round_half_away(v, 1)
    h = p["humidity_percent"]
    if h is None:
        out["humidity_percent"] = None
    elif math.isnan(h) or not -(2**31) <= int(round_half_away(h, 0)) < 2**31:
        out["humidity_percent"] = None
        fits = False
    else:
        out["humidity_percent"] = int(round_half_away(h, 0))
    if p["location_name"] is not None and len(p["location_name"]) > 100:
        fits = False
    return out, fits


def _utc(t):
    if t is None:
        return None
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def brute_ingest(payload_rows, location_rows, reading_rows, now):
    """Outcome per payload_id and the inserted rows, computed one record at a time."""
    seen = {}
    for r in payload_rows:
        seen.setdefault(r["payload_id"], r)
    outcome = {}
    accepted = []
    for pid, rec in seen.items():
        rec = dict(rec, fetched_at=_utc(rec["fetched_at"]), landed_at=_utc(rec["landed_at"]))
        shape, p = shape_of(rec)
        if shape:
            outcome[pid] = shape
            continue
        if errors_of(p, now):
            outcome[pid] = "invalid"
            continue
        values, fits = conform(p)
        if not fits:
            outcome[pid] = "unfit"
            continue
        accepted.append({**p, **values})
    by_key = {}
    for a in accepted:
        by_key.setdefault((a["location_name"], a["reading_time"]), []).append(a)
    loc_by_name = {l["name"]: l for l in location_rows}
    stored = {(r["location_id"], _utc(r["reading_time"])) for r in reading_rows}
    inserted = []
    for (name, t), recs in by_key.items():
        recs.sort(key=lambda a: (a["landed_at"], a["payload_id"]))
        win = recs[0]
        for other in recs[1:]:
            outcome[other["payload_id"]] = "duplicate"
        loc = loc_by_name.get(name)
        if loc is not None and (loc["id"], t) in stored:
            outcome[win["payload_id"]] = "duplicate"
            continue
        outcome[win["payload_id"]] = "inserted"
        inserted.append({**win, "new_location": loc is None})
    return outcome, inserted
