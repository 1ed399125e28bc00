"""A plain-Python statement of the cleaning rules, row by row, to check the Spark plans.

It decodes each landed body with the json module and applies the rules in the
most direct way; it is slow and only meant for the small test folders.
"""

from __future__ import annotations

import datetime as dt
import json
import re

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
FIELDS = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation", "weathercode")


class _Num(str):
    """A JSON number kept as the text the body wrote."""


def decode(body: str) -> dict:
    return json.loads(body, parse_float=_Num, parse_int=_Num, parse_constant=lambda s: _Num(s))


def number(cell):
    if cell is None:
        return None
    if isinstance(cell, _Num):
        if cell in ("NaN", "Infinity", "-Infinity"):
            return None
        return float(cell)
    if isinstance(cell, str) and DECIMAL.match(cell):
        return float(cell)
    return None


def utc(text: str) -> dt.datetime:
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def distinct_payloads(raw_rows):
    seen = {}
    for r in raw_rows:
        if r["body"] is not None and r["payload_seq"] not in seen:
            seen[r["payload_seq"]] = r
    return [seen[k] for k in sorted(seen)]


def readings(raw_rows):
    out = []
    for r in distinct_payloads(raw_rows):
        body = decode(r["body"])
        hourly = body.get("hourly") or {}
        times = hourly.get("time") or []
        for pos, t in enumerate(times):
            cells = {f: (hourly[f][pos] if f in hourly else None) for f in FIELDS}
            code = number(cells["weathercode"])
            out.append({
                "payload_seq": r["payload_seq"], "pos": pos, "city": body.get("_city"),
                "ingest_date": r["ingest_date"], "batch_ts": r["batch_ts"],
                "timestamp": utc(t),
                "temperature_c": number(cells["temperature_2m"]),
                "humidity_pct": number(cells["relative_humidity_2m"]),
                "wind_speed_kmh": number(cells["wind_speed_10m"]),
                "precipitation_mm": number(cells["precipitation"]),
                "weather_code": None if code is None else int(code),
            })
    return out


def clean(raw_rows, arrival=False):
    rows = [r for r in readings(raw_rows) if r["temperature_c"] is not None and r["wind_speed_kmh"] is not None]
    key = (lambda r: (r["ingest_date"], r["payload_seq"], r["pos"])) if arrival else (
        lambda r: (r["payload_seq"], r["pos"]))
    first = {}
    for r in sorted(rows, key=key):
        first.setdefault((r["city"], r["timestamp"]), r)
    out = []
    for r in first.values():
        r = dict(r)
        r["anomaly_flag"] = r["temperature_c"] < -90.0 or r["temperature_c"] > 60.0
        out.append(r)
    return out


def cell_text(cell):
    """A cell as text: a string's content, a number as written, JSON null as None."""
    if cell is None:
        return None
    return str(cell)


def flat(raw_rows):
    out = []
    for r in distinct_payloads(raw_rows):
        body = decode(r["body"])
        hourly = body.get("hourly") or {}
        for pos, t in enumerate(hourly.get("time") or []):
            out.append((r["payload_seq"], pos, body.get("_city"), t,
                        *[cell_text(hourly[f][pos]) if f in hourly else None for f in FIELDS]))
    return out


def validation(raw_rows):
    out = {}
    for r in distinct_payloads(raw_rows):
        body = decode(r["body"])
        hourly = body.get("hourly")
        times = (hourly or {}).get("time") or []
        n = len(times)
        arrays = (hourly or {}).values()
        bad_times = 0
        for t in times:
            try:
                utc(t)
            except (TypeError, ValueError):
                bad_times += 1
        present = [f for f in FIELDS if hourly and f in hourly]
        bad_cells = sum(1 for f in present for c in hourly[f] if c is not None and number(c) is None)
        out[r["payload_seq"]] = (body.get("_city"), hourly is not None, n,
                                 all(len(a) == n for a in arrays), bad_times, len(FIELDS) - len(present), bad_cells)
    return out


def census(raw_rows):
    out = {}
    for r in distinct_payloads(raw_rows):
        for k, v in (decode(r["body"]).get("hourly") or {}).items():
            p, c = out.get(k, (0, 0))
            out[k] = (p + 1, c + len(v))
    return out
