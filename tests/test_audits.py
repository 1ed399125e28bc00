from collections import defaultdict

import pytest

from skyrow.plans import audits as U
from skyrow.sources.tables import read_locations, read_observations, read_raw_payloads
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    raw = read_raw_payloads(spark, folder)
    rows = [r.asDict() for r in raw.collect()]
    return folder, raw, rows


def _by_seq(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["payload_seq"], r)
    return seen


def _points(r):
    if r["body"] is None:
        return 0
    return len((brute.decode(r["body"]).get("hourly") or {}).get("time") or [])


def test_extract_summary(spark, tables):
    folder, raw, rows = tables
    once = _by_seq(rows).values()
    ok = [r for r in once if r["body"] is not None]
    want = (len(ok), sum(r["error"] is not None for r in once), sum(_points(r) for r in ok),
            len({r["city"] for r in ok}), read_locations(spark, folder).count())
    assert tuple(U.extract_summary(raw, read_locations(spark, folder)).first()) == want


def test_extract_summary_per_run(tables):
    _, raw, rows = tables
    want = defaultdict(lambda: [0, 0, 0, set()])
    for r in _by_seq(rows).values():
        b = r["batch_ts"]
        run = b.replace(hour=b.hour - b.hour % 6, minute=0, second=0, microsecond=0)
        counts = want[run]
        if r["body"] is not None:
            counts[0] += 1
            counts[2] += _points(r)
            counts[3].add(r["city"])
        if r["error"] is not None:
            counts[1] += 1
    got = {r["run_ts"]: (r["ok"], r["failed"], r["time_points"], r["cities"]) for r in U.extract_summary_per_run(raw).collect()}
    assert got == {k: (a, b, c, len(d)) for k, (a, b, c, d) in want.items()}


def test_failed_fetches(tables):
    _, raw, rows = tables
    per = defaultdict(list)
    for r in _by_seq(rows).values():
        per[r["city"]].append(r)
    want = {}
    for city, rs in per.items():
        bad = [r for r in rs if r["error"] is not None]
        if bad:
            last = max(bad, key=lambda r: (r["batch_ts"], r["payload_seq"]))
            want[city] = (len(bad), len(rs), sum(r["attempts"] for r in bad), last["error"], last["batch_ts"])
    got = {r["city"]: tuple(r)[1:] for r in U.failed_fetches(raw).collect()}
    assert got == want


def test_repeated_deliveries(tables):
    _, raw, rows = tables
    groups = defaultdict(list)
    for r in rows:
        groups[r["payload_seq"]].append(r)
    want = {}
    for seq, rs in groups.items():
        if len(rs) > 1:
            first = min(rs, key=lambda r: (r["ingest_date"], r["batch_ts"]))
            same = all(r == rs[0] for r in rs)
            want[seq] = (len(rs), same, first["city"], first["ingest_date"])
    got = {r["payload_seq"]: tuple(r)[1:] for r in U.repeated_deliveries(raw).collect()}
    assert got == want


def test_late_reading_audit(tables):
    _, raw, rows = tables
    want = {}
    for r in _by_seq(rows).values():
        if r["body"] is None:
            continue
        late = (r["ingest_date"] - r["batch_ts"].date()).days
        if late >= 1:
            want[r["payload_seq"]] = (r["city"], r["batch_ts"], r["ingest_date"], late, _points(r))
    got = {r["payload_seq"]: tuple(r)[1:] for r in U.late_reading_audit(raw).collect()}
    assert got == want


def test_payload_coverage(tables):
    _, raw, rows = tables
    want = {}
    for r in _by_seq(rows).values():
        if r["body"] is None:
            continue
        times = [brute.utc(t) for t in (brute.decode(r["body"]).get("hourly") or {}).get("time") or []]
        if times:
            want[r["payload_seq"]] = (r["city"], r["batch_ts"], min(times), max(times), len(times),
                                      sum(t > r["batch_ts"] for t in times))
    got = {r["payload_seq"]: tuple(r)[1:] for r in U.payload_coverage(raw).collect()}
    assert got == want


def test_forecast_revision_drift(tables):
    _, raw, rows = tables
    versions = defaultdict(list)
    for r in brute.readings(rows):
        if r["temperature_c"] is not None:
            versions[(r["city"], r["timestamp"])].append(r)
    want = {}
    for key, vs in versions.items():
        if len(vs) >= 2:
            a = min(vs, key=lambda r: (r["payload_seq"], r["pos"]))
            b = max(vs, key=lambda r: (r["payload_seq"], r["pos"]))
            drift = round(b["temperature_c"] - a["temperature_c"], 6)
            want[key] = (len(vs), a["temperature_c"], b["temperature_c"], drift, a["batch_ts"], b["batch_ts"])
    got = {(r["city"], r["timestamp"]): tuple(r)[2:] for r in U.forecast_revision_drift(raw).collect()}
    assert got == want


def test_stale_stored_forecasts(spark, tables):
    folder, raw, rows = tables
    latest = {}
    for r in brute.readings(rows):
        if r["temperature_c"] is not None:
            k = (r["city"], r["timestamp"])
            if k not in latest or (r["batch_ts"], r["payload_seq"], r["pos"]) > latest[k][0]:
                latest[k] = ((r["batch_ts"], r["payload_seq"], r["pos"]), r["temperature_c"], r["batch_ts"])
    obs = read_observations(spark, folder)
    want = {}
    for o in obs.collect():
        k = (o["city"], o["timestamp"])
        if k in latest and latest[k][1] != o["temperature_c"]:
            want[k] = (o["temperature_c"], latest[k][1], latest[k][2], o["loaded_at"])
    got = {(r["city"], r["timestamp"]): tuple(r)[2:] for r in U.stale_stored_forecasts(obs, raw).collect()}
    assert got == want


def test_stale_locations(spark, tables):
    folder, raw, rows = tables
    once = list(_by_seq(rows).values())
    want = {}
    for loc in read_locations(spark, folder).collect():
        mine = [r for r in once if r["city"] == loc["name"]]
        oks = [r["batch_ts"] for r in mine if r["body"] is not None]
        last_ok = max(oks) if oks else None
        last = max((r["batch_ts"] for r in mine), default=None)
        since = sum(r["error"] is not None and (last_ok is None or r["batch_ts"] > last_ok) for r in mine)
        want[loc["location_id"]] = (loc["name"], last_ok, last, since)
    got = {r["location_id"]: tuple(r)[1:] for r in U.stale_locations(read_locations(spark, folder), raw).collect()}
    assert got == want




def test_forecast_error_by_lead(spark, tables):
    import decimal
    folder, raw, rows = tables
    latest = {}
    for r in brute.readings(rows):
        if r["temperature_c"] is not None:
            k = (r["city"], r["timestamp"])
            if k not in latest or (r["batch_ts"], r["payload_seq"], r["pos"]) > latest[k][0]:
                latest[k] = ((r["batch_ts"], r["payload_seq"], r["pos"]), r["temperature_c"])
    errors = defaultdict(list)
    for o in read_observations(spark, folder).collect():
        k = (o["city"], o["timestamp"])
        if o["loaded_at"] < o["timestamp"] and k in latest:
            lead = int((o["timestamp"] - o["loaded_at"]).total_seconds() // 3600)
            e = abs(decimal.Decimal(repr(o["temperature_c"])) - decimal.Decimal(repr(latest[k][1])))
            errors[(o["city"], lead)].append(e)
    want = {k: (len(v), float((sum(v) / len(v)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)),
                float(max(v))) for k, v in errors.items()}
    got = {(r["city"], r["lead_hours"]): tuple(r)[2:] for r in
           U.forecast_error_by_lead(read_observations(spark, folder), raw).collect()}
    assert got == want


@pytest.mark.parametrize("name", sorted(U.SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_root, scale, name):
    from skyrow import catalog
    from tests.test_reports import _normal, _oracle
    folder = f"{data_root}/{scale}"
    got = getattr(catalog, name)(spark, folder).toPandas()
    want = _oracle(folder, U.SQL[name])
    assert list(got.columns) == list(want.columns)
    assert _normal(got) == _normal(want)
