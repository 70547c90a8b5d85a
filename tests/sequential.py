"""Plain-Python, one-at-a-time versions of batch admission and CSV loading.

They apply the documented rules literally, in order, with Python sets as the
stored tables, so the distributed jobs can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$")
INT = re.compile(r"^[+-]?\d+$")
I64 = 2**63
ROUTES = {
    "departments": [("id", "integer"), ("department", "string")],
    "jobs": [("id", "integer"), ("job", "string")],
    "employees": [("id", "integer"), ("name", "string"), ("datetime", "timestamp"),
                  ("department_id", "integer"), ("job_id", "integer")],
}
NAME = {"departments": "department", "jobs": "job"}
TABLE = {"departments": "departments", "jobs": "jobs", "employees": "hired_employees"}


def read(path: str, sql: str = "SELECT * FROM t"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def kind(v):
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


def as_int(v):
    k = kind(v)
    if k == "number":
        if isinstance(v, int):
            return v if -I64 <= v < I64 else None
        if v == v and v not in (float("inf"), float("-inf")) and float(v).is_integer() and abs(v) < 9.2e18:
            return int(v)
        return None
    if k == "string" and INT.match(v):
        n = int(v)
        return n if -I64 <= n < I64 else None
    return None


def ts_text(text: str, keep_wall_clock: bool):
    m = TS.match(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    micro = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micro)
    except ValueError:
        return None
    if keep_wall_clock or not zone or zone == "Z":
        return t
    sign = -1 if zone[0] == "-" else 1
    oh, om = int(zone[1:3]), int(zone[4:6])
    if oh > 18 or om >= 60:
        return None
    return t - sign * dt.timedelta(hours=oh, minutes=om)


def as_ts(v):
    k = kind(v)
    if k == "number":
        try:
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=float(v))
        except (OverflowError, ValueError):
            return None
    if k == "string":
        return ts_text(v, keep_wall_clock=True)
    return None


def field_rule(obj, field, typ):
    if field not in obj:
        return "missing"
    v = obj[field]
    if v is None:
        return "null"
    if typ == "integer":
        return None if as_int(v) is not None else "not_integer"
    if typ == "string":
        return None if isinstance(v, str) else "not_string"
    return None if as_ts(v) is not None else "not_timestamp"


def _no_constants(name):
    raise ValueError(name)


def parse_body(body):
    try:
        return True, json.loads(body, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None


def decide_batches(data_dir: str, lo: int = 1, hi: int = 1000):
    """{batch_id: (route, accepted, rule, records)} and the inserted records per route."""
    log = read(f"{data_dir}/batch_requests.parquet")
    seen, batches = set(), []
    for r in log:
        if r["batch_id"] not in seen:
            seen.add(r["batch_id"])
            batches.append(r)
    stored_ids, stored_names = {}, {}
    for route, table in TABLE.items():
        rows = read(f"{data_dir}/{table}.parquet")
        stored_ids[route] = {r["id"] for r in rows}
        stored_names[route] = {r[NAME[route]] for r in rows if NAME.get(route) and r[NAME[route]] is not None}
    out, inserted = {}, {r: [] for r in ROUTES}
    for b in sorted(batches, key=lambda r: (r["received_at"], r["batch_id"])):
        route = b["route"]
        ok, v = parse_body(b["body"])
        records = len(v) if ok and isinstance(v, list) else None
        if route not in ROUTES:
            out[b["batch_id"]] = (route, False, "unknown_route", records)
            continue
        fields = ROUTES[route]
        rule = None
        if not ok:
            rule = "not_json"
        elif not isinstance(v, list):
            rule = "not_array"
        elif not (lo <= len(v) <= hi):
            rule = "size"
        else:
            bad = any(
                not isinstance(e, dict) or any(field_rule(e, f, t) for f, t in fields) for e in v
            )
            if bad:
                rule = "invalid_record"
        if rule is None:
            ids = [as_int(e["id"]) for e in v]
            if len(set(ids)) < len(ids):
                rule = "repeated_id"
            elif any(i in stored_ids[route] for i in ids):
                rule = "id_exists"
            elif route in NAME:
                names = [e[NAME[route]] for e in v]
                if len(set(names)) < len(names):
                    rule = "repeated_name"
                elif any(n in stored_names[route] for n in names):
                    rule = "name_exists"
        out[b["batch_id"]] = (route, rule is None, rule, records)
        if rule is None:
            for e in v:
                stored_ids[route].add(as_int(e["id"]))
                if route in NAME:
                    stored_names[route].add(e[NAME[route]])
                inserted[route].append(
                    tuple(as_int(e[f]) if t == "integer" else as_ts(e[f]) if t == "timestamp" else e[f]
                          for f, t in fields)
                )
    return out, inserted


# -- CSV ------------------------------------------------------------------------------

FILE_FIELDS = {
    "departments": ["int", "string"],
    "jobs": ["int", "string"],
    "hired_employees": ["int", "string", "timestamp", "int", "int"],
}
FIELD = re.compile(r',("(?:[^"]|"")*"|[^,]*)')


def split(line: str):
    return FIELD.findall("," + line)


def unquote(f: str):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"')
    return f if f != "" else None


def typed(text, typ):
    if text is None:
        return None
    if typ == "int":
        if not INT.match(text):
            return None
        n = int(text)
        return n if -(2**31) <= n < 2**31 else None
    if typ == "timestamp":
        return ts_text(text, keep_wall_clock=False)
    return text


def parse_line(line: str, table: str):
    """(values, reason) of one non-blank line."""
    types = FILE_FIELDS[table]
    raw = split(line)
    texts = [unquote(raw[i]) if i < len(raw) else None for i in range(len(types))]
    values = [typed(t, typ) for t, typ in zip(texts, types)]
    if len(raw) < len(types):
        reason = "too_few_fields"
    elif len(raw) > len(types):
        reason = "too_many_fields"
    elif any(t is not None and v is None for t, v in zip(texts, values)):
        reason = "bad_value"
    else:
        reason = None
    return values, reason


def file_rows(data_dir: str, table: str):
    """{file_name: [(line_no, values)]} for files requested for ``table``."""
    files = {r["file_name"] for r in read(f"{data_dir}/load_requests.parquet") if r["table_name"] == table}
    out = {f: [] for f in files}
    for r in read(f"{data_dir}/landing_lines.parquet"):
        if r["file_name"] in out and r["line"].strip() != "":
            out[r["file_name"]].append((r["line_no"], parse_line(r["line"], table)[0]))
    for f in out:
        out[f].sort()
    return out


def decide_loads(data_dir: str, table: str):
    """{request_id: (status, inserted)} applying requests of ``table`` one at a time."""
    requests = [r for r in read(f"{data_dir}/load_requests.parquet") if r["table_name"] == table]
    present = {r["file_name"] for r in read(f"{data_dir}/landing_files.parquet")}
    files = file_rows(data_dir, table)
    stored = read(f"{data_dir}/{table}.parquet")
    ids = {r["id"] for r in stored}
    name_col = NAME.get({"departments": "departments", "jobs": "jobs"}.get(table, ""), None)
    names = {r[name_col] for r in stored if name_col and r[name_col] is not None}
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        f = r["file_name"]
        if f not in present:
            out[r["request_id"]] = ("missing_file", 0)
            continue
        rows = files.get(f, [])
        rid = [v[0] for _, v in rows if v[0] is not None]
        rnames = [v[1] for _, v in rows if v[1] is not None] if name_col else []
        clash = (
            len(set(rid)) < len(rid)
            or len(set(rnames)) < len(rnames)
            or any(i in ids for i in rid)
            or any(n in names for n in rnames)
        )
        if clash:
            out[r["request_id"]] = ("rejected", 0)
        else:
            out[r["request_id"]] = ("loaded", len(rows))
            ids.update(rid)
            names.update(rnames)
    return out


def replay(data_dir: str, lo: int = 1, hi: int = 1000):
    """{table: (row_count, loads, batches)} applying loads and batches interleaved in time."""
    tables = {t: read(f"{data_dir}/{t}.parquet") for t in FILE_FIELDS}
    ids = {t: {r["id"] for r in rows} for t, rows in tables.items()}
    name_of = {"departments": "department", "jobs": "job"}
    names = {t: {r[name_of[t]] for r in rows if r[name_of[t]] is not None} if t in name_of else set()
             for t, rows in tables.items()}
    count = {t: len(rows) for t, rows in tables.items()}
    loads = {t: 0 for t in tables}
    accepted_batches = {t: 0 for t in tables}
    files = {t: file_rows(data_dir, t) for t in FILE_FIELDS}
    present = {r["file_name"] for r in read(f"{data_dir}/landing_files.parquet")}
    requests = read(f"{data_dir}/load_requests.parquet")
    seen, log = set(), []
    for r in read(f"{data_dir}/batch_requests.parquet"):
        if r["batch_id"] not in seen:
            seen.add(r["batch_id"])
            log.append(r)
    events = [((r["requested_at"], 0, r["request_id"]), "load", r) for r in requests]
    events += [((b["received_at"], 1, b["batch_id"]), "batch", b) for b in log]
    for _, kind_, e in sorted(events, key=lambda x: x[0]):
        if kind_ == "load":
            t = e["table_name"]
            if t not in FILE_FIELDS or e["file_name"] not in present:
                continue
            rows = files[t].get(e["file_name"], [])
            rid = [v[0] for _, v in rows if v[0] is not None]
            rnames = [v[1] for _, v in rows if v[1] is not None] if t in name_of else []
            if (len(set(rid)) < len(rid) or len(set(rnames)) < len(rnames)
                    or any(i in ids[t] for i in rid) or any(x in names[t] for x in rnames)):
                continue
            ids[t].update(rid)
            names[t].update(rnames)
            count[t] += len(rows)
            loads[t] += 1
        else:
            route = e["route"]
            if route not in ROUTES:
                continue
            t = TABLE[route]
            ok, v = parse_body(e["body"])
            if not ok or not isinstance(v, list) or not (lo <= len(v) <= hi):
                continue
            if any(not isinstance(x, dict) or any(field_rule(x, f, ty) for f, ty in ROUTES[route]) for x in v):
                continue
            bid = [as_int(x["id"]) for x in v]
            bnames = [x[NAME[route]] for x in v] if route in NAME else []
            if (len(set(bid)) < len(bid) or any(i in ids[t] for i in bid)
                    or len(set(bnames)) < len(bnames) or any(x in names[t] for x in bnames)):
                continue
            ids[t].update(bid)
            names[t].update(bnames)
            count[t] += len(v)
            accepted_batches[t] += 1
    return {t: (count[t], loads[t], accepted_batches[t]) for t in FILE_FIELDS}
