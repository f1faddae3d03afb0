"""Plain-Python restatements of the landing and validation rules, for tests.

Each function takes rows as dictionaries and returns the expected output rows
as tuples, computed one document at a time with the standard json module.
"""

import datetime as dt
import json
import re

INT_MIN, INT_MAX = -(2 ** 63), 2 ** 63 - 1
DIGITS = re.compile(r"-?[0-9]+")
TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
                r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")

SUMMARY = [("site_id", "int"), ("hco_id", "int"), ("program_id", "int"),
           ("site_name", "str"), ("program_name", "str"), ("has_active_license", "bool"),
           ("observations_found", "int"), ("updated_from", "ts"), ("updated_thru", "ts")]
HEADERS = [("tracer_id", "int"), ("observation_id", "int"), ("observation_title", "str"),
           ("contracted_service", "str"), ("survey_team", "str"), ("staff_interviewed", "str"),
           ("medical_staff_involved", "str"), ("location", "str"),
           ("equipment_observed", "str"), ("unique_identifier", "str"),
           ("total_completed_observations", "int"), ("observation_note", "str"),
           ("observation_status", "str"), ("department", "str"),
           ("department_level_2", "str"), ("department_level_3", "str"),
           ("observation_date", "ts"), ("last_updated", "ts"),
           ("updated_by_fullname", "str"), ("updated_by_email", "str")]
ANSWERS = [("observation_id", "int"), ("question_id", "int"),
           ("additional_information", "str"), ("multiple_choices", "str"),
           ("numerator", "int"), ("denominator", "int"), ("is_not_applicable", "bool"),
           ("question_response", "str")]
FILL = {"total_completed_observations": 0, "observation_status": "unknown",
        "department": "unknown", "updated_by_fullname": "unknown",
        "updated_by_email": "unknown"}
REQUIRED_AFTER_FILL = ["tracer_id", "observation_id", "observation_title",
                       "observation_date", "last_updated", *FILL]


class Duplicate(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def response(body):
    """The parsed response, or None when not valid JSON; the last value of a repeated key counts."""
    return parse(body, dict)


def parse(body, pairs=_no_dupes):
    """The parsed document, or None when not valid JSON or keys repeat."""
    if body is None:
        return None
    try:
        return json.loads(body, object_pairs_hook=pairs,
                          parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None


def _ts(text):
    m = TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return value


def decode_value(v, kind):
    """(value, invalid)."""
    if v is None:
        return None, False
    if kind == "int":
        if isinstance(v, bool):
            return None, True
        if isinstance(v, int):
            return (v, False) if INT_MIN <= v <= INT_MAX else (None, True)
        if isinstance(v, str) and DIGITS.fullmatch(v):
            n = int(v)
            return (n, False) if INT_MIN <= n <= INT_MAX else (None, True)
        return None, True
    if kind == "bool":
        return (v, False) if isinstance(v, bool) else (None, True)
    if kind == "str":
        return (v, False) if isinstance(v, str) else (None, True)
    if kind == "ts":
        if isinstance(v, str):
            t = _ts(v)
            return (t, False) if t is not None else (None, True)
        return None, True
    raise ValueError(kind)


def decode_element(e, fields):
    """(values, problem)."""
    if not isinstance(e, dict):
        return [None] * len(fields), "not_object"
    declared = {n for n, _ in fields}
    values, bad = [], None
    for name, kind in fields:
        value, invalid = decode_value(e.get(name), kind)
        values.append(value)
        if invalid and bad is None:
            bad = f"bad_value:{name}"
    if any(k not in declared for k in e):
        return values, "unknown_key"
    return values, bad


def array_state(doc, key):
    if not isinstance(doc, dict):
        return "unparsable"
    if key not in doc:
        return "missing"
    v = doc[key]
    if v is None:
        return "null"
    if not isinstance(v, list):
        return "not_array"
    return "empty" if not v else "items"


def decode_pages(rows, key, fields, extra=()):
    out = []
    for r in rows:
        doc = response(r["body"])
        if isinstance(doc, dict) and isinstance(doc.get(key), list):
            for pos, e in enumerate(doc[key]):
                values, problem = decode_element(e, fields)
                out.append((r["response_id"], pos, *[r[c] for c in extra], *values, problem))
    return out


def details_verdict(r):
    """(accepted, reason, headers_loaded, details_loaded)."""
    doc = response(r["body"])
    hs, as_ = array_state(doc, "observation_headers"), array_state(doc, "observation_details")
    if hs == "unparsable":
        return False, "unparsable", 0, 0
    if "not_array" in (hs, as_):
        return False, "not_array", 0, 0
    headers = doc.get("observation_headers") or []
    answers = doc.get("observation_details") or []
    decoded = [decode_element(h, HEADERS) for h in headers]
    if any(p is not None for _, p in decoded):
        return False, "bad_header", 0, 0
    for h, (values, _) in zip(headers, decoded):
        row = dict(zip([n for n, _ in HEADERS], values))
        for k, v in FILL.items():
            if k not in h:
                row[k] = v
        if any(row[c] is None for c in REQUIRED_AFTER_FILL):
            return False, "missing_required", 0, 0
    if any(decode_element(a, ANSWERS)[1] is not None for a in answers):
        return False, "bad_answer", 0, 0
    return True, None, len(headers), len(answers)


def summary_page_valid(r):
    doc = response(r["body"])
    st = array_state(doc, "observation_summary")
    if st not in ("items", "empty"):
        return False, st, None
    for e in doc["observation_summary"]:
        _, p = decode_element(e, SUMMARY)
        if p is not None:
            return False, "bad_element", p
    return True, None, None


# --- settings documents ----------------------------------------------------------

STRUCTURE = {
    "gcp": {"project_id": "str", "dataset_id": "str", "location": "str",
            "batch_size": "int", "timeout_seconds": "int",
            "bigquery": {"dataset_retention_days": "int", "partition_expiration_days": "int",
                         "default_clustering_fields": "list", "environment": "str"}},
    "survey_api": {"cloud_functions": {"auth_function_url": "str",
                                       "summary_function_url": "str",
                                       "details_function_url": "str"}},
}


def py_type(v):
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int" if INT_MIN <= v <= INT_MAX else "float"
    return {str: "str", float: "float", list: "list", dict: "dict",
            type(None): "NoneType"}[type(v)]


def usable(doc):
    return isinstance(doc, dict)


def structure(doc, spec=STRUCTURE, prefix=""):
    out = []
    for key, expected in spec.items():
        path = f"{prefix}.{key}" if prefix else key
        if key not in doc:
            out.append((path, f"Missing required key: {path}", None, None))
            continue
        v = doc[key]
        if isinstance(expected, dict):
            if not isinstance(v, dict):
                out.append((path, f"Invalid type for {path}: expected dict", None, None))
                continue
            out.extend(structure(v, expected, path))
        else:
            actual = py_type(v)
            ok = actual == expected or (expected == "int" and actual == "bool")
            if not ok:
                out.append((path, f"Invalid type for {path}: expected {expected}, got {actual}",
                            expected, actual))
    return out


def values(doc):
    gcp = doc.get("gcp")
    b = gcp.get("bigquery") if isinstance(gcp, dict) else None
    b = b if isinstance(b, dict) else {}
    out = []
    d = b.get("partition_expiration_days")
    num = None
    if isinstance(d, bool):
        num = float(d)
    elif isinstance(d, (int, float)):
        num = float(d)
    if num is None or not (0 < num <= 365):
        out.append((1, "partition_expiration_days must be between 1 and 365"))
    env = b.get("environment")
    if not (isinstance(env, str) and env in ("production", "development", "testing")):
        out.append((2, "environment must be one of: production, development, testing"))
    f = b.get("default_clustering_fields")
    if not (isinstance(f, (list, str)) and 1 <= len(f) <= 4):
        out.append((3, "default_clustering_fields must have 1-4 fields"))
    return out


def verdict(body):
    doc = parse(body)
    if not usable(doc):
        return ["Unparsable document"]
    s = structure(doc)
    if s:
        return [m for _, m, _, _ in s]
    return [m for _, m in values(doc)]


def required_variables(body):
    doc = parse(body)
    names = []
    for path, name in (("gcp.project_id", "Project ID"), ("gcp.dataset_id", "Dataset ID"),
                       ("gcp.bigquery.environment", "Environment")):
        cur, ok = doc, True
        for part in path.split("."):
            if not isinstance(cur, dict):
                ok = False
                break
            cur = cur.get(part)
        if not ok or not cur:
            names.append(name)
    return names


def request_message(handler, body):
    try:
        doc = json.loads(body) if body is not None else None
        valid = body is not None
    except ValueError:
        doc, valid = None, False
    empty = not valid or not doc
    keys = doc if isinstance(doc, (dict, list, str)) else ()
    if handler == "summary":
        return "Missing required authentication headers" if empty or "auth_headers" not in keys else None
    if handler == "details":
        if empty:
            return "Missing request data"
        for f in ("auth_headers", "site_ids", "from_date", "thru_date"):
            if f not in keys:
                return f"Missing required field: {f}"
    return None


def scope(body):
    """(sites, first day, last day) of a details request, or None if a field is missing or malformed."""
    doc = parse(body)
    if not isinstance(doc, dict):
        return None
    for k in ("auth_headers", "site_ids", "from_date", "thru_date"):
        if doc.get(k) is None:
            return None
    s, f, t = doc["site_ids"], doc["from_date"], doc["thru_date"]
    if not all(isinstance(x, str) for x in (s, f, t)):
        return None
    sites = []
    for piece in s.split(","):
        piece = piece.strip(" \t\n\r\f\v")
        if not DIGITS.fullmatch(piece) or not (INT_MIN <= int(piece) <= INT_MAX):
            return None
        sites.append(int(piece))
    try:
        if not (re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f) and
                re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t)):
            return None
        d0, d1 = dt.date.fromisoformat(f), dt.date.fromisoformat(t)
    except ValueError:
        return None
    return sorted(set(sites)), d0, d1


def scope_slices(request_id, handler, body):
    asked = scope(body) if handler == "details" else None
    if asked is None:
        return []
    sites, _, last = asked
    out = []
    for site in sites:
        d = asked[1]
        while d <= last:
            out.append((request_id, site, d))
            d += dt.timedelta(days=1)
    return out
