"""Validation of settings documents and ingest handler requests, at table scale.

A settings document configures the warehouse (project, dataset, layout and
tenant) and the survey-service functions. The rules run as column
expressions over every document of a table: the structure check by dotted
path, the leaf type check, three value rules, the verdict that runs value
rules only on structurally clean documents, and the non-empty check that
table creation needs. Handler requests get the handlers' field checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracerlake.functions import json_values as J
from tracerlake.functions.text import trim_space
from tracerlake.tables import ENVIRONMENTS

# The required settings structure, in validation order: (key, expected type,
# children) for sections and (key, expected type) for leaves. Type names are
# the validator's: str, int, list and dict.
SETTINGS_STRUCTURE = (
    ("gcp", "dict", (
        ("project_id", "str"),
        ("dataset_id", "str"),
        ("location", "str"),
        ("batch_size", "int"),
        ("timeout_seconds", "int"),
        ("bigquery", "dict", (
            ("dataset_retention_days", "int"),
            ("partition_expiration_days", "int"),
            ("default_clustering_fields", "list"),
            ("environment", "str"),
        )),
    )),
    ("survey_api", "dict", (
        ("cloud_functions", "dict", (
            ("auth_function_url", "str"),
            ("summary_function_url", "str"),
            ("details_function_url", "str"),
        )),
    )),
)

UNPARSABLE = "Unparsable document"
EXPIRATION_MESSAGE = "partition_expiration_days must be between 1 and 365"
ENVIRONMENT_MESSAGE = "environment must be one of: " + ", ".join(
    ("production", "development", "testing"))
CLUSTERING_MESSAGE = "default_clustering_fields must have 1-4 fields"
# Settings table creation needs non-empty values at these paths, in order.
REQUIRED_VARIABLES = (("gcp.project_id", "Project ID"), ("gcp.dataset_id", "Dataset ID"),
                      ("gcp.bigquery.environment", "Environment"))


# Python type names of JSON values, keyed by the leading word of the variant
# type: integers beyond 64 bits load as DECIMAL or DOUBLE and so count as float.
PYTHON_TYPES = {
    "STRING": "str", "TINYINT": "int", "SMALLINT": "int", "INT": "int", "BIGINT": "int",
    "BOOLEAN": "bool", "DECIMAL": "float", "DOUBLE": "float", "FLOAT": "float",
    "ARRAY": "list", "OBJECT": "dict", "VOID": "NoneType",
}


def python_type_name(v: Column) -> Column:
    """The Python type name a JSON value loads as: str, int, float, bool,
    list, dict or NoneType; null when the value is absent."""
    names = F.create_map(*[F.lit(x) for kv in PYTHON_TYPES.items() for x in kv])
    return F.try_element_at(names, F.regexp_extract(J.json_type(v), "^[A-Z]+", 0))


def _type_ok(actual: Column, expected: str) -> Column:
    if expected == "int":
        return actual.isin("int", "bool")
    return actual == F.lit(expected)


def _at(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, "$." + path, "variant")


def _paths(nodes=SETTINGS_STRUCTURE, prefix=""):
    """(path, expected type, is section) for every node, in validation order."""
    for node in nodes:
        path = f"{prefix}.{node[0]}" if prefix else node[0]
        yield path, node[1], len(node) == 3
        if len(node) == 3:
            yield from _paths(node[2], path)


PATHS = list(_paths())


def _type_col(path: str) -> str:
    return "type_" + path.replace(".", "__")


def _typed(docs: DataFrame) -> DataFrame:
    """Documents with the parsed body and the JSON type of every settings path.

    Each path's type is computed once here; the checks below only compare
    these columns.
    """
    parsed = docs.select("doc_id", J.parse(F.col("body")).alias("doc"))
    doc = F.col("doc")
    return parsed.select("doc_id", "doc", J.is_object(doc).alias("usable"),
                         *[python_type_name(_at(doc, p)).alias(_type_col(p))
                           for p, _, _ in PATHS])


def structure_errors() -> Column:
    """array<struct<path, message, expected, actual>> in path order, over ``_typed``.

    A missing key or a section that is not an object hides its children.
    """
    entries = []
    ok = {"": F.col("usable")}
    none = F.lit(None).cast("string")
    for path, expected, section in PATHS:
        parent = path.rsplit(".", 1)[0] if "." in path else ""
        actual = F.col(_type_col(path))
        parent_ok = ok[parent]
        missing = parent_ok & actual.isNull()
        if section:
            ok[path] = parent_ok & (actual == "dict")
            bad = parent_ok & actual.isNotNull() & (actual != "dict")
            message = F.lit(f"Invalid type for {path}: expected dict")
            exp, act = none, none
        else:
            bad = parent_ok & actual.isNotNull() & ~_type_ok(actual, expected)
            message = F.concat(F.lit(f"Invalid type for {path}: expected {expected}, got "),
                               actual)
            exp, act = F.lit(expected), actual
        entries.append(
            F.when(missing, F.struct(F.lit(path).alias("path"),
                                     F.lit(f"Missing required key: {path}").alias("message"),
                                     none.alias("expected"), none.alias("actual")))
            .when(bad, F.struct(F.lit(path).alias("path"), message.alias("message"),
                                exp.alias("expected"), act.alias("actual"))))
    return F.array_compact(F.array(*entries))


def value_errors() -> Column:
    """array<struct<rule, message>> for the three value rules, over ``_typed``.

    The warehouse section counts as empty when it or its parent is not an
    object, so every rule fails there.
    """
    doc = F.col("doc")
    b_ok = F.coalesce((F.col(_type_col("gcp")) == "dict")
                      & (F.col(_type_col("gcp.bigquery")) == "dict"), F.lit(False))
    days_path = "gcp.bigquery.partition_expiration_days"
    days, dt_ = _at(doc, days_path), F.col(_type_col(days_path))
    number = (F.when(dt_ == "bool", F.try_variant_get(days, "$", "boolean").cast("double"))
              .when(dt_.isin("int", "float"), F.try_variant_get(days, "$", "double")))
    rule1 = b_ok & F.coalesce((number > 0) & (number <= 365), F.lit(False))
    env_path = "gcp.bigquery.environment"
    rule2 = b_ok & F.coalesce((F.col(_type_col(env_path)) == "str")
                              & F.try_variant_get(_at(doc, env_path), "$", "string")
                              .isin(*ENVIRONMENTS), F.lit(False))
    f_path = "gcp.bigquery.default_clustering_fields"
    fields, ft = _at(doc, f_path), F.col(_type_col(f_path))
    n = (F.when(ft == "list", F.size(J.as_array(fields)))
         .when(ft == "str", F.length(F.try_variant_get(fields, "$", "string"))))
    rule3 = b_ok & F.coalesce(n.between(1, 4), F.lit(False))
    return F.array_compact(F.array(
        F.when(~rule1, F.struct(F.lit(1).alias("rule"), F.lit(EXPIRATION_MESSAGE).alias("message"))),
        F.when(~rule2, F.struct(F.lit(2).alias("rule"), F.lit(ENVIRONMENT_MESSAGE).alias("message"))),
        F.when(~rule3, F.struct(F.lit(3).alias("rule"), F.lit(CLUSTERING_MESSAGE).alias("message")))))


def _checked(docs: DataFrame) -> DataFrame:
    return _typed(docs).select("doc_id", "usable", structure_errors().alias("structure"),
                               value_errors().alias("values"))


def settings_structure_errors(docs: DataFrame) -> DataFrame:
    """(doc_id, seq, path, message) for every structural error, in path order."""
    c = _checked(docs)
    unusable = F.array(F.struct(F.lit(None).cast("string").alias("path"),
                                F.lit(UNPARSABLE).alias("message"),
                                F.lit(None).cast("string").alias("expected"),
                                F.lit(None).cast("string").alias("actual")))
    errs = F.when(c.usable, c.structure).otherwise(unusable)
    return (c.select("doc_id", F.posexplode(errs).alias("pos", "e"))
            .select("doc_id", (F.col("pos") + 1).cast("int").alias("seq"),
                    F.col("e.path").alias("path"), F.col("e.message").alias("message")))


def settings_type_errors(docs: DataFrame) -> DataFrame:
    """Leaf type errors only, with the expected and actual type names."""
    c = _checked(docs)
    leaf = F.filter("structure", lambda e: e["actual"].isNotNull())
    return (c.select("doc_id", F.explode(F.when(F.col("usable"), leaf)).alias("e"))
            .select("doc_id", "e.path", "e.expected", "e.actual", "e.message"))


def settings_value_errors(docs: DataFrame) -> DataFrame:
    """(doc_id, rule, message) for each failed value rule of a usable document."""
    c = _checked(docs)
    return (c.select("doc_id", F.explode(F.when(F.col("usable"), F.col("values"))).alias("e"))
            .select("doc_id", F.col("e.rule").cast("int").alias("rule"),
                    F.col("e.message").alias("message")))


def settings_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, valid, errors): structure first, value rules only when clean."""
    c = _checked(docs)
    errors = (F.when(~c.usable, F.array(F.lit(UNPARSABLE)))
              .when(F.size(c.structure) > 0, F.transform(c.structure, lambda e: e["message"]))
              .otherwise(F.transform(c["values"], lambda e: e["message"])))
    return c.select("doc_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def settings_error_counts(docs: DataFrame) -> DataFrame:
    """Documents per verdict message, plus the count of valid documents."""
    v = settings_verdicts(docs)
    per_message = (v.select("doc_id", F.explode(F.array_distinct("errors")).alias("message"))
                   .groupBy("message").agg(F.count(F.lit(1)).alias("documents")))
    valid = (v.where("valid").agg(F.count(F.lit(1)).alias("documents"))
             .select(F.lit(None).cast("string").alias("message"), "documents"))
    return per_message.unionByName(valid)


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value; absent and null are falsy."""
    t = python_type_name(v)
    return F.coalesce(
        F.when(t == "bool", F.try_variant_get(v, "$", "boolean"))
        .when(t.isin("int", "float"), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "str", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(t == "list", F.size(J.as_array(v)) > 0)
        .when(t == "dict", F.size(F.map_keys(J.as_map(v))) > 0),
        F.lit(False))


def settings_required_variables(docs: DataFrame) -> DataFrame:
    """Documents missing a non-empty value that table creation needs."""
    docs = docs.select("doc_id", J.parse(F.col("body")).alias("doc"))
    doc = F.col("doc")
    usable = J.is_object(doc)

    def reachable(path):
        ok = usable
        parts = path.split(".")
        for i in range(1, len(parts)):
            ok = ok & (python_type_name(_at(doc, ".".join(parts[:i]))) == "dict")
        return F.coalesce(ok, F.lit(False))

    failing = F.array_compact(F.array(*[
        F.when(~(reachable(p) & _truthy(_at(doc, p))), F.lit(name))
        for p, name in REQUIRED_VARIABLES]))
    return (docs.select("doc_id", failing.alias("f"))
            .where(F.size("f") > 0)
            .select("doc_id", F.concat(F.lit("Missing required variables: "),
                                       F.array_join("f", ", ")).alias("message")))


# --- handler requests ------------------------------------------------------------

SUMMARY_MESSAGE = "Missing required authentication headers"
DETAILS_EMPTY = "Missing request data"
DETAILS_FIELDS = ("auth_headers", "site_ids", "from_date", "thru_date")


def request_checks(requests: DataFrame) -> DataFrame:
    """(request_id, handler, ok, message) with the handlers' exact messages.

    A body is empty when null, not valid JSON, or one of the JSON values null,
    false, zero, ``""``, ``[]`` and ``{}``. An object has its top-level keys as
    fields, a key holding null included; an array its elements; a string every
    field whose name it contains.
    """
    requests = requests.select("request_id", "handler", J.top_level_names(F.col("body")).alias("names"),
                               J.parse(F.col("body")).alias("doc"))
    names, doc = F.col("names"), F.col("doc")
    kind, text = J.json_type(doc), F.try_variant_get(doc, "$", "string")
    nothing = ((kind == "VOID") | ((kind == "STRING") & (text == ""))
               | ((kind == "BOOLEAN") & (text == "false"))
               | (~kind.isin("STRING", "BOOLEAN") & (F.try_variant_get(doc, "$", "double") == 0)))
    empty = F.when(names.isNotNull(), F.size(names) == 0).otherwise(
        kind.isNull() | F.coalesce(nothing, F.lit(False)))

    def has(field: str) -> Column:
        return F.coalesce(F.array_contains(F.array_compact(names), field),
                          (kind == "STRING") & text.contains(field), F.lit(False))

    summary_msg = F.when(empty | ~has("auth_headers"), F.lit(SUMMARY_MESSAGE))
    details_msg = F.when(empty, F.lit(DETAILS_EMPTY)).otherwise(F.coalesce(*[
        F.when(~has(f), F.lit(f"Missing required field: {f}")) for f in DETAILS_FIELDS]))
    message = (F.when(F.col("handler") == "summary", summary_msg)
               .when(F.col("handler") == "details", details_msg))
    return requests.select("request_id", "handler", message.isNull().alias("ok"),
                           message.alias("message"))


DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SITE_TEXT = r"^-?[0-9]+\z"


def request_scopes(requests: DataFrame) -> DataFrame:
    """What each details request asks for: request_id, usable, sites, day_from and day_thru.

    ``usable`` is false if a field is missing or null, a listed site isn't an
    integer or a date isn't ``YYYY-MM-DD``. Sites are distinct.
    """
    requests = requests.where(F.col("handler") == "details")
    requests = requests.select("request_id", J.parse(F.col("body")).alias("doc"))
    doc = F.col("doc")

    def text(key):
        v = J.member(doc, key)
        return F.when(J.json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))

    auth = J.member(doc, "auth_headers")
    sites_text, from_text, thru_text = text("site_ids"), text("from_date"), text("thru_date")
    pieces = F.transform(F.split(sites_text, ","), trim_space)
    sites = F.transform(pieces, lambda p: F.when(p.rlike(SITE_TEXT), p.try_cast("bigint")))
    day_from = F.when(from_text.rlike(DATE_TEXT), F.try_to_date(from_text, "yyyy-MM-dd"))
    day_thru = F.when(thru_text.rlike(DATE_TEXT), F.try_to_date(thru_text, "yyyy-MM-dd"))
    ok = J.is_object(doc) & auth.isNotNull() & (J.json_type(auth) != "VOID")
    ok = ok & sites_text.isNotNull() & day_from.isNotNull() & day_thru.isNotNull()
    ok = ok & F.forall(sites, lambda s: s.isNotNull())
    return requests.select(
        "request_id", F.coalesce(ok, F.lit(False)).alias("usable"), F.array_distinct(sites).alias("sites"),
        day_from.alias("day_from"), day_thru.alias("day_thru"))


def scope_slices(scopes: DataFrame) -> DataFrame:
    """``request_scopes`` as (request_id, site_id, day): every site meets every day of the range."""
    return (scopes.where(F.col("usable") & (F.col("day_thru") >= F.col("day_from")))
            .select("request_id", F.explode("sites").alias("site_id"), "day_from", "day_thru")
            .select("request_id", "site_id",
                    F.explode(F.sequence("day_from", "day_thru")).alias("day")))


def request_scope_slices(requests: DataFrame) -> DataFrame:
    """Valid details requests as (request_id, site_id, day) extraction slices.

    Every distinct listed site meets every day from ``from_date`` through
    ``thru_date``; a request with a malformed site list or date gives none.
    """
    return scope_slices(request_scopes(requests))


# SQL restatement (DuckDB dialect) of the request checks, for the tests.
REQUEST_CHECKS_SQL = """
WITH r AS (
  SELECT request_id, handler, body,
         body IS NOT NULL AND json_valid(body) AS valid
  FROM function_requests),
k AS (
  SELECT request_id, handler,
         CASE WHEN NOT valid THEN TRUE
              WHEN json_type(body) = 'OBJECT' THEN len(json_keys(body)) = 0
              WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) = 0
              WHEN json_type(body) = 'NULL' THEN TRUE
              WHEN json_type(body) = 'VARCHAR' THEN (body->>'$') = ''
              WHEN json_type(body) = 'BOOLEAN' THEN (body->>'$') = 'false'
              ELSE CAST(body->>'$' AS DOUBLE) = 0 END AS empty,
         [f FOR f IN ['auth_headers', 'site_ids', 'from_date', 'thru_date'] IF
          CASE WHEN NOT valid THEN FALSE
               WHEN json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), f)
               WHEN json_type(body) = 'ARRAY' THEN list_contains(json_extract_string(body, '$[*]'), f)
               WHEN json_type(body) = 'VARCHAR' THEN contains(body->>'$', f)
               ELSE FALSE END] AS keys
  FROM r),
m AS (
  SELECT request_id, handler,
         CASE WHEN handler = 'summary' THEN
                CASE WHEN empty OR NOT list_contains(keys, 'auth_headers')
                     THEN 'Missing required authentication headers' END
              WHEN handler = 'details' THEN
                CASE WHEN empty THEN 'Missing request data'
                     WHEN NOT list_contains(keys, 'auth_headers') THEN 'Missing required field: auth_headers'
                     WHEN NOT list_contains(keys, 'site_ids') THEN 'Missing required field: site_ids'
                     WHEN NOT list_contains(keys, 'from_date') THEN 'Missing required field: from_date'
                     WHEN NOT list_contains(keys, 'thru_date') THEN 'Missing required field: thru_date'
                END
         END AS message
  FROM k)
SELECT request_id, handler, message IS NULL AS ok, message FROM m
"""


# SQL restatement (DuckDB dialect) of the request slices, for the tests.
REQUEST_SCOPE_SLICES_SQL = """
WITH r AS (
  SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM function_requests
  WHERE handler = 'details' AND body IS NOT NULL),
o AS (
  SELECT request_id, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS b
  FROM r WHERE body IS NOT NULL),
f AS (
  SELECT request_id,
         json_type(b, '$.auth_headers') AS t_auth, json_type(b, '$.site_ids') AS t_sites,
         json_type(b, '$.from_date') AS t_from, json_type(b, '$.thru_date') AS t_thru,
         json_extract_string(b, '$.site_ids') AS sites,
         json_extract_string(b, '$.from_date') AS d_from,
         json_extract_string(b, '$.thru_date') AS d_thru
  FROM o WHERE b IS NOT NULL),
v AS (
  SELECT request_id, sites, try_cast(d_from AS DATE) AS d0, try_cast(d_thru AS DATE) AS d1
  FROM f
  WHERE t_auth IS NOT NULL AND t_auth <> 'NULL'
    AND t_sites = 'VARCHAR' AND t_from = 'VARCHAR' AND t_thru = 'VARCHAR'
    AND regexp_full_match(d_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(d_thru, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
p AS (
  SELECT request_id, d0, d1, trim(unnest(string_split(sites, ','))) AS piece
  FROM v WHERE d0 IS NOT NULL AND d1 IS NOT NULL),
bad AS (
  SELECT DISTINCT request_id FROM p
  WHERE NOT regexp_full_match(piece, '-?[0-9]+') OR try_cast(piece AS BIGINT) IS NULL)
SELECT DISTINCT p.request_id, try_cast(p.piece AS BIGINT) AS site_id,
       CAST(d.day AS DATE) AS day
FROM p, LATERAL (SELECT unnest(generate_series(CAST(p.d0 AS TIMESTAMP),
                                               CAST(p.d1 AS TIMESTAMP),
                                               INTERVAL 1 DAY)) AS day) d
WHERE p.request_id NOT IN (SELECT request_id FROM bad)
"""


# SQL restatements (DuckDB dialect) of the settings checks, for the tests. A
# document is unusable when a known object repeats a key.

def _settings_sql() -> dict:
    """DuckDB SQL restating the settings checks, keyed by query name."""
    def _ptype(path):
        t = f"json_type(body, '$.{path}')"
        s = f"json_extract_string(body, '$.{path}')"
        return (f"CASE {t} WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool' "
                f"WHEN 'BIGINT' THEN 'int' "
                f"WHEN 'UBIGINT' THEN CASE WHEN try_cast({s} AS BIGINT) IS NULL THEN 'float' ELSE 'int' END "
                f"WHEN 'DOUBLE' THEN 'float' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict' "
                f"WHEN 'NULL' THEN 'NoneType' END")

    SECTIONS = [p for p, _, sec in PATHS if sec]
    def _dups(path):
        k = f"json_keys(body, '$.{path}')" if path else "json_keys(body)"
        guard = f"json_type(body, '$.{path}') = 'OBJECT'" if path else "TRUE"
        return f"(CASE WHEN {guard} THEN len({k}) <> len(list_distinct({k})) ELSE FALSE END)"

    cols = ",\n         ".join(f"{_ptype(p)} AS t{i}" for i, (p, _, _) in enumerate(PATHS))
    TYPED = f"""
    WITH b AS (
      SELECT doc_id, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS body
      FROM settings_docs),
    o AS (
      SELECT doc_id, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body FROM b),
    u AS (
      SELECT doc_id, body,
             body IS NOT NULL AND NOT ({' OR '.join(_dups(p) for p in [''] + SECTIONS)}) AS usable
      FROM o),
    t AS (
      SELECT doc_id, usable, CASE WHEN usable THEN body END AS body,
             {cols}
      FROM u)"""

    idx = {p: i for i, (p, _, _) in enumerate(PATHS)}
    def ok(path):
        parts = path.split(".")
        conds = ["usable"] + [f"t{idx['.'.join(parts[:k])]} = 'dict'" for k in range(1, len(parts))]
        return " AND ".join(conds)

    err_rows = []
    for i, (path, expected, section) in enumerate(PATHS):
        parent = ok(path)
        t = f"t{i}"
        err_rows.append(f"SELECT doc_id, {i} AS k, '{path}' AS path, 'Missing required key: {path}' AS message, NULL AS expected, NULL AS actual FROM t WHERE {parent} AND {t} IS NULL")
        if section:
            err_rows.append(f"SELECT doc_id, {i}, '{path}', 'Invalid type for {path}: expected dict', NULL, NULL FROM t WHERE {parent} AND {t} IS NOT NULL AND {t} <> 'dict'")
        else:
            okt = f"{t} IN ('int', 'bool')" if expected == "int" else f"{t} = '{expected}'"
            err_rows.append(f"SELECT doc_id, {i}, '{path}', 'Invalid type for {path}: expected {expected}, got ' || {t}, '{expected}', {t} FROM t WHERE {parent} AND {t} IS NOT NULL AND NOT ({okt})")
    ERRS = TYPED + ",\ne AS (\n  " + "\n  UNION ALL\n  ".join(err_rows) + ")"

    STRUCTURE = ERRS + """
    SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY k) AS INTEGER) AS seq,
           path, message FROM e
    UNION ALL
    SELECT doc_id, 1, NULL, 'Unparsable document' FROM t WHERE NOT usable
    """
    TYPES = ERRS + """
    SELECT doc_id, path, expected, actual, message FROM e WHERE actual IS NOT NULL
    """
    bd = "t{}".format(idx["gcp"]) + " = 'dict' AND t{} = 'dict'".format(idx["gcp.bigquery"])
    dpath, epath, fpath = ("gcp.bigquery.partition_expiration_days", "gcp.bigquery.environment",
                           "gcp.bigquery.default_clustering_fields")
    td, te, tf = f"t{idx[dpath]}", f"t{idx[epath]}", f"t{idx[fpath]}"
    VALUES = TYPED + f""",
    r AS (
      SELECT doc_id,
             coalesce({bd} AND nullif(greatest(CASE WHEN {td} = 'bool'
                                      THEN CASE WHEN json_extract_string(body, '$.{dpath}') = 'true' THEN 1.0 ELSE 0.0 END
                                    WHEN {td} IN ('int', 'float')
                                      THEN try_cast(json_extract_string(body, '$.{dpath}') AS DOUBLE) END, 0), 0)
                               <= 365, FALSE) AS r1,
             coalesce({bd} AND {te} = 'str'
                      AND json_extract_string(body, '$.{epath}') IN ('production', 'development', 'testing'), FALSE) AS r2,
             coalesce({bd} AND CASE WHEN {tf} = 'list' THEN json_array_length(body, '$.{fpath}')
                                    WHEN {tf} = 'str' THEN length(json_extract_string(body, '$.{fpath}')) END
                               BETWEEN 1 AND 4, FALSE) AS r3
      FROM t WHERE usable),
    v AS (
      SELECT doc_id, 1 AS rule, '{EXPIRATION_MESSAGE}' AS message FROM r WHERE NOT r1
      UNION ALL SELECT doc_id, 2, '{ENVIRONMENT_MESSAGE}' FROM r WHERE NOT r2
      UNION ALL SELECT doc_id, 3, '{CLUSTERING_MESSAGE}' FROM r WHERE NOT r3)"""
    VALUE_ERRORS = VALUES + "\nSELECT doc_id, CAST(rule AS INTEGER) AS rule, message FROM v\n"
    VERDICTS_BASE = VALUES.replace("\nWITH b AS (", "\nWITH b AS (", 1) + ",\ne AS (\n  " + "\n  UNION ALL\n  ".join(err_rows) + """),
    se AS (SELECT doc_id, list(message ORDER BY k) AS errs FROM e GROUP BY doc_id),
    ve AS (SELECT doc_id, list(message ORDER BY rule) AS errs FROM v GROUP BY doc_id),
    vd AS (
      SELECT t.doc_id,
             CASE WHEN NOT t.usable THEN ['Unparsable document']
                  WHEN se.errs IS NOT NULL THEN se.errs
                  ELSE coalesce(ve.errs, []::VARCHAR[]) END AS errors
      FROM t LEFT JOIN se USING (doc_id) LEFT JOIN ve USING (doc_id))"""
    VERDICTS = VERDICTS_BASE + "\nSELECT doc_id, len(errors) = 0 AS valid, errors FROM vd\n"
    ERROR_COUNTS = VERDICTS_BASE + """
    SELECT message, count(DISTINCT doc_id) AS documents
    FROM (SELECT doc_id, unnest(errors) AS message FROM vd) x GROUP BY message
    UNION ALL
    SELECT NULL, count(*) FROM vd WHERE len(errors) = 0
    """
    def truthy(path):
        tt = f"t{idx[path]}"
        s = f"json_extract_string(body, '$.{path}')"
        return (f"CASE {tt} WHEN 'bool' THEN {s} = 'true' "
                f"WHEN 'int' THEN try_cast({s} AS DOUBLE) <> 0 WHEN 'float' THEN try_cast({s} AS DOUBLE) <> 0 "
                f"WHEN 'str' THEN length({s}) > 0 WHEN 'list' THEN json_array_length(body, '$.{path}') > 0 "
                f"WHEN 'dict' THEN len(json_keys(body, '$.{path}')) > 0 ELSE FALSE END")
    fails = ", ".join(f"CASE WHEN NOT coalesce(({ok(p)}) AND ({truthy(p)}), FALSE) THEN '{name}' END"
                      for p, name in REQUIRED_VARIABLES)
    REQUIRED = TYPED + f""",
    f AS (SELECT doc_id, list_filter([{fails}], lambda x: x IS NOT NULL) AS names FROM t)
    SELECT doc_id, 'Missing required variables: ' || array_to_string(names, ', ') AS message
    FROM f WHERE len(names) > 0
    """
    return {"settings_structure_errors": STRUCTURE, "settings_type_errors": TYPES,
            "settings_value_errors": VALUE_ERRORS, "settings_verdicts": VERDICTS,
            "settings_error_counts": ERROR_COUNTS, "settings_required_variables": REQUIRED}


_SETTINGS_SQL = _settings_sql()
SETTINGS_STRUCTURE_ERRORS_SQL = _SETTINGS_SQL["settings_structure_errors"]
SETTINGS_TYPE_ERRORS_SQL = _SETTINGS_SQL["settings_type_errors"]
SETTINGS_VALUE_ERRORS_SQL = _SETTINGS_SQL["settings_value_errors"]
SETTINGS_VERDICTS_SQL = _SETTINGS_SQL["settings_verdicts"]
SETTINGS_ERROR_COUNTS_SQL = _SETTINGS_SQL["settings_error_counts"]
SETTINGS_REQUIRED_VARIABLES_SQL = _SETTINGS_SQL["settings_required_variables"]
