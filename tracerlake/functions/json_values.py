"""Strict, typed decoding of JSON documents held in string columns.

Bodies, or their elements, are parsed once into Spark's ``VARIANT`` type; every check below is a
built-in expression over it, so decoding runs inside whole-stage code
generation with no Python. Typing is exact, never coercing:

* integers: a JSON integer, or a string of an optional minus sign and digits,
  within 64 bits;
* booleans: JSON ``true`` or ``false`` only;
* timestamps: a string ``YYYY-MM-DD``, ``T`` or space, ``HH:MM:SS``, an
  optional fraction of up to six digits and an optional ``Z`` or
  ``+HH:MM``/``-HH:MM`` offset, none meaning UTC;
* strings: JSON strings only.

Absent keys and JSON nulls both decode to null; an element that breaks a
rule is reported by its first bad field in column order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# \z anchors at the very end: $ would also accept a trailing line break.
DIGITS = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
                  r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Follows the body when it is parsed; no document has such a key.
BODY_END = "end of body 5f0c9a7e"


def parse(body: Column) -> Column:
    """The body as a VARIANT; null for invalid JSON or duplicate keys.

    Spark's parser stops after the first value and ignores what follows. The
    body is therefore parsed as one of two members of an object: text after
    the value breaks the object or hides the second member.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(f',"{BODY_END}":0}}')))

    def unwrap(v: Column) -> Column:
        whole = (F.size(as_map(v)) == 2) & member(v, BODY_END).isNotNull()
        return F.when(whole, member(v, "body"))

    # A one-element transform parses the body once.
    return F.transform(F.array(wrapped), unwrap)[0]


def json_type(v: Column) -> Column:
    """The JSON type name of a variant: OBJECT<..>, ARRAY<..>, BIGINT, STRING,
    BOOLEAN, DECIMAL(..), DOUBLE, VOID for a JSON null; null when absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def member(v: Column, key: str) -> Column:
    """The value under a top-level key, as a variant; null when absent."""
    quoted = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{quoted}']", "variant")


def as_map(v: Column) -> Column:
    """An object as map<string, variant>; null for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """An array as array<variant>; null for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def top_level_names(body: Column) -> Column:
    """The top-level keys of an object body, or the elements of an array body as text.

    Null for any other body and for text that isn't JSON. Repeated keys are allowed.
    """
    end = F.lit(BODY_END)
    keyed = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{BODY_END}":0}}]')),
                        "array<map<string,string>>", STRICT_JSON)
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(f',["{BODY_END}"]]')), "array<array<string>>", STRICT_JSON)
    keys = F.transform(F.array(keyed), lambda v: F.when(
        (F.size(v) == 2) & F.map_contains_key(v[1], end), F.map_keys(v[0])))[0]
    elements = F.transform(F.array(listed), lambda v: F.when(
        (F.size(v) == 2) & F.array_contains(v[1], end), v[0]))[0]
    return F.coalesce(keys, elements)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "maxStringLen": str(2**31 - 1)}


def response_arrays(body: Column, names: Sequence[str], element: str = "variant") -> Column:
    """The named top-level arrays of a response body, read without holding the body as one value.

    Each array is split into elements while the text is read, so only single
    elements have to fit into a VARIANT, not the whole body. The result is a
    struct with a field per name: ``items`` (an array of ``element``, null unless
    the value is an array) and ``state``: 'unparsable' (not JSON, followed by other
    text, or not an object), 'missing', 'null', 'not_array', 'empty' or
    'items'. Of a repeated top-level key the last value counts; a key repeated
    inside an element makes the body unparsable, unless ``element`` is string,
    which takes elements as they are.
    """
    # Text after the value breaks this array or moves its last element.
    wrapped = F.concat(F.lit("["), body, F.lit(f',{{"{BODY_END}":0}}]'))
    quoted = [f"`{n}`" for n in names]

    def read(shape: str) -> Column:
        return F.from_json(wrapped, f"array<{shape}>", STRICT_JSON)

    def fields(element: str) -> str:
        return f"struct<{', '.join(f'{q}: array<{element}>' for q in quoted)}, `{BODY_END}`: int>"

    def ended(elements: Column, end: Column) -> Column:
        return F.coalesce((F.size(elements) == 2) & elements[0].isNotNull() & end.isNotNull(), F.lit(False))

    def states(split: Column) -> Column:
        first = split[0]
        all_arrays = F.coalesce(*[F.when(first[n].isNull(), F.lit(False)) for n in names], F.lit(True))
        # Only bodies that lack an array are read again, to learn why.
        again = F.array(F.when(~all_arrays, F.struct(read("map<string,string>").alias("text"),
                                                     read(fields("string")).alias("split"))))

        def classify(other: Column) -> Column:
            text, whole = other["text"], ended(split, split[1][BODY_END])
            broken = F.coalesce(*[F.when(first[n].isNull() & other["split"][0][n].isNotNull(), F.lit(True))
                                  for n in names], F.lit(False))
            usable = whole & (all_arrays | (ended(text, text[1][BODY_END]) & ~broken))
            return F.struct(*[F.struct(
                F.when(~usable, F.lit("unparsable"))
                .when(F.size(first[n]) > 0, F.lit("items")).when(first[n].isNotNull(), F.lit("empty"))
                .when(~F.map_contains_key(text[0], F.lit(n)), F.lit("missing"))
                .when(text[0][n].isNull(), F.lit("null")).otherwise(F.lit("not_array")).alias("state"),
                F.when(usable, first[n]).alias("items")).alias(n) for n in names])

        return F.transform(again, classify)[0]

    # A one-element transform reads the body once.
    return F.transform(F.array(read(fields(element))), states)[0]


def _field_parts(m: Column, name: str) -> Column:
    """The raw value of one field with its JSON type and text, computed once."""
    v = F.try_element_at(m, F.lit(name))
    return F.struct(v.alias("v"), json_type(v).alias("t"),
                    F.try_variant_get(v, "$", "string").alias("text"))


def _decode_value(p: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, invalid) from ``_field_parts``; absent and JSON null are valid nulls."""
    v, t, text = p["v"], p["t"], p["text"]
    present = v.isNotNull() & (t != "VOID")
    if isinstance(dtype, T.LongType):
        from_int = F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        from_text = F.when((t == "STRING") & text.rlike(DIGITS), text.try_cast("bigint"))
        value = F.coalesce(from_int, from_text)
    elif isinstance(dtype, T.BooleanType):
        value = F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    elif isinstance(dtype, T.TimestampType):
        zoned = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
        value = F.when((t == "STRING") & text.rlike(TIMESTAMP_TEXT),
                       zoned.try_cast("timestamp"))
    elif isinstance(dtype, T.StringType):
        value = F.when(t == "STRING", text)
    else:
        raise TypeError(f"no JSON decoding for {dtype}")
    invalid = F.coalesce(present & value.isNull(), F.lit(False))
    return value, invalid


def decode_array(items: Column, fields: Sequence[tuple[str, T.DataType]],
                 keep_keys: bool = False) -> Column:
    """Every element of an array of variants, decoded; null for a null array.

    Each element becomes a struct of the decoded fields (invalid ones null)
    and ``problem``: null for a clean element, else 'not_object',
    'unknown_key' (a key outside the declared set, case-sensitive) or
    'bad_value:<field>' for the first invalid field in column order. With
    ``keep_keys`` the struct also carries ``keys``, the element's own keys,
    so callers can tell an absent key from a JSON null.

    Decoding runs in stages over the array so that each element's object map
    and each field's type and text are computed once.
    """
    declared = F.array(*[F.lit(n) for n, _ in fields])
    objects = F.transform(items, lambda e: F.struct(
        as_map(e).alias("m"), is_object(e).alias("obj")))
    parts = F.transform(objects, lambda x: F.struct(
        x["obj"].alias("obj"), F.map_keys(x["m"]).alias("keys"),
        *[_field_parts(x["m"], n).alias(n) for n, _ in fields]))

    def decode(x):
        values, bad = [], []
        for name, dtype in fields:
            value, invalid = _decode_value(x[name], dtype)
            values.append(value.cast(dtype).alias(name))
            bad.append(F.when(invalid, F.lit(f"bad_value:{name}")))
        unknown = F.coalesce(F.size(F.array_except(x["keys"], declared)) > 0, F.lit(False))
        problem = (F.when(~x["obj"], F.lit("not_object"))
                   .when(unknown, F.lit("unknown_key"))
                   .otherwise(F.coalesce(*bad)))
        extra = [x["keys"].alias("keys")] if keep_keys else []
        return F.struct(*values, problem.alias("problem"), *extra)

    return F.transform(parts, decode)


def first_problem(decoded: Column) -> Column:
    """The problem of the lowest-position element that has one."""
    hit = F.try_element_at(F.filter(decoded, lambda d: d["problem"].isNotNull()), F.lit(1))
    return hit["problem"]


def all_clean(decoded: Column) -> Column:
    """True when every decoded element is clean (an empty array is clean)."""
    return F.forall(decoded, lambda d: d["problem"].isNull())


def decode_rows(df: DataFrame, element: str, fields: Sequence[tuple[str, T.DataType]],
                keep: Sequence[str]) -> DataFrame:
    """Decode one element per row (a variant column), as ``decode_array`` does
    per array element, keeping the ``keep`` columns.

    Runs as plain projections, which Spark compiles, rather than as lambdas
    inside higher-order functions; use it when the elements are exploded
    anyway.
    """
    keep = list(keep)
    e = F.col(element)
    s1 = df.select(*keep, as_map(e).alias("_m"), is_object(e).alias("_obj"))
    s2 = s1.select(*keep, "_obj", F.map_keys("_m").alias("_keys"),
                   *[_field_parts(F.col("_m"), n).alias(f"_p_{n}") for n, _ in fields])
    declared = F.array(*[F.lit(n) for n, _ in fields])
    values, bad = [], []
    for name, dtype in fields:
        value, invalid = _decode_value(F.col(f"_p_{name}"), dtype)
        values.append(value.cast(dtype).alias(name))
        bad.append(F.when(invalid, F.lit(f"bad_value:{name}")))
    unknown = F.coalesce(F.size(F.array_except(F.col("_keys"), declared)) > 0, F.lit(False))
    problem = (F.when(~F.col("_obj"), F.lit("not_object"))
               .when(unknown, F.lit("unknown_key"))
               .otherwise(F.coalesce(*bad)))
    return s2.select(*keep, *values, problem.alias("problem"))
