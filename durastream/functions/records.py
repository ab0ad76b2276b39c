"""The declared zip-code record schema and its decoding.

Landed record files hold one JSON object per line.  The schema is declared,
never inferred: ``RecordNumber`` is a 32-bit integer and the fifteen other
fields are text.  Decoding rules:

* a JSON number or boolean in a text field keeps its text exactly as written
  (``35.50`` stays ``"35.50"``; Spark's parser alone would print ``35.5``);
* a value of the wrong type nulls only that field, and ``RecordNumber`` is
  null unless it is a JSON integer within 32 bits;
* undeclared fields are dropped and absent fields are null;
* a line that is not exactly one JSON object decodes to a row of nulls.

Everything is a Column expression, so decoding runs JVM-side inside
whole-stage codegen for batch and streaming reads alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The sixteen declared record fields, in their declared order.
RECORD_FIELDS = [
    "RecordNumber", "Zipcode", "ZipCodeType", "City", "State", "LocationType",
    "Lat", "Long", "Xaxis", "Yaxis", "Zaxis", "WorldRegion", "Country",
    "LocationText", "Location", "Decommisioned",
]
TEXT_FIELDS = RECORD_FIELDS[1:]

RECORD_SCHEMA = StructType(
    [StructField("RecordNumber", IntegerType(), True)]
    + [StructField(name, StringType(), True) for name in TEXT_FIELDS]
)

# Strict JSON: no single quotes, no NaN or Infinity, no leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}

# JSON insignificant white space.
_JSON_WS = "[ \\t\\r\\n]*"
# A JSON number token, after anything that is not one; strings are passed over whole.
_NEXT_NUMBER = (
    r'(\G(?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def is_blank(raw: Column) -> Column:
    """True for an empty line or one of only white space."""
    return F.regexp_like(raw, F.lit(r"^\s*$"))


def is_json_value(text: Column) -> Column:
    """True when the text is exactly one complete JSON value of any type.

    The parser stops at the end of an array, so a mark of the line's own
    must still follow the value.
    """
    mark = F.xxhash64(text).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", JSON_OPTIONS)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == mark), F.lit(False))


def is_json_object(raw: Column) -> Column:
    """True when the line, with surrounding white space removed, is exactly
    one complete JSON object."""
    return F.regexp_like(raw, F.lit(f"^{_JSON_WS}\\{{")) & is_json_value(raw)


def quote_numbers(raw: Column, mark: Column | None = None) -> Column:
    """The JSON text with every number put in quotes, so that parsing it as
    text keeps the number as written; behind a ``mark`` (digits), if given."""
    quoted = '$1"$2"' if mark is None else F.concat(F.lit('$1"'), mark, F.lit('$2"'))
    return F.regexp_replace(raw, F.lit(_NEXT_NUMBER), quoted)


def decode_record(raw: Column) -> Column:
    """Decode one JSON line into a struct of the sixteen declared fields.

    A line that is not one JSON object gives a struct of nulls, never a null
    struct, so that it still counts as a record under the null key.  Prefer
    :func:`decode_frame` on DataFrames: it parses each line once, whereas
    this single expression repeats the parse inside every field's branch.
    """
    parsed, exact = (F.from_json(text, RECORD_SCHEMA, JSON_OPTIONS) for text in (raw, quote_numbers(raw)))
    return _fields(parsed, exact, is_json_object(raw))


def _fields(parsed: Column, exact: Column, ok: Column, schema: StructType = RECORD_SCHEMA) -> Column:
    """The fields of ``schema`` from the line as it is (``parsed``) and with its
    numbers in quotes (``exact``), which would also change an object given
    for a text field."""
    fields = []
    for name in schema.names:
        value = parsed[name]
        if isinstance(schema[name].dataType, StringType):
            value = F.when(F.regexp_like(value, F.lit(r"^[\[{]")), value).otherwise(exact[name])
        fields.append(F.when(ok, value).alias(name))
    return F.struct(*fields)


def decode_frame(df: DataFrame, column: str, keep: Sequence[str],
                 fields: Sequence[str] | None = None, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """``keep`` columns of ``df`` plus the ``fields`` of ``schema`` (all by
    default) decoded from the JSON text in ``column``.

    The parse and the validity check are computed in their own projection,
    so each line is parsed once however many fields read from it, and the
    parse schema holds only the fields asked for.
    """
    keep, fields = list(keep), list(schema.names if fields is None else fields)
    schema = StructType([schema[name] for name in fields])
    raw = F.col(column)
    staged = df.select(
        *keep,
        F.from_json(raw, schema, JSON_OPTIONS).alias("_parsed"),
        F.from_json(quote_numbers(raw), schema, JSON_OPTIONS).alias("_exact"),
        is_json_object(raw).alias("_ok"),
    )
    record = _fields(F.col("_parsed"), F.col("_exact"), F.col("_ok"), schema)
    return staged.select(*keep, record.alias("_r")).select(
        *keep, *[F.col(f"_r.{name}").alias(name) for name in fields]
    )


def record_number_present(raw: Column) -> Column:
    """True when the line gives RecordNumber a value other than JSON null."""
    return F.get_json_object(raw, "$.RecordNumber").isNotNull()


def line_problem(raw: Column, record_number: Column) -> Column:
    """Why a non-blank line cannot be ingested: 'malformed' when it is not one
    JSON object, 'bad_type' when its RecordNumber is present but not a JSON
    integer within 32 bits, else null.  ``record_number`` is the decoded
    RecordNumber of the line."""
    return (
        F.when(~is_json_object(raw), F.lit("malformed"))
        .when(record_number.isNull() & record_number_present(raw), F.lit("bad_type"))
    )
