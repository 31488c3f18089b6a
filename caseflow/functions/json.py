"""JSON decoding helpers built from ``from_json`` and friends.

Spark's JSON reader accepts trailing text after a complete value, so validity is
checked with an end mark: an object becomes the first of two elements of an array, and an array
gets one more element.  Text that closes the array early hides the mark, and other stray text
breaks the parse.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false"}
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(value: Column) -> Column:
    """Binary message value as text, or null when it is null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_object_array(text: Column, schema: T.StructType) -> Column:
    """First step of :func:`object_from_array`: the text and an end mark wrapped in ``[...]`` and parsed."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), T.ArrayType(schema), STRICT)


def object_from_array(arr: Column) -> Column:
    """The single object of a wrapped parse; null unless the text was exactly one object."""
    return F.when((F.size(arr) == 2) & arr.getItem(0).isNotNull(), arr.getItem(0))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse text holding exactly one JSON object; null for anything else.

    Callers that read several fields should put the result in a column of its
    own first, so the parse runs once per row.
    """
    return object_from_array(parse_object_array(text, schema))


_END = '{"_end":"1"}'
_JSON_SPACE = " \t\r\n"


def _without_end_space(text: Column) -> Column:
    """``text`` without JSON white space at its end; trimming goes through every character, so most texts are spared it."""
    return F.when(reduce(or_, [text.endswith(space) for space in _JSON_SPACE]), F.rtrim(text, F.lit(_JSON_SPACE))).otherwise(text)


def parse_array(text: Column, element: T.DataType) -> Column:
    """First step of :func:`array_from_parse`: the array in ``text`` with an end mark as its last element, parsed.

    The mark replaces the bracket that ends the text, so it is in the array only if nothing follows that.
    """
    if isinstance(element, T.StructType):
        element = T.StructType([*element.fields, T.StructField("_end", T.StringType())])
    trimmed = _without_end_space(text)
    # the last byte is the bracket: cut as bytes, no character has to be counted
    inner = _without_end_space(F.left(trimmed.cast("binary"), F.octet_length(trimmed) - 1).cast("string"))
    marked = F.concat(inner, F.when(F.ltrim(inner, F.lit(_JSON_SPACE)) == "[", "").otherwise(","), F.lit(_END + "]"))
    return F.when(F.ltrim(text, F.lit(_JSON_SPACE)).startswith("[") & trimmed.endswith("]"), F.from_json(marked, T.ArrayType(element), STRICT))


def array_from_parse(parsed: Column, element: T.DataType) -> Column:
    """Elements of a parse with an end mark; null unless the text was exactly one array of such elements."""
    last = F.try_element_at(parsed, F.lit(-1))
    ended = last["_end"] == "1" if isinstance(element, T.StructType) else last == _END
    return F.when(ended, F.slice(parsed, 1, F.size(parsed) - 1))


def is_array_text(text: Column) -> Column:
    """True when the text is one complete JSON array (nothing before or after)."""
    return array_from_parse(parse_array(text, T.StringType()), T.StringType()).isNotNull()


def array_elements(text: Column) -> Column:
    """Elements of a JSON array as raw JSON texts (null unless ``text`` is an array)."""
    return array_from_parse(parse_array(text, T.StringType()), T.StringType())


def counter(text: Column) -> Column:
    """A 64-bit counter: absent, null or unreadable values give 0."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))


def id_or_zero(text: Column) -> Column:
    """A 32-bit id: absent, null or unreadable values give 0."""
    return F.coalesce(text.try_cast("int"), F.lit(0))


def variant_type(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``VOID`` for JSON null...)."""
    return F.schema_of_variant(v)


def variant_string(v: Column) -> Column:
    """The value when the variant holds a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def variant_integer(v: Column) -> Column:
    """A JSON integer, or a JSON string holding one, as BIGINT; null otherwise."""
    t = variant_type(v)
    return (F.when(t.isin(*INTEGER_VARIANT_TYPES), F.try_variant_get(v, "$", "bigint"))
            .when(t == "STRING", F.variant_get(v, "$", "string").try_cast("bigint")))


def compute_once(df):
    """Evaluate every column of ``df`` once per row, before any later filter.

    The optimizer pushes filters through projections by substituting the
    projected expressions, which would run a JSON parse again inside each
    filter.  Filters are never pushed below a generator on its own output, so
    the columns pass through a one-element ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
