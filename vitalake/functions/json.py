"""Reading fields out of JSON documents held in text columns.

Documents are parsed once into a variant and every field is read from it by
path, so a document is never re-parsed per field. Text that is not valid
JSON gives a null variant (or fails with ``on_error='raise'``). A variant keeps
the value of a number but not its digits, and sorts keys; where a text field
holds such a value, its text is taken from the document as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_JSON_OBJECT_START = r"^[ \t\n\r]*\{"
_END = "end of document"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_column(c: str | Column, on_error: str = "null") -> Column:
    """Parse JSON text to a variant; bad JSON is null, or an error with ``on_error='raise'``."""
    if on_error == "raise":
        return F.parse_json(_col(c))
    if on_error != "null":
        raise ValueError("on_error must be 'raise' or 'null'")
    return F.try_parse_json(_col(c))


def object_variant(text: str | Column) -> Column:
    """The parsed variant when the text is one JSON object, else null; the last of repeated keys counts.

    The parser ignores what follows a document. So the text is parsed as the first of two
    elements of an array: anything after the object breaks the array or moves its end.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = _col(text)
    framed = F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_END}"]')))

    def single(v: Column) -> Column:
        ends = (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(ends, F.try_variant_get(v, "$[0]", "variant"))

    # As the argument of a function the parsed document is computed once, in filters too.
    return F.when(t.rlike(_JSON_OBJECT_START), F.transform(F.array(framed), single)[0])


def json_value(v: Column, path: str) -> Column:
    """The variant at ``path``; null when any step is absent or has the wrong shape."""
    return F.try_variant_get(v, path, "variant")


#: A number outside of strings, with what stands between it and the number before.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: A number kept as a string, as compact JSON text shows it.
_KEPT_NUMBER = r'"\\u0000(-?[0-9][0-9.eE+-]*+)"'


def _as_written(text: Column, path: str) -> Column:
    """The compact text of the value at ``path`` with the digits of numbers and the order of keys as in ``text``.

    Numbers are parsed as strings that start with a null character, which is taken off again.
    """
    schema = "string"
    for name in reversed(path.removeprefix("$.").split(".")):
        schema = f"struct<`{name}`: {schema}>"
    value = F.from_json(F.regexp_replace(text, _NUMBER, r'$1"\\u0000$2"'), schema)
    for name in path.removeprefix("$.").split("."):
        value = value[name]
    return F.ltrim(F.regexp_replace(value, _KEPT_NUMBER, "$1"), F.lit("\0"))


def json_string(v: Column, path: str, text: Column | None = None) -> Column:
    """A JSON string exactly as written; other JSON values as compact JSON text; JSON null is null.

    With the ``text`` that ``v`` was parsed from, numbers keep their digits and objects the order of
    their keys. This reads the text again, but only for values that are not strings. The
    ``path`` then names keys only.
    """
    plain = F.try_variant_get(v, path, "string")
    if text is None:
        return plain
    # Only numbers, objects and arrays can differ from what was written, and few strings start like one.
    # Digits and the minus sign sort before a colon; a number too large for a double is infinite.
    suspect = (plain < ":") | plain.startswith("{") | plain.startswith("[") | (plain == "Infinity")
    differs = suspect & (F.schema_of_variant(json_value(v, path)) != "STRING")
    return F.when(differs, _as_written(text, path)).otherwise(plain)


def json_boolean(v: Column, path: str) -> Column:
    """True or false only for JSON ``true``/``false``; text such as ``"true"`` is null."""
    j = F.to_json(json_value(v, path))
    return F.when(j == "true", F.lit(True)).when(j == "false", F.lit(False))


def json_integer(v: Column, path: str) -> Column:
    """A JSON integer number as bigint; strings, fractions and out-of-range numbers are null."""
    return F.regexp_extract(F.to_json(json_value(v, path)), "^-?[0-9]+$", 0).try_cast("bigint")


_READERS = {"string": json_string, "boolean": json_boolean, "bigint": json_integer}


@dataclass(frozen=True)
class JsonField:
    """An output column read from a JSON path, as ``string``, ``boolean`` or ``bigint``."""

    name: str
    path: str
    kind: str = "string"

    def read(self, v: Column, text: Column | None = None) -> Column:
        if self.kind == "string":
            return json_string(v, self.path, text).alias(self.name)
        if self.kind in _READERS:
            return _READERS[self.kind](v, self.path).alias(self.name)
        return F.try_variant_get(v, self.path, self.kind).alias(self.name)


def json_objects(v: Column, array_path: str, field: JsonField) -> Column:
    """The ``field`` of each JSON object in the array at ``array_path``, as an array.

    Elements that are not objects (such as ``[]``) are left out; an object without the
    field gives null. It is null for null documents and where there is no array.
    """
    elements = F.try_variant_get(v, array_path, "array<variant>")
    objects = F.filter(elements, lambda x: F.try_variant_get(x, "$", "map<string, variant>").isNotNull())
    return F.transform(objects, field.read)
