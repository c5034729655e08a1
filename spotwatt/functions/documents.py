"""Typed accessors for semi-structured JSON.

The feed rules distinguish missing keys from null values, and numbers from numeric strings. A struct
schema would lose those distinctions, so payloads are parsed to Spark's variant type once per row
and accessed through :class:`VariantDocument`.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a numeric string: a decimal with optional sign, point and exponent, or "nan".
NUMERIC_TEXT_PATTERN = r"\A(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|nan)\z"

# Variants store decimals of up to 38 digits exactly; all other numbers are stored as doubles.
INEXACT_NUMBER_PREFILTER_PATTERN = r"\d(?:[eE]|[\d.]{37})"
INEXACT_NUMBER_PATTERN = (
    r"-?+(?=[\d.]{38}|[\d.]++[eE])\d++(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
)
NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{INEXACT_NUMBER_PATTERN})[\d.-]++)*+)({INEXACT_NUMBER_PATTERN})'
# Prefix that marks a string as a quoted inexact number, JSON-encoded and regex-escaped.
NUMBER_MARKER = r"\\u0000number "

# Maps Spark type names to non-numeric JSON type names.
JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


@dataclass(frozen=True)
class VariantDocument:
    """A JSON value stored in a variant column. Only top-level keys are looked up.

    Attributes:
        name: Name of the variant column.
        root: JSON path to the value within that column.
        source: Name of the column containing the raw JSON string, if available.
    """

    name: str
    root: str = "$"
    source: str | None = None

    def value(self) -> Column:
        """Return the document as a variant."""
        return self._as("variant")

    def is_null(self) -> Column:
        """Check whether the document is the JSON value ``null``."""
        return F.is_variant_null(self._as("variant"))

    def is_object(self) -> Column:
        """Check whether the document is a JSON object; false for malformed JSON."""
        casts_to_struct = self._as("struct<>").isNotNull()
        if self.source is None:
            return casts_to_struct
        # Fast path: the first character is almost always enough, while the cast scans every field.
        return F.col(self.name).isNotNull() & (
            F.col(self.source).startswith("{") | casts_to_struct
        )

    def members(self) -> Column:
        """Return a JSON object as a map of variants, or null for any other type."""
        return self._as("map<string,variant>")

    def member(self, key: str, data_type: str = "variant") -> Column:
        """Return the key's value cast to ``data_type``, or null if missing or the cast fails."""
        return F.try_variant_get(self.name, f"{self.root}['{key}']", data_type)

    def has(self, key: str) -> Column:
        """Check whether the key exists, even if its value is null."""
        return self.member(key).isNotNull()

    def has_value(self, key: str) -> Column:
        """Check whether the key exists and has a non-null value."""
        return self.has(key) & ~F.is_variant_null(self.member(key))

    def is_empty_at(self, key: str) -> Column:
        """Check whether the key is missing or holds null, an empty string or an empty array."""
        string_value = F.coalesce(self.member(key, "string"), F.lit(""))
        return string_value.isin("", "[]") & ~self.text(key).eqNullSafe("[]")

    def text(self, key: str) -> Column:
        """Return the key's value if it is a string, else null. Only JSON strings cast to binary."""
        return self.member(key, "binary").cast("string")

    def printed(self, key: str) -> Column:
        """Return strings unchanged and other values as compact JSON; null if missing or null."""
        if self.source is None:
            return self.member(key, "string")
        source_value = F.get_json_object(self.source, f"$['{key}']")
        return F.coalesce(self.text(key), F.when(self.has_value(key), source_value))

    def number(self, key: str, booleans: bool = False) -> Column:
        """Cast a number or numeric string to double, else null. ``booleans`` allows true/false as 1/0."""
        excluded_types = ["STRING"] if booleans else ["STRING", "BOOLEAN"]
        is_numeric_type = ~F.schema_of_variant(self.member(key)).isin(excluded_types)
        is_numeric = is_numeric_type | self.text(key).rlike(NUMERIC_TEXT_PATTERN)
        return F.when(is_numeric, self.member(key, "double"))

    def to_json(self) -> Column:
        """Serialize the document to compact JSON. Spark serializes maps much faster than variants."""
        return F.coalesce(F.to_json(self.members()), F.to_json(self._as("variant")))

    def to_json_with(self, updates: Mapping[str, Column]) -> Column:
        """Serialize the object to JSON with ``updates`` applied. Null updates are ignored."""
        values = [
            F.coalesce(new.cast("variant"), self.member(key))
            for key, new in updates.items()
        ]
        updated_fields = F.map_from_arrays(F.lit(list(updates)), F.array(*values))
        non_null_updates = F.map_filter(
            updated_fields, lambda _, value: value.isNotNull()
        )
        unchanged_fields = F.map_filter(
            self.members(), lambda key, _: ~key.isin(*updates)
        )
        return F.to_json(F.map_concat(unchanged_fields, non_null_updates))

    def source_with(self, key: str, json_value: Column) -> Column:
        """Prepend a key to the raw JSON of a non-empty object that does not already contain it.

        This is much cheaper than :meth:`to_json_with`, which reserializes every field.
        """
        json_tail = F.substr(self.source, F.instr(self.source, "{") + 1)
        return F.concat(F.lit(f'{{"{key}": '), json_value, F.lit(", "), json_tail)

    def _as(self, data_type: str) -> Column:
        if self.root == "$" and data_type == "variant":
            return F.col(self.name)
        return F.try_variant_get(self.name, self.root, data_type)


def quote_inexact_numbers(json_text: Column) -> Column:
    """Quote and mark numbers that parsing would alter; null if the prefilter finds no candidates."""
    quoted = F.regexp_replace(
        json_text, NEXT_INEXACT_NUMBER_PATTERN, f'$1"{NUMBER_MARKER}$2"'
    )
    return F.when(json_text.rlike(INEXACT_NUMBER_PREFILTER_PATTERN), quoted)


def unquote_numbers(json_text: Column) -> Column:
    """Restore the original numeric literals quoted by :func:`quote_inexact_numbers`."""
    return F.regexp_replace(
        json_text, f'"{NUMBER_MARKER}({INEXACT_NUMBER_PATTERN})"', "$1"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.map_from_arrays(
        F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values()))
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
