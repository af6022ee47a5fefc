"""Strict parsing of a JSON object from a line of text.

``from_json`` alone is too permissive for counting: it ignores anything after the first value, so
two concatenated records, or a record with trailing garbage, would pass as one review. The line is
therefore parsed as the middle element of an array, between two random sentinels that input cannot
forge. It is exactly one object if and only if the whole array parses with its sentinels in place.

The parser also reformats numbers and rejects very long field names. In the rare lines where that
matters, both are wrapped in marked strings before parsing, and unwrapped afterwards.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from termsieve.functions.formatting import format_double

_MARKER = "~" + secrets.token_hex(6)
_SENTINEL_FIELD = "guard_" + secrets.token_hex(6)
_SENTINEL_JSON = f'{{"{_SENTINEL_FIELD}":""}}'

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "damaged",
    # By default, a long string, a long number or deep nesting would make a line malformed.
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# In bytes. This is the only parser limit that is not configurable.
_MAX_FIELD_NAME_LENGTH = 50_000

# NaN, Infinity and -Infinity are allowed. These variants are not, although the parser accepts them.
_UNSUPPORTED_INFINITY_LITERALS = ("INF", "+Infinity")

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
_NUMBER_PATTERN = rf"(?:{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|NaN|-?Infinity)(?=\s*+[,\]}}])"
_LONG_FIELD_NAME_PATTERN = r'"(?:[^"\\]|\\.){1000,}+"(?=\s*+:)'

# These delimiters turn a long field name into the value of a placeholder field.
_BEFORE_NAME = f'"<{_MARKER}":'
_AFTER_NAME = f',">{_MARKER}"'


def parse_with_sentinel(
    line: Column, members: Iterable[str], *, typed: bool = False
) -> Column:
    """Parse ``line`` between sentinels for the functions below, keeping only ``members``.

    With ``typed``, numbers are distinguished from strings in every line, which costs one more scan.
    """
    members = list(members)
    record_schema = StructType(
        [StructField(name, StringType()) for name in [*members, _SENTINEL_FIELD]]
    )
    schema = (
        StructType().add("items", ArrayType(record_schema)).add("damaged", StringType())
    )

    numbers_marked = _replace_outside_strings(
        line, _NUMBER_PATTERN, f'"{_MARKER}$2"', passes_over='[^-"0-9NI]'
    )
    long_names_marked = _replace_outside_strings(
        numbers_marked, _LONG_FIELD_NAME_PATTERN, f"{_BEFORE_NAME}$2{_AFTER_NAME}"
    )
    # A field name may also be written with Unicode escapes.
    non_string_pattern = (
        rf'"(?:{"|".join(map(re.escape, members))})"\s*+:\s*+[^"]|\\u00[4-7]'
    )
    preprocessed = (
        F.when(F.octet_length(line) > _MAX_FIELD_NAME_LENGTH, long_names_marked)
        .when(F.lit(typed) | line.rlike(non_string_pattern), numbers_marked)
        .otherwise(line)
    )
    wrapped = F.concat(
        F.lit(f'{{"items":[{_SENTINEL_JSON},'),
        preprocessed,
        F.lit(f",{_SENTINEL_JSON}]}}"),
    )
    return F.from_json(wrapped, schema, _JSON_OPTIONS)


def is_single_json_object(line: Column, parsed: Column) -> Column:
    """Test whether ``line`` is exactly one JSON object, given its ``parse_with_sentinel`` result."""
    items = parsed["items"]
    is_well_formed = (
        parsed["damaged"].isNull()
        & (F.size(items) == 3)
        & F.get(items, 0)[_SENTINEL_FIELD].isNotNull()
        & F.get(items, 1).isNotNull()
        & F.get(items, 2)[_SENTINEL_FIELD].isNotNull()
    )
    return F.coalesce(is_well_formed & ~_has_unsupported_infinity(line), F.lit(False))


def member_text(parsed: Column, member: str) -> Column:
    """Extract a top-level member: strings unchanged, null if missing or null, else compact JSON."""

    def unwrap_number(part: Column, index: Column) -> Column:
        number = F.substring_index(part, '"', 1)
        suffix = F.substr(part, F.length(number) + 2)
        return F.when(index == 0, part).otherwise(
            F.concat(_format_number_literal(number), suffix)
        )

    value = F.get(parsed["items"], 1)[member]
    json_text = F.when(
        value.startswith(_MARKER), F.concat(F.lit('"'), value)
    ).otherwise(value)
    names_restored = F.regexp_replace(json_text, f"{_BEFORE_NAME}|{_AFTER_NAME}", "")
    unwrapped = F.array_join(
        F.transform(F.split(names_restored, f'"{_MARKER}'), unwrap_number), ""
    )
    return F.when(value.contains(_MARKER), unwrapped).otherwise(value)


def integer_member(parsed: Column, member: str) -> Column:
    """Extract a member of a ``typed`` parse as bigint, or null if not a 64-bit JSON integer."""
    return _extract_marked_literal(parsed, member, _INTEGER_PATTERN).try_cast("bigint")


def finite_member(parsed: Column, member: str) -> Column:
    """Extract a member of a ``typed`` parse as double, or null if not a finite JSON number."""
    number = _extract_marked_literal(parsed, member, ".+").try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _extract_marked_literal(parsed: Column, member: str, pattern: str) -> Column:
    value = F.get(parsed["items"], 1)[member]
    return F.when(
        value.rlike(f"^{_MARKER}{pattern}$"), F.substr(value, F.lit(len(_MARKER) + 1))
    )


def _format_number_literal(literal: Column) -> Column:
    """Normalize a numeric literal: keep integers exact and format others as the nearest double."""
    number = literal.try_cast("double")
    return (
        F.when(literal == "-0", "0")
        .when(literal.rlike(f"^{_INTEGER_PATTERN}$"), literal)
        .when(
            F.abs(number) < float("inf"), format_double(number, number.cast("string"))
        )
        .otherwise(number.cast("string"))
    )


def _replace_outside_strings(
    line: Column, pattern: str, replacement: str, passes_over: str = '[^"]'
) -> Column:
    """Replace ``pattern``, captured as ``$2``. Each match starts where the previous one ended."""
    skip_pattern = f"(?:{passes_over}++|(?!{pattern}){_JSON_STRING_PATTERN})*+"
    return F.regexp_replace(line, rf"\G({skip_pattern})({pattern})", f"$1{replacement}")


def _has_unsupported_infinity(line: Column) -> Column:
    def contains_literal(text: Column) -> Column:
        has_inf, has_plus_infinity = (
            text.contains(literal) for literal in _UNSUPPORTED_INFINITY_LITERALS
        )
        return has_inf | has_plus_infinity

    # Run the cheap substring check first, so that almost all lines skip the string-stripping regex.
    without_strings = F.regexp_replace(line, _JSON_STRING_PATTERN, "")
    return F.when(contains_literal(line), contains_literal(without_strings)).otherwise(
        False
    )
