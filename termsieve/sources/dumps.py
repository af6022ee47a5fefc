"""Parse and validate review dumps: JSON Lines with one review per line, possibly malformed.

Every function takes a DataFrame with ``raw_line`` and passes its other columns through, so it works
on files, tables and streams alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions import strict_json

VALID = "valid"
EMPTY_OBJECT = "empty_object"

BYTE_ORDER_MARK = "\ufeff"

# Output column -> member of the JSON object.
REVIEW_FIELDS = {"category": "category", "review_text": "reviewText"}
TEXT_FIELDS = {**REVIEW_FIELDS, "summary": "summary"}
INTEGER_FIELDS = {
    "product_id": "productID",
    "reviewer_id": "reviewerID",
    "unix_time": "unixReviewTime",
}
NUMBER_FIELDS = {"rating": "overall"}

TYPED_REVIEW_SCHEMA = (
    "category string, review_text string, summary string, "
    "product_id bigint, reviewer_id bigint, unix_time bigint, rating double"
)


def validate_lines(
    lines: DataFrame, members: Mapping[str, str] = REVIEW_FIELDS
) -> DataFrame:
    """Parse each line once, adding a ``verdict`` column and ``members`` as raw string columns.

    The verdict is ``blank``, ``not_object``, ``malformed``, ``empty_object`` or ``valid``. Members
    that are missing or of an unexpected type never make a line invalid. Spark drops a byte-order
    mark at the start of a file, so it is ignored at the start of any line.
    """
    return _with_validation_status(lines, members.values()).select(
        *lines.columns, "verdict", *_read(strict_json.member_text, members)
    )


def parse_valid_reviews(
    lines: DataFrame,
    members: Mapping[str, str] = REVIEW_FIELDS,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Return the valid lines with ``members`` extracted. ``keep_empty`` also accepts ``{}``."""
    accepted = [VALID, EMPTY_OBJECT] if keep_empty else [VALID]
    return (
        validate_lines(lines, members)
        .where(F.col("verdict").isin(accepted))
        .drop("verdict")
    )


def parse_typed_reviews(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``TYPED_REVIEW_SCHEMA``; numeric fields of the wrong type are null."""
    members = [*TEXT_FIELDS.values(), *INTEGER_FIELDS.values(), *NUMBER_FIELDS.values()]
    validated = _with_validation_status(lines, members, typed=True)
    return validated.where(F.col("verdict") == VALID).select(
        *_read(strict_json.member_text, TEXT_FIELDS),
        *_read(strict_json.integer_member, INTEGER_FIELDS),
        *_read(strict_json.finite_member, NUMBER_FIELDS),
    )


def _with_validation_status(
    lines: DataFrame, members: Iterable[str], *, typed: bool = False
) -> DataFrame:
    line = F.ltrim("raw_line", F.lit(BYTE_ORDER_MARK))
    # The explode blocks predicate pushdown, which would parse each line a second time.
    parsed = F.explode(
        F.array(strict_json.parse_with_sentinel(line, members, typed=typed))
    )
    status = _validation_status(
        line, strict_json.is_single_json_object(line, F.col("_parsed"))
    )
    return lines.withColumn("_parsed", parsed).withColumn("verdict", status)


def _read(
    extractor: Callable[[Column, str], Column], members: Mapping[str, str]
) -> list[Column]:
    return [
        extractor(F.col("_parsed"), member).alias(name)
        for name, member in members.items()
    ]


def _validation_status(line: Column, is_object: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t"))
    # A JSON object is non-empty if and only if it contains a double quote.
    return (
        F.when(is_object, F.when(line.contains('"'), VALID).otherwise(EMPTY_OBJECT))
        .when(trimmed == "", "blank")
        .when(trimmed.startswith("{"), "malformed")
        .otherwise("not_object")
    )
