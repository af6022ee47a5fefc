"""Review inserts, updates and deletes, which may be duplicated or arrive out of order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.operators.joins import SideTable
from termsieve.operators.ranking import top_k_per_group
from termsieve.session import checkpoint

# Metadata of the last edit applied to a stored review. Deleted reviews are kept as tombstones,
# so that an older edit cannot restore them.
EDIT_METADATA_SCHEMA = "edit_id bigint, edited_at timestamp_ntz, is_delete boolean"


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per ``review_id``, by ``edited_at`` and then highest ``edit_id``."""
    newest_first = [F.desc("edited_at"), F.desc("edit_id")]
    return top_k_per_group(edits, ["review_id"], newest_first, 1).drop("rank")


def with_null_edit_metadata(reviews: DataFrame) -> DataFrame:
    """Add the default edit metadata for reviews that have never been edited."""
    return reviews.withColumns(
        {"edit_id": F.lit(None), "edited_at": F.lit(None), "is_delete": F.lit(False)}
    )


def get_unapplied_edits(
    edits: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each review's latest edit, unless that edit or a newer one is already applied.

    ``lookup_fn`` returns the stored reviews for a checkpointed DataFrame with a ``review_id``.
    """
    version = F.struct("edited_at", "edit_id")
    latest_edits = checkpoint(get_latest_edits(edits))
    applied = lookup_fn(latest_edits).where(F.col("edit_id").isNotNull())
    return (
        latest_edits.join(
            applied.select("review_id", version.alias("_seen")), "review_id", "left"
        )
        .where(F.col("_seen").isNull() | (version > F.col("_seen")))
        .drop("_seen")
    )


def build_before_after_table(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Combine pre- and post-edit reviews in one table, flagged by ``is_before`` and ``is_after``.

    An unedited review has one row with both flags set, so its text is processed only once.
    """
    columns = ["review_id", "category", "review_text"]
    latest_edits = checkpoint(get_latest_edits(edits))
    edited_ids = SideTable(latest_edits.select("review_id", "edit_id"), is_stored=True)
    existing = reviews.join(edited_ids.for_join(), "review_id", "left").select(
        *columns,
        F.lit(True).alias("is_before"),
        F.col("edit_id").isNull().alias("is_after"),
    )
    upserts = latest_edits.where(~F.col("is_delete")).select(
        *columns, F.lit(False), F.lit(True)
    )
    return existing.union(upserts)
