"""Row validation rules for ratings, updates and requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite


def has_ids() -> Column:
    """True if neither ``user_id`` nor ``item_id`` is null or empty. Ids are never trimmed."""
    user, item = F.col("user_id"), F.col("item_id")
    return user.isNotNull() & (user != "") & item.isNotNull() & (item != "")


def is_valid_rating() -> Column:
    """True if the row has both ids and finite ``stars``. Stars outside 1 to 5 are allowed."""
    return has_ids() & is_finite(F.col("stars"))


def is_valid_update() -> Column:
    """True if the row is a valid rating with a non-null ``rated_at``."""
    return is_valid_rating() & F.col("rated_at").isNotNull()


def is_timed_request() -> Column:
    """True if the row has both ids and a non-null ``requested_at``."""
    return has_ids() & F.col("requested_at").isNotNull()


def update_rejection_reason() -> Column:
    """Return the rejection reason for an invalid update, or null for a valid one."""
    return (
        F.when(~has_ids(), "missing_id")
        .when(~is_finite(F.col("stars")), "bad_stars")
        .when(F.col("rated_at").isNull(), "missing_rated_at")
    )
