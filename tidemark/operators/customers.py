"""Customer master models: cleaned names and emails, summary, latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import email_domain, full_name
from tidemark.operators.ordering import ordered_positions

RAW_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "updated_at"]


def customers(raw: DataFrame) -> DataFrame:
    """Customer model, one row per raw row: id, names, ``full_name`` (first, one
    space, last; NULL if either is NULL) and ``email_lower``."""
    return raw.select(
        "customer_id", "first_name", "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        F.lower("email").alias("email_lower"),
    )


def customer_summary(customers_df: DataFrame) -> DataFrame:
    """Id, full name, lower-case email, email domain and name length (characters)."""
    return customers_df.select(
        "customer_id", "full_name", "email_lower",
        email_domain(F.col("email_lower")).alias("email_domain"),
        F.length("full_name").cast("bigint").alias("name_length"),
    )


def latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col`` (exact copies
    count once). Different rows tied at the top are told apart by their values
    in column order (NULL lowest), so reruns pick the same row.

    ``max_by`` is a partial aggregate, so a key with many versions is combined
    map-side instead of being sorted in one task.
    """
    others = [c for c in df.columns if c != key]
    payload = [F.col(c) for c in others]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*payload), F.struct(F.col(version_col), *payload)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def customer_latest(raw: DataFrame) -> DataFrame:
    """The latest extracted version of each customer, columns as given."""
    return latest_version(raw.select(*RAW_CUSTOMER_COLUMNS), "customer_id", "updated_at").select(
        *RAW_CUSTOMER_COLUMNS)


def customer_history(raw: DataFrame) -> DataFrame:
    """Each state of a customer's name and email with the period in which it held.

    A version equal to the one just before it begins no new state; values compare exactly and NULL equals NULL.
    ``valid_to`` is when the next state begins, NULL for the current one, so the periods of a customer neither overlap
    nor leave a gap. Rows equal in ``customer_id`` and ``updated_at`` are copies. A customer with very many versions is
    spread over several tasks.
    """
    state = ["first_name", "last_name", "email"]
    versions = (raw.dropDuplicates(["customer_id", "updated_at"])
                .select("customer_id", *state, F.col("updated_at").alias("valid_from"), F.struct(*state).alias("state")))
    ordered = ordered_positions(versions, [F.col("valid_from")], ["customer_id"], previous=["state"])
    begun = ordered.where((F.col("position") == 1) | ~F.col("state").eqNullSafe(F.col("prev_state")))
    # Backwards in time, the state before is the next one.
    back = ordered_positions(begun.select("customer_id", *state, "valid_from"), [F.col("valid_from").desc()], ["customer_id"],
                             previous=["valid_from"])
    return back.select("customer_id", *state, "valid_from", F.col("prev_valid_from").alias("valid_to"))
