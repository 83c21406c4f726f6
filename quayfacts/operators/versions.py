"""Upserts that resolve the current version of each row from a snapshot and later exports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.copies import find_duplicate_keys, diff_row_counts
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.operators.ranking import top_k_per_key
from quayfacts.scratch import materialize


class UpsertResult(NamedTuple):
    """A table's ``current`` rows after an upsert, and the ``changed`` rows that were added or removed."""

    current: DataFrame
    changed: DataFrame


def get_latest_versions(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row with the latest ``_export_timestamp`` for each key, preferring updates on ties."""
    versions = existing.withColumn("_is_update", F.lit(False)).unionByName(
        updates.withColumn("_is_update", F.lit(True))
    )
    latest_first = [F.desc("_export_timestamp"), F.desc("_is_update")]
    return top_k_per_key(versions, keys, latest_first, 1, "_age").drop(
        "_is_update", "_age"
    )


def upsert_versions(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> UpsertResult:
    """Upsert using ``get_latest_versions``. Keys with one row and no update, usually the majority, are not shuffled."""
    affected_keys = KeyFilter.of(
        find_duplicate_keys(existing, keys).union(updates.select(*keys)), keys
    )
    before = materialize(affected_keys.inside(existing).distinct())
    after = materialize(get_latest_versions(before, updates, keys))
    return UpsertResult(
        affected_keys.outside(existing).unionByName(after),
        diff_row_counts(after, before).select("row.*"),
    )
