"""Deterministic ids for appended rows.

Random UUIDs and ``monotonically_increasing_id`` change between runs and task
retries, so a rerun would append a second copy.  Ids are hashes of each row's
natural key instead: the same row always gets the same id, on any executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric ids of appended rows lie in [2**62, 2**63), above any sequence the
# stores were filled with.
_HASH_ID_BASE = 1 << 62
_HASH_ID_MASK = (1 << 62) - 1


def uuid_from_key(*key: Column) -> Column:
    """A UUID-shaped text id (version 8, name-based) from a natural key."""
    digest = F.sha2(F.to_json(F.struct(*key)), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("8"), F.substring(digest, 14, 3)),
        F.concat(F.lit("a"), F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def long_from_key(*key: Column) -> Column:
    """A positive 63-bit id from a natural key, at or above 2**62."""
    return (F.xxhash64(*key).bitwiseAND(F.lit(_HASH_ID_MASK))) + F.lit(_HASH_ID_BASE)
