"""Repository names as projects list them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of API-style repository URLs; one leading copy is removed.
API_REPO_PREFIX = "https://api.github.com/repos/"

# Characters with the Unicode White_Space property, stripped from both ends of
# each listed repository.
WHITE_SPACE = (
    "\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_EDGE_SPACE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
_PREFIX = "^" + API_REPO_PREFIX.replace(".", "\\.").replace("/", "\\/")


def strip_space(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def clean_repo_name(piece: Column) -> Column:
    """Strip white space from both ends, then remove one leading API prefix."""
    return F.regexp_replace(strip_space(piece), _PREFIX, "")


def repo_names(listing: Column) -> Column:
    """The clean, non-empty names of a comma-separated repository list.

    A null list gives an empty array.  Forms other than ``ORG/NAME`` and the
    API URL (for instance a web URL) are kept as they are.
    """
    pieces = F.split(F.coalesce(listing, F.lit("")), ",")
    cleaned = F.transform(pieces, clean_repo_name)
    return F.filter(cleaned, lambda name: name != F.lit(""))
