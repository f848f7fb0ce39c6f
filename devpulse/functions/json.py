"""JSON-lines export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strict_json(text: Column, kind: str, end: str, is_end) -> Column:
    """A JSON text as ``kind``; null when it doesn't parse or when anything follows the value.

    Spark ignores what follows a complete value.  The text is therefore parsed as the
    first of two array elements, of which ``end`` is the second and passes ``is_end``.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), f"array<{kind}>")
    return F.when((F.size(both) == 2) & is_end(F.get(both, 1)), F.get(both, 0))


def json_lines(exported: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per row to ``path`` and return the rows read back.

    The column ``json`` holds a JSON text; its value becomes part of the line itself,
    so a reader parses each line once.  The rows returned have it as text again.
    The caller sees exactly what was written, and the plan's lineage ends at
    the written folder.
    """
    others = F.to_json(F.struct(*[c for c in exported.columns if c != "json"]), {"ignoreNullFields": "false"})
    line = F.concat(F.regexp_replace(others, r"\}\z", ',"json":'), F.coalesce("json", F.lit("null")), F.lit("}"))
    exported.select(line.alias("value")).write.mode("errorifexists").text(path)
    return exported.sparkSession.read.schema(exported.schema).json(path)
