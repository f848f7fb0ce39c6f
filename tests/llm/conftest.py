from __future__ import annotations

import pytest

# Made-up texts: empty, repeated, short, very long, with a null and characters beyond ASCII.
WORDS = "the river ran past an old stone mill where nobody had worked since the last war ended in spring".split()


@pytest.fixture
def odd_docs(spark):
    base = " ".join(WORDS * 12)
    rows = [
        (1, base, "a", "x"),
        (2, base, "a", "x"),
        (3, base.replace("mill", "barn", 1), "b", "x"),
        (4, None, None, "x"),
        (5, "", "a", None),
        (6, "Grüße,\t  世界 \x00 !!\n\n  'll don't 12345", "c", "x"),
        (7, "x" * 5000, "c", "x"),
        (8, " ".join(reversed(WORDS * 300)), "b", "x"),
        (9, "  two   words ", None, "x"),
        (9, "  two   words ", None, "x"),
    ]
    # `fp`, `size` and `node` clash with names that the operators use themselves.
    return spark.createDataFrame([(*r, 0, "s", 1.5) for r in rows], "doc_id long, text string, source string, lang string, fp int, size string, node double")
