from __future__ import annotations

from pyspark.sql import functions as F

from devpulse.llm import common


def test_chosen_rows_stay_in_place(spark):
    docs = spark.range(0, 20_000, 1, 3).select("id", F.col("id").cast("string").alias("n"), F.lit(0).alias("doc"))
    rows = common.numbered(docs, "numbered")
    choices = rows.where("doc.id % 7 < 3").select("block", "at", F.expr("int(doc.id % 7)").alias("n"))
    taken = common.chosen(rows, choices)
    assert taken.columns == docs.columns
    expected = sorted(i for i in range(20_000) for _ in range(i % 7 if i % 7 < 3 else 0))
    assert sorted(r.id for r in taken.collect()) == expected
    # The texts' side of the join is read by bucket; only the lists of choices are exchanged.
    plan = taken._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert common.chosen(common.numbered(docs.limit(0), "numbered"), choices).count() == 0
