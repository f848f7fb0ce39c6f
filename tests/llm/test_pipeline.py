from __future__ import annotations

import importlib
import os

import pytest


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    pipeline = importlib.import_module("corpus_pipeline")
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
    assert 0 < docs.select("doc_id").distinct().count() < before
    tokens = pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_runs_on_odd_rows(spark, data_dir, folder):
    pipeline = importlib.import_module("corpus_pipeline")
    assert pipeline.run(spark, os.path.join(data_dir, folder)).count() > 0
