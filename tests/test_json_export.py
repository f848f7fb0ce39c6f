"""JSON-lines export: what the files hold and what comes back."""

from __future__ import annotations

import json

from devpulse.functions.json import json_lines


def test_lines_hold_the_document_itself(spark, scratch):
    # Made-up rows: quotes, braces, a line break, long decimals and nulls.
    documents = {
        "a}": '{"list":[{"n":1,"t":"say \\"hi\\"\\n}"}],"none":null}',
        'b"$1\\': "[]",
        None: '[{"price":0.1234567890123456789,"big":12345678901234567890}]',
        "no document": None,
    }
    rows = spark.createDataFrame(list(documents.items()), "login string, json string")
    back = json_lines(rows, f"{scratch}/export")
    assert {r.login: r.json for r in back.collect()} == documents
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/export").collect()]
    assert {x["login"]: x["json"] for x in lines} == {k: v and json.loads(v) for k, v in documents.items()}


def test_no_rows_give_no_lines(spark, scratch):
    rows = spark.createDataFrame([], "login string, json string")
    assert json_lines(rows, f"{scratch}/export").count() == 0
