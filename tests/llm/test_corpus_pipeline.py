"""The stages from raw documents to token ids on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, spans string"


def _words(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("abcdefghijklm", k=rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: every fifth document is poor and says so, 500 to 504 are
    near copies of 1, 510 holds a benchmark item, 520 a made-up address."""
    rnd = random.Random(11)
    item = _words(rnd, 30)
    texts = {i: _words(rnd, 120) + (" awfulword" if i % 5 == 0 else "") for i in range(400)}
    texts |= {500 + i: texts[1] for i in range(5)}
    texts |= {510: f"{_words(rnd, 90)} {item} {_words(rnd, 40)}", 520: f"{_words(rnd, 120)} me@example.org", 530: "", 531: None}
    rows = [(i, t, f"site{i % 3}", "en", None if t is None else len(t), "clash") for i, t in texts.items()]
    rows += [rows[2], rows[2], (None, _words(rnd, 100), None, None, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 > 0), None) for i in range(400)] + [(None, 1, 0), (999, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_does_its_work_and_keeps_the_columns(spark, folder):
    docs = _documents(spark, folder)
    before = sorted(map(repr, docs.collect()))
    good = pipeline.keep_good(spark, docs, folder)
    poor = {i for i in range(0, 400, 5)}
    assert good.schema == docs.schema
    assert sorted(map(repr, good.collect())) == [r for r in before if not any(r.startswith(f"Row(doc_id={i},") for i in poor)]

    distinct = pipeline.keep_distinct(spark, docs, folder)
    ids = [r.doc_id for r in distinct.collect()]
    assert distinct.columns == docs.columns and len(ids) == len(set(ids))
    assert len({1, *range(500, 505)} & set(ids)) == 1 and len({530, 531} & set(ids)) == 1 and {2, 510, 520, None} <= set(ids)

    clean = pipeline.keep_uncontaminated(spark, docs, folder)
    assert clean.columns == docs.columns
    assert sorted(map(repr, clean.collect())) == [r for r in before if not r.startswith("Row(doc_id=510,")]

    hidden = pipeline.hide_personal_data(spark, docs, folder)
    rows = {r.doc_id: r for r in hidden.collect()}
    assert hidden.columns == docs.columns and hidden.count() == docs.count()
    assert rows[520].text.endswith(" [EMAIL]") and rows[520].n_chars == len(rows[520].text) and rows[520].spans == "clash"
    assert rows[531].text is None and rows[530].text == ""
    assert pipeline.hide_personal_data(spark, docs.drop("n_chars"), folder).columns == docs.drop("n_chars").columns

    tokens = {r.doc_id: r for r in pipeline.encode(spark, docs, folder).collect()}
    assert tokens[531].n_tokens == tokens[530].n_tokens == 0 and tokens[2].n_tokens > 120


def test_all_stages_in_turn(spark, folder):
    ids = [r.doc_id for r in pipeline.run(spark, folder).collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) - {None, 1, *range(500, 505), 530, 531} == {i for i in range(2, 400) if i % 5} | {520}


def test_stages_of_an_empty_table(spark, folder):
    docs = _documents(spark, folder).limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
