"""The corpus, benchmark and email address in this module are synthetic test data."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from flowtally.llm.tables import SCHEMAS, read_corpus_table
from flowtally.workspace import materialize
from tests.builders import make_arrow_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns

CLEAN_DOC_IDS = set(range(240))


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    rng = Random(1)
    benchmark_text = prose(rng, 30)
    languages = {doc_id: ("aa", "aa", "oo")[doc_id % 3] for doc_id in CLEAN_DOC_IDS}
    texts = {doc_id: prose(rng, 90, language) for doc_id, language in languages.items()}
    texts |= {
        301: None,
        302: "",
        303: "12345 !!!",
        311: texts[0],
        312: texts[1] + " Kata.",
        321: f"{prose(rng, 50)} {benchmark_text} {prose(rng, 20_000)}",
        331: f"{prose(rng, 50)} kata@mail.test",
    }
    rows = [
        (
            doc_id,
            text,
            languages.get(doc_id),
            ("hot", "hot", "cold", None)[doc_id % 4],
            None,
        )
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": rows + rows[5:6],
        "benchmark": [(1, benchmark_text), (2, None)],
        "labels": [(doc_id, 1, 0) for doc_id in range(100)] + [(101, None, None)],
    }
    for name, table_rows in tables.items():
        table = make_arrow_table(table_rows, StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    conflicting_columns = [
        "score",
        "class_id",
        "item_id",
        "findings",
        "rate",
        "domain",
        "quality",
        "row",
    ]
    docs = with_conflicting_columns(
        read_corpus_table(spark, corpus, "documents"), *conflicting_columns
    )
    schema, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, corpus), name)
        stage_outputs[name] = docs.collect()

    def get_extra_doc_ids(stage_name: str) -> list[int]:
        ids = sorted(row.doc_id for row in stage_outputs[stage_name])
        for doc_id in CLEAN_DOC_IDS:
            ids.remove(doc_id)
        return ids

    assert get_extra_doc_ids("language_id") == [5, 311, 312, 321, 331]
    assert get_extra_doc_ids("near_dedup") == [321, 331]
    assert get_extra_doc_ids("decontamination") == get_extra_doc_ids("pii") == [331]
    assert [
        row.doc_id for row in stage_outputs["pii"] if row.text.endswith(" [EMAIL]")
    ] == [331]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["pii"])
    is_hot_source = [row.source == "hot" for row in stage_outputs["mixing"]]
    assert sum(is_hot_source) / len(is_hot_source) == pytest.approx(1 / 3, abs=0.06)
    assert_same_rows(
        corpus_pipeline.run(spark, corpus), docs.drop(*conflicting_columns)
    )
