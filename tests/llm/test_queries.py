"""Check queries on the sample tables against pure-Python references and the sample labels."""

import html
import os
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from flowtally.llm import queries
from flowtally.llm.tables import SCHEMAS
from flowtally.llm.tokens import Vocabulary
from tests.builders import make_arrow_table, read_stored_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose
from tests.llm.test_personal_data import REFERENCE_PATTERNS, reference_pii_spans
from tests.llm.test_quality import reference_counts
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_tokens import make_reference_tokenizer

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabularies",
)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }


def test_contamination_flags_exact_benchmark_matches(spark, sample_dir, texts):
    items = [row["text"] for row in read_stored_rows(sample_dir, "benchmark")]
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id for row in rows if row.contaminated and not row.fewest_edits
    } == expected_ids


def test_contamination_is_reported_for_null_doc_id(spark, tmp_path):
    benchmark_text = prose(Random(1), 20)
    clean_text = prose(Random(2), 20)
    tables = {
        "documents": [(None, benchmark_text), (1, clean_text)],
        "benchmark": [(7, benchmark_text)],
    }
    for name, rows in tables.items():
        table = make_arrow_table(rows, StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    contamination_df = queries.benchmark_contamination(spark, str(tmp_path))
    assert_same_rows(contamination_df, [(None, True, 1, 0), (1, False, 0, None)])


def test_predicts_languages_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    held_out_rows = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert len(held_out_rows) == pytest.approx(len(labels) / 4, rel=0.1)
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in held_out_rows
    ) >= 0.99 * len(held_out_rows)


def test_source_mixture_balances_tokens(spark, sample_dir):
    tokens = Counter()
    for row in queries.source_mixture(spark, sample_dir).collect():
        tokens[row.source] += row.rate * row.n_tokens
    assert max(tokens.values()) < 1.01 * min(tokens.values())


def test_document_quality_matches_reference_counts_and_labels(spark, sample_dir, texts):
    rows = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    assert all(
        rows[doc_id][1:6] == reference_counts(text) for doc_id, text in texts.items()
    )
    labels = read_stored_rows(sample_dir, "labels")
    labels = [label for label in labels if not rows[label["doc_id"]].base_failed]
    assert sum(
        rows[row["doc_id"]].kept == row["quality"] for row in labels
    ) >= 0.98 * len(labels)


def test_page_texts_extracts_article_text(spark, sample_dir):
    expected = []
    for page in read_stored_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, sample_dir).drop("shared_lines"), expected
    )


def test_repeated_passages_match_reference(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in reference_remove_repeats(
            texts
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_personal_data_spans_match_reference(spark, sample_dir, texts):
    for row in queries.personal_data_spans(spark, sample_dir).collect():
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = Counter(kind for kind, *_ in spans)
        assert row[1:5] == tuple(counts[kind] for kind in REFERENCE_PATTERNS)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_blocks_only_spam_hosts_when_no_rule_matches(spark, sample_dir):
    unmatched_rows = (
        queries.url_verdicts(spark, sample_dir).filter("rule is null").collect()
    )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in unmatched_rows)


@needs_vocabulary
def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    tokenizer = make_reference_tokenizer(vocabulary)
    expected = [(doc_id, len(tokenizer.encode(text))) for doc_id, text in texts.items()]
    assert_same_rows(
        queries.token_counts(spark, sample_dir).drop("n_unknown"), expected
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table([], StructType.fromDDL(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.document_languages,
        queries.source_mixture,
        queries.personal_data_spans,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
