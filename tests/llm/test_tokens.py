import json
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from flowtally.llm.tokens import PieceCounter, Vocabulary, count_tokens
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns

VOCABULARIES = st.frozensets(st.text("abc", min_size=1, max_size=4), max_size=12)
WORD_PIECES = (
    "[UNK] ka kata K T . , t n ma ##a ##ta ##tana ##na ##ka ##ma ##r ##s ##la".split()
)


def make_reference_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    pieces = {
        "[UNK]",
        *vocabulary.initial,
        *(f"\0{piece}" for piece in vocabulary.continuing),
    }
    model = models.WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        continuing_subword_prefix="\0",
        max_input_chars_per_word=10**6,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(deadline=None, database=None, max_examples=500)
@given(VOCABULARIES, VOCABULARIES, st.text("abc", max_size=10))
def test_piece_counter_agrees_with_greedy_longest_match(initial, continuing, word):
    remainder, count = word, 0
    while matches := [
        p for p in (continuing if count else initial) if remainder.startswith(p)
    ]:
        remainder, count = remainder.removeprefix(max(matches, key=len)), count + 1
    assert PieceCounter(Vocabulary(initial, continuing)).pieces(word) == (
        0 if remainder else count
    )


def test_token_counts_match_wordpiece_tokenizer(spark):
    rng = Random(1)
    vocabulary = Vocabulary.of_word_pieces(WORD_PIECES)
    texts = [prose(rng, 50) for _ in range(50)] + [" ka,\u00a0kata—ta\n\t😀 ", "", "  "]
    tokens_per_doc = [
        encoding.tokens
        for encoding in map(make_reference_tokenizer(vocabulary).encode, texts)
    ]
    expected = [
        (i, len(tokens), tokens.count("[UNK]"))
        for i, tokens in enumerate(tokens_per_doc)
    ]
    assert_same_rows(
        count_tokens(documents(spark, texts), vocabulary).drop("text"), expected
    )


def test_handles_edge_case_rows(spark):
    vocabulary = Vocabulary.of_word_pieces(WORD_PIECES)
    docs = documents(spark, [None, "ka" + "tana" * 500_000, "ka" + "tana" * 1000 + "x"])
    docs = with_conflicting_columns(docs, "n_tokens", "n_unknown")
    counts_df = count_tokens(docs.union(docs), vocabulary).drop("text")
    assert_same_rows(counts_df, [(0, 0, 0), (1, 500_001, 0), (2, 1, 1)] * 2)
    assert count_tokens(docs.limit(0), vocabulary).isEmpty()


def test_loads_and_validates_vocabulary_files(tmp_path):
    model = {"vocab": {"un": 0, "##do": 1}, "continuing_subword_prefix": "##"}
    (tmp_path / "pieces.json").write_text(json.dumps({"model": model}))
    (tmp_path / "unmarked.json").write_text(json.dumps({"model": {"vocab": {}}}))
    (tmp_path / "pieces.txt").write_text("un\n##do\n")
    for name in ("pieces.json", "pieces.txt"):
        assert PieceCounter(Vocabulary.load(tmp_path / name)).pieces("undodo") == 3
    with pytest.raises(ValueError, match="does not mark"):
        Vocabulary.load(tmp_path / "unmarked.json")
