"""Linear-time WordPiece token counting without materializing the tokens.

Greedy longest-match tokenization restarts after every piece, so it may read a character many times.
Following Song et al. (2021), each node of the vocabulary trie instead stores the number of pieces to
emit when no edge matches (failure pops) and the node at which matching resumes (failure link).
"""

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowtally.llm import arrays
from flowtally.llm.tables import share

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1
_SENTENCEPIECE_SPACE = "▁"
_PUNCTUATION_PATTERN = r"([\p{P}\p{S}])"
# Each distinct word is tokenized only once per slice of this many bytes.
_SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of_word_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> "Vocabulary":
        pieces = frozenset(pieces)
        prefixed = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            pieces - prefixed,
            frozenset(piece.removeprefix(prefix) for piece in prefixed),
        )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a SentencePiece ``.model``, a WordPiece ``.json`` or a file with one piece per line."""
        path = Path(path)
        if path.suffix == ".model":
            return cls._of_sentencepiece(path)
        if path.suffix != ".json":
            return cls.of_word_pieces(path.read_text(encoding="utf-8").split("\n"))
        model = json.loads(path.read_text(encoding="utf-8"))["model"]
        if not model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} does not mark the pieces that continue a word")
        return cls.of_word_pieces(model["vocab"], model["continuing_subword_prefix"])

    @classmethod
    def _of_sentencepiece(cls, path: Path) -> "Vocabulary":
        """Load a SentencePiece model. Space-prefixed pieces and single characters can start a word."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = {
            model.id_to_piece(i)
            for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        prefixed = {piece for piece in pieces if piece.startswith(_SENTENCEPIECE_SPACE)}
        single_chars = {piece for piece in pieces - prefixed if len(piece) == 1}
        return cls(
            frozenset({p[1:] for p in prefixed} | single_chars),
            frozenset(pieces - prefixed),
        )


class PieceCounter:
    """A trie with word-start and continuation roots, and a failure link and pop count per node."""

    def __init__(self, vocabulary: Vocabulary):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.initial
        }
        terminal_nodes |= {
            self._insert(_WITHIN_WORD, piece) for piece in vocabulary.continuing
        }
        self.links, self.pops = [_NOWHERE] * len(self.edges), [0] * len(self.edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _WITHIN_WORD, 1
                    continue
                fallback = self.links[parent]
                pops = self.pops[parent]
                while fallback != _NOWHERE and character not in self.edges[fallback]:
                    fallback, pops = self.links[fallback], pops + self.pops[fallback]
                if fallback != _NOWHERE:
                    self.links[node], self.pops[node] = (
                        self.edges[fallback][character],
                        pops,
                    )

    def pieces(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if it is empty or greedy matching fails."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, count = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, count = links[node], count + pops[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _WITHIN_WORD:
            node, count = links[node], count + pops[node]
            if node == _NOWHERE:
                return 0
        return count

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the total (``n_tokens``) and unknown (``n_unknown``) token counts of the full ``text``.

    Words are split on whitespace, and each punctuation mark or symbol is a separate word. A word
    that cannot be tokenized counts as one unknown token; there is no maximum word length. Null or
    empty text has zero tokens. All rows are preserved, including duplicates, and existing columns
    with these two names are overwritten. The trie is broadcast, so no shuffle is needed.
    """
    counter_bc = share(docs.sparkSession, PieceCounter(vocabulary))

    def count_batch(texts: list[str]) -> pa.Array:
        spaced = pc.replace_substring_regex(
            pa.array(texts, pa.large_string()), _PUNCTUATION_PATTERN, r" \1 "
        )
        words = pc.utf8_split_whitespace(spaced)
        encoded = words.flatten().dictionary_encode()
        piece_counts = np.fromiter(
            map(counter_bc.value.pieces, encoded.dictionary.to_pylist()), np.int64
        )
        is_unknown = (piece_counts == 0) & (
            pc.binary_length(encoded.dictionary).to_numpy() > 0
        )
        codes = encoded.indices.to_numpy()
        offsets = words.offsets.to_numpy()
        sums = [
            np.diff(arrays.lengths_to_offsets(n[codes])[offsets])
            for n in (piece_counts + is_unknown, is_unknown)
        ]
        return pa.StructArray.from_arrays(sums, ["all", "unknown"])

    count_udf = arrays.make_text_udf(
        count_batch, "all bigint, unknown bigint", _SLICE_BYTES
    )
    counts_df = docs.withColumn("n_tokens", count_udf(arrays.sanitize_text()))
    counts_struct = counts_df["n_tokens"]
    return counts_df.withColumns(
        {"n_tokens": counts_struct["all"], "n_unknown": counts_struct["unknown"]}
    )
