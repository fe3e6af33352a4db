"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a word maximises the sum of its pieces' scores.  An
Aho–Corasick automaton lists every piece that ends at each character, and the
dynamic programme carries only the best score and its number of pieces.
On equal scores the longest last piece wins, as in the ``tokenizers`` library.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from spanforest.llm.common import read_table, texts, tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHE_LIMIT = 1_000_000


def scored_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a vocabulary file, in id order."""
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(library.id_to_piece(i), library.get_score(i)) for i in range(library.get_piece_size())]


class UnigramCounter:
    """Counts pieces; characters that no piece covers count as their UTF-8 bytes."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._words: dict[str, tuple[int, float]] = {}

    def count_word(self, word: str) -> tuple[int, float]:
        """Number of pieces and score of the best segmentation."""
        scores, counts = [0.0], [0]
        matches = self._matches.iter(word)
        at, match = next(matches, (len(word), None))
        for end in range(len(word)):
            best, pieces, single = None, 0, False
            while at == end:  # longest piece first
                length, score = match
                total = score + scores[end + 1 - length]
                if best is None or total > best:
                    best, pieces = total, counts[end + 1 - length] + 1
                single |= length == 1
                at, match = next(matches, (len(word), None))
            if not single and (best is None or self._unknown + scores[end] > best):
                best, pieces = self._unknown + scores[end], counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1], scores[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and score of a whole text; every space starts a new word."""
        if not text:
            return 0, 0.0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        found = list(map(self._words.get, words))
        if None in found:
            for i, known in enumerate(found):
                if known is None:
                    if len(self._words) >= CACHE_LIMIT:
                        self._words.clear()
                    known = found[i] = self.count_word(SPACE + words[i])
                    if len(words[i]) < 100:
                        self._words[words[i]] = known
        return sum([n for n, _ in found]), sum([score for _, score in found])


_COUNTERS: dict[str, UnigramCounter] = {}


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, score`` of every whole text.

    A null text counts as empty: no tokens, score 0.  Repeated rows give
    repeated results, a null ``doc_id`` stays null, an empty table gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _COUNTERS:
            _COUNTERS[vocabulary] = UnigramCounter(scored_pieces(vocabulary))
        count = _COUNTERS[vocabulary].count
        for batch in batches:
            found = [count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "n_tokens", "score"],
            )

    return texts(documents).mapInArrow(scan, "doc_id long, n_tokens long, score double")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with the pieces and scores of the public piece vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
