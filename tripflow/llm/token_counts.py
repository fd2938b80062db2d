"""Count the tokens of every document under a unigram vocabulary.

A text's words are segmented one by one into the pieces whose log
probabilities have the largest sum.  The distinct words of all documents that a
task reads share a trie: the best segmentation of a prefix is computed once,
when its node is made, and serves every word that starts with it.  The node
where a word ends holds the word's token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .blocks import text_blocks

WORD_START = "▁"
#: A task starts a new trie when its trie has more nodes, about 200 bytes each.
MOST_NODES = 1_500_000


def zipf_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with log probabilities by Zipf's law.

    Vocabulary files list pieces from frequent to rare; the piece of rank r
    gets a probability in proportion to 1 / r.  Control and byte pieces are
    left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scale = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - scale for rank, piece in enumerate(pieces, 1)}


class WordTrie:
    """Best segmentations of all prefixes of the words inserted so far.

    A character that no piece covers counts as one token per UTF-8 byte, each
    less likely than any piece.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        self._pieces = pieces
        self._longest = max(map(len, pieces), default=1)
        self._byte_score = min(pieces.values(), default=0.0) - 10
        self._children: dict[int, int] = {}
        self._scores = [0.0]
        self._tokens = [0]

    def __len__(self) -> int:
        return len(self._scores)

    def insert(self, word: str) -> int:
        """Add a word and return its token count."""
        node, path = 0, [0]
        for end, char in enumerate(word, 1):
            key = node << 21 | ord(char)
            child = self._children.get(key)
            if child is None:
                child = self._children[key] = len(self._scores)
                self._score(word, end, path)
            path.append(child)
            node = child
        return self._tokens[node]

    def _score(self, word: str, end: int, path: list[int]) -> None:
        scores, pieces = self._scores, self._pieces
        n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
        before = path[end - 1]
        best, tokens = scores[before] + n_bytes * self._byte_score, self._tokens[before] + n_bytes
        for start in range(max(0, end - self._longest), end):
            piece = pieces.get(word[start:end])
            if piece is not None and scores[path[start]] + piece > best:
                best, tokens = scores[path[start]] + piece, self._tokens[path[start]] + 1
        scores.append(best)
        self._tokens.append(tokens)


class WordTokens(dict):
    """Token counts by word; words that are new go through a trie."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.trie = WordTrie(pieces)

    def __missing__(self, word: str) -> int:
        found = self[word] = self.trie.insert(WORD_START + word)
        return found


def token_counts(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words`` and ``n_tokens``.

    Words are separated by white space and start with the word-start mark, as
    in SentencePiece.  Empty and null texts have no tokens.  Repeated ids stay
    separate rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(pieces)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                if len(tokens.trie) > MOST_NODES:
                    tokens = WordTokens(pieces)
                texts = [text.split() if text else [] for text in batch.column(1).slice(block.first, len(block)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(map(len, texts), pa.int64()),
                     pa.array([sum(map(tokens.__getitem__, words)) for words in texts], pa.int64())],
                    [id_col, "n_words", "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {id_type}, n_words long, n_tokens long")
