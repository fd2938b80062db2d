"""Encode texts with byte-pair merges through a deterministic automaton.

The automaton reads tokens and accepts exactly the sequences that the merges
produce.  It starts with one state in which every single symbol may follow
every other.  Each merge (u, v) -> w then adds a gadget, in order of priority:

* after u, the arc v goes, since u v now always becomes w;
* w may be read wherever u could be, and leads where v led at that time.

So a state depends on the last token only, and whether it has an arc follows
from the merges that made the two tokens.  Arcs are worked out from the
gadgets when first needed and kept in a table.

Every prefix of a word has exactly one accepted path.  Encoding a word
therefore fills one table entry per position: the one token that ends there
and is an arc from the state at its start.  Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from .blocks import free_name, text_blocks

_INFORMATION_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_CACHED_PIECES = 300_000
# All characters below are composed, and every version of Unicode agrees on what they are.
_FIRST_UNSETTLED = "\u0250"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeAutomaton:
    """The token automaton of a list of merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = "") -> None:
        self.vocab = vocab
        self._end = word_end
        self._prefixes = {token[:end]: -1 for token in vocab for end in range(1, len(token) + 1)} | vocab
        self._size = max(vocab.values()) + 1
        self._made = [-1] * self._size
        self._parts = [(0, 0)] * self._size
        self._gone: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            u, v, w = vocab[left], vocab[right], vocab[left + right]
            self._gone[u * self._size + v] = rank
            self._made[w], self._parts[w] = rank, (u, v)
        self._arcs: dict[int, bool] = {}

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the state reached by the token ``state``."""
        key = state * self._size + token
        found = self._arcs.get(key)
        if found is None:
            found = self._arcs[key] = self._unwind(state, token, len(self._gone))
        return found

    def _unwind(self, state: int, token: int, time: int) -> bool:
        """Follow the gadgets back from just before merge number ``time``."""
        made, parts = self._made, self._parts
        while True:
            gone = self._gone.get(state * self._size + token)
            if gone is not None and gone < time:
                return False
            if made[state] < 0 and made[token] < 0:
                return True
            if made[state] > made[token]:
                time, state = made[state], parts[state][1]
            else:
                # The leftmost pair merges first: u u u becomes w u, never u w.
                time, token = made[token] + 1, parts[token][0]

    def encode_word(self, symbols: str) -> tuple[int, ...]:
        """The tokens of one pre-split word, given as symbols of the alphabet.

        Follows arcs from the start, longest label first.  A position from
        which no arc leads on is left for good: the one path that spells the
        symbols before it is a dead end, however it is reached.
        """
        prefixes, arcs, size = self._prefixes, self._arcs, self._size
        n, word, last = len(symbols), symbols + self._end, -1
        tokens, ends, dead = [], [0], set()
        while True:
            start = ends[-1]
            options = []
            for end in range(start + 1, n):
                token = prefixes.get(word[start:end])
                if token is None:
                    break
                if token >= 0:
                    options.append((token, end))
            else:
                options.append((self.vocab.get(word[start:], -1), n))
            while options:
                token, end = options.pop()
                if token < 0 or end in dead:
                    continue
                if last < 0 or (arcs[key] if (key := last * size + token) in arcs else self.has_arc(last, token)):
                    break
            else:
                dead.add(ends.pop())
                tokens.pop()
                last = tokens[-1] if tokens else -1
                continue
            tokens.append(token)
            if end == n:
                return tuple(tokens)
            ends.append(end)
            last = token


class WordTokenizer:
    """Text to token ids and back for a lower-casing vocabulary with word ends.

    ``path`` is a tokenizer file of the tokenizers library with a byte-level
    alphabet, a split pattern and NFC, white-space and lower-case normalising.
    Strings of special tokens in a text become those tokens.  The library itself
    normalises and splits words with characters beyond extended Latin, since what
    counts as a letter there depends on its version of Unicode.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.special = {token["content"]: token["id"] for token in config["added_tokens"]}
        labels = {i: token for token, i in (model["vocab"] | self.special).items()}
        self._labels = pa.array([labels.get(i, "") for i in range(max(labels) + 1)], pa.string())
        library = Tokenizer.from_file(path)
        self._normalise, self._presplit = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        splits = [step["pattern"]["Regex"] for step in config["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        self._split = regex.compile(splits[0])
        self._alphabet = byte_alphabet()
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Tokens of a stretch of text without white space."""
        found = self._pieces.get(piece)
        if found is None:
            if len(self._pieces) >= _CACHED_PIECES:
                self._pieces.clear()
                self._words.clear()
            if max(piece) < _FIRST_UNSETTLED:
                words = [w if w.isascii() and w.isalpha() else "".join(map(self._alphabet.__getitem__, w.encode())) for w in self._split.findall(piece.lower())]
            else:
                words = [word for word, _ in self._presplit(self._normalise(piece))]
            found = self._word(words[0]) if len(words) == 1 else tuple(chain.from_iterable(map(self._word, words)))
            self._pieces[piece] = found
        return found

    def _word(self, symbols: str) -> tuple[int, ...]:
        found = self._words.get(symbols)
        if found is None:
            found = self._words[symbols] = self.automaton.encode_word(symbols)
        return found

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._special.split(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            pieces = filter(None, _WHITE_SPACE.split(part)) if _INFORMATION_SEPARATORS.search(part) else part.split()
            ids.extend(chain.from_iterable(map(self._piece, pieces)))
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """The labels of each list of ids, joined by spaces; a null list gives an empty text."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))
        labels = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), self._labels.take(ids.flatten()))
        return pc.binary_join(labels, " ")


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None) -> DataFrame:
    """Replace the text column by ``ids_col``, an array of token ids.

    With ``decoded_col``, the decoding of the ids is added too (see :func:`decode`).
    All other columns stay as they are; where one has the name of a new column, the
    new one's name gets an underscore.  Null and empty texts give an empty array.
    The tokenizer file must be readable at this path on every executor.
    """
    others = [c for c in docs.columns if c != text_col]
    ids_col = free_name(others, ids_col)
    added = [ids_col] if decoded_col is None else [ids_col, free_name([*others, ids_col], decoded_col)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                part = batch.slice(block.first, len(block))
                ids = pa.array([tokenizer.encode(text) if text else [] for text in part.column(0).to_pylist()], pa.list_(pa.int32()))
                found = [ids] if decoded_col is None else [ids, tokenizer.decode(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *found], [*others, *added])

    schema = docs.select(*others).schema
    for name, kind in zip(added, (ArrayType(IntegerType()), StringType())):
        schema = schema.add(name, kind)
    return docs.select(text_col, *others).mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Replace the column of token ids by the text of their labels, joined by spaces.

    This is the plain decoding of a vocabulary without a decoder: word-end
    marks and the byte alphabet stay visible.  A null array gives an empty text.
    Where another column is named ``text_col``, the new one's name gets an underscore.
    """
    others = [c for c in tokens.columns if c != ids_col]
    text_col = free_name(others, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], tokenizer.decode(part.column(0))], [*others, text_col])

    schema = tokens.select(*others).schema.add(text_col, StringType())
    return tokens.select(ids_col, *others).mapInArrow(run, schema)
