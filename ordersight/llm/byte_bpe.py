"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

A byte string has one valid BPE tokenisation, and every prefix of it ends in one valid last
token. :class:`BytePairEncoder` therefore stores just that token for each prefix: the last
token of a longer prefix is the one vocabulary entry that ends there and may follow the stored
token before it. Appending bytes extends the table without touching what is there, and an
edit re-encodes only from the edited piece to where the old pieces line up again
(:class:`EncodedText`).

Null texts encode like empty ones, to an empty list. Texts of any length take linear time.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the .tiktoken rank files: contractions, words, numbers,
# other symbols, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Entries kept by each memo of a worker before it starts afresh; bounds the worker's memory.
MEMO_ENTRIES = 600_000
# Characters of the texts that are dealt with together.
GROUP_CHARACTERS = 4_000_000

_PIECE = regex.compile(SPLIT_PATTERN)
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
# Latin letters, and perhaps a punctuation mark: two pieces at most, without trying the pattern.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]?)")


def read_rank_file(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file on the driver: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, filter(None, lines))}


def merge_by_rank(ranks: dict[bytes, int], text: bytes, down_to: int = 1) -> list[bytes]:
    """Textbook BPE: join the adjacent pair of lowest rank until no pair is a token.

    ``down_to`` ends it early, at that many parts.
    """
    parts = [text[i : i + 1] for i in range(len(text))]
    while len(parts) > down_to:
        found = [(ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        found = [x for x in found if x[0] is not None]
        if not found:
            break
        at = min(found)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairEncoder:
    """Encodes bytes with the vocabulary ``ranks`` (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        # Names every token that ends at each byte of a text, in one pass over the text.
        self._endings = ahocorasick.Automaton()
        for token, i in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (i, len(token)))
        self._endings.make_automaton()
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        # By two ids in one integer, the earlier one in its higher bits.
        self._follows: dict[int, bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that BPE joins last to make ``token``; None if it never makes it."""
        if token not in self._halves:
            parts = merge_by_rank(self.ranks, token, down_to=2)
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether BPE leaves ``before`` and ``token`` as they are when they are neighbours.

        Takes their joins back, latest first, and looks at the parts that touch: had they been
        a token of lower rank than the joins that they went into, BPE would have joined them.
        Of equal ranks, the join further left comes first.
        """
        ranks = self.ranks
        left_end = right_end = len(ranks) + 256
        while True:
            across = ranks.get(before + token)
            if across is not None and across < left_end and across <= right_end:
                return False
            left = ranks[before] if len(before) > 1 else -1
            right = ranks[token] if len(token) > 1 else -1
            if left > right:
                left_end, before = left, self.halves(before)[1]
            elif right >= 0:
                right_end, token = right, self.halves(token)[0]
            else:
                return True

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand behind ``before``, or first if that is -1."""
        text = self.tokens[token]
        made = len(text) == 1 or self.halves(text) is not None
        return made and (before < 0 or self._may_follow(self.tokens[before], text))

    def last_tokens(self, text: bytes, known: Sequence[int] = ()) -> list[int]:
        """The id of the last token of each prefix of ``text``, the shortest prefix first.

        ``known`` has them for the shortest prefixes, from a text that begins in the same way.
        """
        follows = self._follows
        if len(follows) >= MEMO_ENTRIES:
            follows.clear()
        # The place behind the end, which is also the one before the start, is the empty prefix.
        last: list[int | None] = [*known, *[None] * (len(text) - len(known)), -1]
        for end, (token, size) in self._endings.iter(text.decode("latin-1")):
            if last[end] is None and (before := last[end - size]) is not None:
                pair = before << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self._fits(before, token)
                if fits:
                    last[end] = token
        if None in last:
            raise ValueError(f"the vocabulary lacks the byte {text[last.index(None)]}")
        return last[:-1]

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one match of the split pattern; a piece that is a token stays whole."""
        text = piece.encode()
        return [self.ranks[text]] if text in self.ranks else self._path(self.last_tokens(text))

    def _path(self, last: list[int]) -> list[int]:
        """The tokens of a text, from the last tokens of its prefixes."""
        found, at = [], len(last)
        while at:
            found.append(last[at - 1])
            at -= len(self.tokens[last[at - 1]])
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return np.frombuffer(self.packed([text])[0], np.int32).tolist()

    def packed(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as 32-bit integers.

        A single space between two other characters always starts a piece, so the texts are
        dealt with word by word, and each worker remembers the words that it has seen.
        """
        found, group, size = [], [], 0
        for text in texts:
            group.append(_WORD_GAP.split(text))
            size += len(text)
            if size >= GROUP_CHARACTERS:
                found += self._packed_words(group)
                group, size = [], 0
        return found + self._packed_words(group)

    def _packed_words(self, texts: list[list[str]]) -> list[bytes]:
        known, new = self._chunks, set()
        if len(known) >= MEMO_ENTRIES:
            known.clear()
        for words in texts:
            new.update(words[1:])
        self._learn(new.difference(known))
        return [
            self._pack(first) + b"".join([known.get(w) or self._word(w) for w in rest])
            for first, *rest in texts
        ]

    def _learn(self, words: set[str]) -> None:
        """Remember plain words; in sorted order, each goes on from where it leaves the last."""
        stems = {plain[1] for plain in map(_PLAIN_WORD.fullmatch, words) if plain}
        before, last = b"", []
        for word in sorted(stems.difference(self._chunks)):
            text = (" " + word).encode()
            if text in self.ranks:
                ids = [self.ranks[text]]
            else:
                same = 0
                for a, b in zip(before, text):
                    if a != b:
                        break
                    same += 1
                before, last = text, self.last_tokens(text, last[:same])
                ids = self._path(last)
            self._chunks[word] = array("i", ids).tobytes()

    def _word(self, word: str) -> bytes:
        """The packed ids of a word behind a space that isn't known as it is."""
        if plain := _PLAIN_WORD.fullmatch(word):
            mark = plain[2]
            return self._chunks[plain[1]] + (self._pieces.get(mark) or self._pack(mark))
        found = self._pack(" " + word)
        if len(word) < 64:
            self._chunks[word] = found
        return found

    def _pack(self, chunk: str) -> bytes:
        known, parts = self._pieces, []
        for piece in _PIECE.findall(chunk):
            ids = known.get(piece)
            if ids is None:
                ids = array("i", self.encode_piece(piece)).tobytes()
                if len(piece) < 64:
                    if len(known) >= MEMO_ENTRIES:
                        known.clear()
                    known[piece] = ids
            parts.append(ids)
        return b"".join(parts)


class EncodedText:
    """A text with its pieces' ids, kept up to date while the text is edited."""

    def __init__(self, encoder: BytePairEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self._ids: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return [i for piece in self._ids for i in piece]

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:stop]``.

        A piece depends on its own characters and on the two after it, so encoding starts
        again two pieces before the edit and ends at the first old piece that begins where a
        new one does.
        """
        shift = len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        first = max(0, sum(s < start for s in self.starts) - 2)
        old = {s + shift: i for i, s in enumerate(self.starts) if s >= stop}
        starts, ids, rest = [], [], len(self.starts)
        for match in _PIECE.finditer(self.text, self.starts[first] if self.starts else 0):
            if match.start() in old and match.start() >= start + len(new):
                rest = old[match.start()]
                break
            starts.append(match.start())
            ids.append(self.encoder.encode_piece(match.group()))
        self.starts[first:] = starts + [s + shift for s in self.starts[rest:]]
        self._ids[first:] = ids + self._ids[rest:]


_encoders: dict[int, BytePairEncoder] = {}


def _worker_encoder(vocabulary) -> BytePairEncoder:
    """One encoder per Python worker and vocabulary, so that its memos serve every task."""
    if vocabulary.id not in _encoders:
        _encoders.clear()
        _encoders[vocabulary.id] = BytePairEncoder(vocabulary.value)
    return _encoders[vocabulary.id]


class _Vocabulary:
    """A broadcast vocabulary with a key that stays the same from task to task."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.id = hash(frozenset(ranks.items()))
        self._sent = spark.sparkContext.broadcast(ranks)

    @property
    def value(self) -> dict[bytes, int]:
        return self._sent.value


def encode(docs: DataFrame, text: str | Column, ranks: dict[bytes, int], into: str) -> DataFrame:
    """``docs`` with the array column ``into``: the BPE ids of each whole text."""
    vocabulary = _Vocabulary(docs.sparkSession, ranks)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _worker_encoder(vocabulary)
        rows = encoder.packed(texts.to_pylist())
        ends = np.cumsum([0, *map(len, rows)]) // 4
        ids = np.frombuffer(b"".join(rows), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    column = F.col(text) if isinstance(text, str) else text
    return docs.withColumn(into, encoded(F.coalesce(column, F.lit(""))))


def decode(docs: DataFrame, ids: str | Column, ranks: dict[bytes, int], into: str) -> DataFrame:
    """``docs`` with the binary column ``into``: the bytes that each row's ids stand for.

    Null ids give empty bytes. An id outside the vocabulary is an error.
    """
    sent = docs.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        ids, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
        each = (ids[start:end].tolist() for start, end in zip(ends, ends[1:]))
        texts = (join_tokens(sent.value, row) for row in each)
        return pa.array((t if ok else b"" for t, ok in zip(texts, rows.is_valid().to_pylist())), pa.binary())

    return docs.withColumn(into, decoded(ids))


def join_tokens(tokens: dict[int, bytes], ids: Iterable[int]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))
