"""SentencePiece encoding and decoding by a streaming Viterbi search.

A text is cut into the vocabulary's pieces so that the sum of the pieces'
scores is greatest. The search keeps best scores and back pointers only since
the last committed boundary: as soon as the best paths to all positions from
which a piece could still start meet in one boundary, the ids up to it are
final. The memory needed depends on the longest piece, not on the text.

Blanks become the marker U+2581 and a text starts with one more marker. Letters
without a piece, and the marker itself where a text has it, are written as
pieces of single bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import Column

from .columns import each_value

MARKER = "▁"
#: How much worse than the worst piece a letter without a piece scores.
UNKNOWN_PENALTY = 10.0
#: A model of merges scores its pieces by rank alone. They are then given the
#: frequencies 1 / (rank + RANK_OFFSET) that words of a language tend to have.
RANK_OFFSET = 1_000
#: Words whose ids a task remembers, and the longest word it remembers.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 24
#: Marks for words met once, by their hash.
MET = 1 << 21

_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_WORDS = re.compile(f"{MARKER}*[{_LATIN}]+|{MARKER}*[^{_LATIN}{MARKER}\n]+|{MARKER}+|\n")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of text with id and score, and the ids of the 256 single bytes."""

    name: str
    pieces: dict[str, tuple[int, float]]
    bytes_to_ids: list[int]
    longest: int
    unknown_score: float
    #: Whether no piece goes on over the end of a word, where Latin letters end or begin, or a line, so that each part can be encoded by itself.
    splits_at_words: bool


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a SentencePiece model file with byte fallback.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names. The file is read where this is
    called; tasks receive the vocabulary with their code.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    in_bytes = [i for i in ids if model.is_byte(i)]
    if len(in_bytes) != 256:
        raise ValueError("the model has no pieces for single bytes, so not every text could be encoded")
    plain = sorted(set(ids) - set(special) - set(in_bytes))
    scores = {i: model.get_score(i) for i in plain}
    if all(s.is_integer() for s in scores.values()):
        scores = {i: -math.log(RANK_OFFSET - s) for i, s in scores.items()}
    pieces = {model.id_to_piece(i): (i, s) for i, s in scores.items()}
    return Vocabulary(
        hashlib.sha1(model.serialized_model_proto()).hexdigest(),
        pieces,
        sorted(in_bytes, key=lambda i: int(model.id_to_piece(i)[3:5], 16)),
        max(map(len, pieces)),
        min(score for _, score in pieces.values()) - UNKNOWN_PENALTY,
        all(_WORDS.fullmatch(p) for p in pieces),
    )


def piece_finder(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    """Finds all pieces in a text, in the order of their ends; each has its length, score and id."""
    finder = ahocorasick.Automaton()
    for piece, (ident, score) in vocabulary.pieces.items():
        finder.add_word(piece, (len(piece), score, ident))
    finder.make_automaton()
    return finder


def best_pieces(text: str, vocabulary: Vocabulary, finder: ahocorasick.Automaton) -> Iterator[list[int]]:
    """Yields the ids of the best segmentation, part by part as they become final."""
    longest, unknown = vocabulary.longest, vocabulary.unknown_score
    start = 0  # the last committed boundary; position p has its score and last piece at p - start
    scores, sizes, idents = [0.0], [0], [0]

    def path(end: int) -> list[int]:
        found = []
        while end:
            if idents[end] is None:
                found += [vocabulary.bytes_to_ids[b] for b in reversed(text[start + end - 1].encode("utf-8", "surrogatepass"))]
            else:
                found.append(idents[end])
            end -= sizes[end]
        return found[::-1]

    for last, (length, score, ident) in chain(finder.iter(text), [(len(text) - 1, (0, -math.inf, None))]):
        while len(scores) <= last + 1 - start:  # by default, a position is reached by a letter without a piece
            if len(scores) > 4 * longest:
                alive = set(range(len(scores) - longest, len(scores)))
                while len(alive) > 1:
                    furthest = max(alive)
                    alive.remove(furthest)
                    alive.add(furthest - sizes[furthest])
                (boundary,) = alive
                if boundary:
                    yield path(boundary)
                    scores, sizes, idents = scores[boundary:], sizes[boundary:], idents[boundary:]
                    sizes[0], start = 0, start + boundary
            scores.append(scores[-1] + unknown)
            sizes.append(1)
            idents.append(None)
        here = last + 1 - start
        total = scores[here - length] + score
        if total > scores[here]:
            scores[here], sizes[here], idents[here] = total, length, ident
    yield path(len(scores) - 1)


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class _Remembered(dict):
    """Ids by word, as the bytes of 32-bit integers.

    Most words of a corpus occur once. A word is remembered when it is asked for
    the second time, so that these take no memory.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.finder = vocabulary, piece_finder(vocabulary)
        self.met = bytearray(MET)

    def __missing__(self, word: str) -> bytes:
        ids = b"".join(map(_packed, best_pieces(word, self.vocabulary, self.finder)))
        if len(word) <= REMEMBERED_LENGTH and len(self) < REMEMBERED:
            place = hash(word) % MET
            if self.met[place]:
                self[word] = ids
            self.met[place] = 1
        return ids


#: What this process remembers, by vocabulary: a Python worker runs many tasks.
_MEMORIES: dict[str, _Remembered] = {}


class Encoder:
    """Encodes texts, remembering the ids of short words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        if vocabulary.name not in _MEMORIES:
            _MEMORIES[vocabulary.name] = _Remembered(vocabulary)
        self.words = _MEMORIES[vocabulary.name]

    def __reduce__(self):
        return Encoder, (self.vocabulary,)

    def encode(self, text: str | None) -> np.ndarray | None:
        """Ids of a text; none for an empty text, null for null."""
        if not text:
            return None if text is None else np.empty(0, np.int32)
        ids: list[bytes] = []
        for i, part in enumerate(text.split(MARKER)):
            if i:  # the text has a marker of its own here
                ids.append(_packed([self.vocabulary.bytes_to_ids[b] for b in MARKER.encode()]))
            marked = ("" if i else MARKER) + part.replace(" ", MARKER)
            if self.vocabulary.splits_at_words:
                ids += map(self.words.__getitem__, _WORDS.findall(marked))
            else:
                ids += map(_packed, best_pieces(marked, self.vocabulary, self.words.finder))
        return np.frombuffer(b"".join(ids), np.int32)


class Decoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        of = {i: piece.replace(MARKER, " ").encode() for piece, (i, _) in vocabulary.pieces.items()}
        of |= {i: bytes([b]) for b, i in enumerate(vocabulary.bytes_to_ids)}
        self.of = np.array([of.get(i) for i in range(max(of) + 1)], object)

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text that was encoded; null for null. Ids outside the vocabulary are an error."""
        if ids is None:
            return None
        if len(ids) and ids.min() < 0:
            raise IndexError("piece ids are never negative")
        return b"".join(self.of[ids].tolist())[1:].decode("utf-8", "replace")


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Column with the piece ids of each text."""
    return each_value(Encoder(vocabulary).encode, "array<int>")(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Column with the text of each list of piece ids."""
    return each_value(Decoder(vocabulary).decode, "string")(ids)


def encode_and_restore(text: Column, vocabulary: Vocabulary) -> Column:
    """Column with the ``piece_ids`` of each text and whether decoding them gives it back (``restored``).

    Both are worked out together, as Spark would encode every text again for a
    column that decodes the ids of another one.
    """
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)

    def both(value: str | None) -> tuple[np.ndarray | None, bool | None]:
        ids = encoder.encode(value)
        return ids, None if value is None else decoder.decode(ids) == value

    return each_value(both, "piece_ids array<int>, restored boolean")(text)
