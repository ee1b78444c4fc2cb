"""Fast token ids from a public tokenizer file.

Byte-pair encoders of the kinds used here never merge across the point where a
word ends and white space begins.  Texts are therefore cut there, each distinct
piece is encoded once, and its ids are copied to wherever it occurs.  Pieces are
known by a 64-bit hash.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sectorlake.llm.arrow_text import distinct, run_codes, text_bytes, word_bounds

# White space other than the ASCII characters that end a word.
RARE_SPACE = "[\x1c-\x1f\x85\xa0  -     　]"
MARKS = ".,;:!?"
# Pieces remembered in each process (about 40 bytes each), and words kept as text
# (about 250 bytes each); what exceeds them is encoded anew.
MOST_PIECES = 3_000_000
MOST_WORDS = 200_000
# Texts given to the tokenizer at once: what it returns takes far more memory than the ids.
TEXTS_AT_ONCE = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts to ids, remembering the pieces seen so far."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.plain = Tokenizer.from_file(path)
        # Texts that hold a special token are encoded whole, by the tokenizer alone.
        self.special = [x.content for x in self.plain.get_added_tokens_decoder().values()]
        # Where case and white space don't matter, ASCII words need neither step.
        self.folds = self._ids(self.plain, [" A"]) == self._ids(self.plain, ["a"])
        if self.folds:
            self.bare = Tokenizer.from_file(path)
            self.bare.normalizer = normalizers.Sequence([])
            self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the pieces seen, where the ids of each start, and how many.
        self.codes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = tokenizer.encode_batch_fast(texts[at:at + TEXTS_AT_ONCE], add_special_tokens=False)
            found += [array("I", x.ids).tobytes() for x in some]
        return found

    def _parts(self, piece: str) -> tuple[str, ...]:
        """A word, and the marks after it, which are never merged with a letter."""
        if any(x.lower() in piece.lower() for x in self.special):
            return (piece,)
        word = piece.rstrip(MARKS)
        marks = piece[len(word):]
        if marks and not word[-1:].isalpha():
            return (piece,)
        if self.folds and word.isascii():
            word = word.strip().lower()
        return (word, marks) if marks else (word,)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, from those of its parts."""
        parts = [self._parts(piece) for piece in pieces]
        new = {part for of in parts for part in of if part not in self.words}
        simple = [x for x in new if self.folds and x.isascii() and x.isalpha()]
        others = list(new.difference(simple))
        if simple:
            self.words.update(zip(simple, self._ids(self.bare, simple), strict=True))
        self.words.update(zip(others, self._ids(self.plain, others), strict=True))
        found = [b"".join(map(self.words.__getitem__, of)) for of in parts]
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        return found

    def _places(self, codes: np.ndarray, pieces: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Where sorted distinct hashes stand in memory; ``pieces`` gives the text of new ones."""
        if len(self.codes) > MOST_PIECES:
            self._forget()
        at = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        inside = at < len(self.codes)
        new[inside] = self.codes[at[inside]] != codes[inside]
        if new.any():
            found = self._encode_pieces(pieces(new))
            sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
            first = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
            self.codes = np.insert(self.codes, at[new], codes[new])
            self.first = np.insert(self.first, at[new], first)
            self.sizes = np.insert(self.sizes, at[new], sizes)
        return at + np.cumsum(new) - new

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (unsigned 32-bit), and where each text's start.

        A null text has no ids.
        """
        data, offsets = text_bytes(texts)
        cuts = distinct(np.concatenate([word_bounds(data, offsets)[1], offsets]))
        rare = pc.fill_null(pc.match_substring_regex(texts, RARE_SPACE), False)
        for token in self.special:
            rare = pc.or_(rare, pc.fill_null(pc.match_substring(texts, token), False))
        for i in np.flatnonzero(rare.to_numpy(zero_copy_only=False)):  # left whole
            cuts = cuts[(cuts <= offsets[i]) | (cuts >= offsets[i + 1])]
        start, end = cuts[:-1], cuts[1:]
        codes, first, piece = np.unique(run_codes(data, start, end, lower=False),
                                        return_index=True, return_inverse=True)
        raw = data.tobytes()

        def texts_of(new: np.ndarray) -> list[str]:
            at = first[new]
            return [raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]

        place = self._places(codes, texts_of)[piece]
        counts = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        move = np.repeat(self.first[place] - ends[:-1], counts)
        ids = self.ids[move + np.arange(len(move))]
        return ids, ends[np.searchsorted(start, offsets)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each worker process."""
    return WordTokenizer(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append an id to each text's."""
    return (np.insert(ids, offsets[1:], end_id).astype("<u4"),
            offsets + np.arange(len(offsets)))
