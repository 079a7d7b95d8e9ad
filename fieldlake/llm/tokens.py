"""Token ids of whole texts, by the ``tokenizers`` library, inside tasks.

In the vocabularies used here no token spans the step from a word to the white
space or the ASCII punctuation after it.  A text is therefore cut at those
places, every distinct piece is encoded once per Python worker, and a text's ids
are the joined ids of its pieces: the same ids as encoding the whole text, in a
fraction of the time.  Texts with added-token markers or rare control
characters, where the cut might not be neutral, are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from unicodedata import normalize

import numpy as np

#: Little-endian unsigned 32-bit ids, the binary form of every id column here.
ID = np.dtype("<u4")
#: Letters that normalisation turns into a letter and a mark, which would join the punctuation after it.
_UNSTEADY = "".join(c for c in map(chr, range(0x10000)) if c.isalpha() and not normalize("NFC", c).lower().isalpha())
_PIECE = re.compile(rf"\s*+(?:[^\W\d_]++(?<![{_UNSTEADY}])(?![^\s!-/:-@\[-`{{-~])|\S++)|\s++")
#: What may hide an added token, and characters that libraries disagree about.
_WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "\x85")
#: Distinct pieces kept per Python worker before its table starts afresh.
_PIECES_KEPT = 1_000_000
#: New words encoded as one text.
_WORDS_AT_ONCE = 5_000


class TextEncoder:
    """Encodes texts to the bytes of their ids (see ``ID``)."""

    def __init__(self, path: str, pieces_kept: int = _PIECES_KEPT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[str, bytes] = {}
        self._pieces_kept = pieces_kept
        # an added token between pieces keeps them apart when many are encoded at once
        self._mark_id, self._mark = next(((i, t.content) for i, t in self._tokenizer.get_added_tokens_decoder().items()
                                          if not t.normalized), (None, ""))

    def _encode(self, *texts: str) -> list[bytes]:
        return [np.array(e.ids, ID).tobytes()
                for e in self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before."""
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            self._learn_words(words[at:at + _WORDS_AT_ONCE])
        rest = [p for p in pieces if p not in self._ids]
        if rest:
            self._learn_others(rest)

    def _learn_words(self, words: list[str]) -> None:
        """Encode words, each after one space, as one text and cut its ids
        between them; nothing is learnt if the library saw other words."""
        found = self._tokenizer.encode_batch(["".join(words)], add_special_tokens=False)[0]
        owner = np.array(found.word_ids, np.int64)
        if not len(owner) or owner[-1] + 1 != len(words):
            return
        ends = (4 * np.searchsorted(owner, np.arange(1, len(words) + 1))).tolist()
        data, at = np.array(found.ids, ID).tobytes(), 0
        for word, end in zip(words, ends):
            self._ids[word] = data[at:end]
            at = end

    def _learn_others(self, pieces: list[str]) -> None:
        if self._mark_id is None:
            self._ids.update(zip(pieces, self._encode(*pieces)))
            return
        ids = np.frombuffer(self._encode(self._mark.join(pieces))[0], ID)
        ends = np.append(np.flatnonzero(ids == self._mark_id), len(ids)).tolist()
        data, at = ids.tobytes(), 0
        for piece, end in zip(pieces, ends, strict=True):
            self._ids[piece] = data[4 * at:4 * end]
            at = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a missing text has none."""
        known = self._ids
        if len(known) > self._pieces_kept:
            known.clear()
        cut = [_PIECE.findall(t) if t and not any(m in t for m in _WHOLE) else None for t in texts]
        new = set().union(*filter(None, cut)).difference(known)
        if new:
            self._learn(list(new))
        return [b"".join([known[p] for p in pieces]) if pieces else self._encode(text)[0] if text else b""
                for text, pieces in zip(texts, cut)]


@lru_cache(maxsize=4)
def text_encoder(path: str, pieces_kept: int = _PIECES_KEPT) -> TextEncoder:
    """One encoder per vocabulary file and Python worker."""
    return TextEncoder(path, pieces_kept)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
