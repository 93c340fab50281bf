"""Token ids of texts, with a cache of words.

Tokenizers that split texts at white space before they merge give each word the same ids
wherever it stands. So a word is encoded once, and a text is the concatenation of its words'
ids. Ids are held as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

from tokenizers import Tokenizer

CACHE_WORDS = 150_000  # twice as many at most bound a worker's memory; results don't depend on it
_CHUNK_CHARS = 1 << 20

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the other bytes, in
# order, as the characters from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: chr(b) for b in _PLAIN}
BYTE_CHARS |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in BYTE_CHARS)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_chars(piece: str) -> str:
    """``piece`` as byte-level vocabularies spell it."""
    return (piece if piece.isascii() else piece.encode().decode("latin-1")).translate(BYTE_CHARS)


def load_tokenizer(model: str) -> Tokenizer:
    """The tokenizer of a ``tokenizer.json``, without truncation and padding."""
    tokenizer = Tokenizer.from_file(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def merge_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of each text by all steps of the tokenizer."""
    some = (texts[i : i + 2000] for i in range(0, len(texts), 2000))  # the library's results are bulky
    return [packed(x.ids) for part in some for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]


def merge_words(tokenizer: Tokenizer, words: list[str], pieces: Callable[[str], list[str] | None]) -> list[bytes]:
    """The ids of each word. ``pieces`` gives the parts, spelled as in the vocabulary, into which
    the tokenizer splits a simple word; these go straight to its merges. Other words (None) take
    all its steps."""
    merge, out, rest = tokenizer.model.tokenize, [], []
    for word in words:
        parts = pieces(word)
        if parts is None:
            rest.append(word)
            out.append(None)
        else:
            out.append(packed([token.id for part in parts for token in merge(part)]))
    others = iter(merge_texts(tokenizer, rest))
    return [next(others) if ids is None else ids for ids in out]


class WordCache:
    """The ids of words; ``encode`` gives those of new ones. Twice ``cache_words`` words at most, and
    those of the last call, are kept."""

    def __init__(self, encode: Callable[[list], list[bytes]], cache_words: int = CACHE_WORDS):
        self._encode, self._most = encode, cache_words
        self._known, self._older = {}, {}  # words in use, and those of the generation before

    def __call__(self, words: set) -> dict:
        """A dictionary that has the ids of all ``words``."""
        if len(self._known) > self._most:
            self._known, self._older = {}, self._known
        missing = words.difference(self._known)
        new = missing.difference(self._older)
        self._known.update((w, self._older[w]) for w in missing.difference(new))
        new = list(new)
        self._known.update(zip(new, self._encode(new)))
        return self._known


class TextEncoder:
    """Encodes texts word by word. ``split`` cuts a text into words, or gives None if only the
    ``whole`` text can be encoded; ``encode`` gives the ids of new words, kept in a ``WordCache``."""

    def __init__(self, split: Callable[[str], list | None], encode: Callable[[list], list[bytes]],
                 whole: Callable[[list[str]], list[bytes]], cache_words: int = CACHE_WORDS):
        self._split, self._whole, self._cache = split, whole, WordCache(encode, cache_words)

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text is empty."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= _CHUNK_CHARS:
                yield from self._ids(chunk)
                chunk, size = [], 0
        yield from self._ids(chunk)

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        words = [self._split(t) for t in texts]
        known = self._cache(set().union(*(w for w in words if w)))
        for text, own in zip(texts, words):
            yield self._whole([text])[0] if own is None else b"".join(map(known.__getitem__, own))
