"""Byte-level BPE encoding and decoding of text columns.

The corpus's frequent words are compiled with their token ids into a shared-suffix lexicon,
which Spark hands to every executor as a file and which the workers memory-map. Words outside
it are merged exactly by the tokenizer's rules.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.lexicon import Lexicon, compile_lexicon
from starmart.llm.tokens import BYTE_CHARS, TextEncoder, byte_chars, load_tokenizer, merge_texts, merge_words
from starmart.llm.words import slices

LEXICON_WORDS = 100_000
CACHE_WORDS = 75_000  # besides those of the lexicon, which all workers of a machine share

# Unicode white space. A word takes the last white-space character before it along; the rest of
# a longer run of white space is a word of its own.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(rf"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]?[^{_SPACE}]+")


def frequent_words(docs: DataFrame, text_col: str, n: int) -> list[str]:
    """The ``n`` most frequent words of all texts (fewer if the others are rarer than one in
    ``n`` everywhere).

    A word with at least a share of 1/n in the corpus has it in some batch of texts, so only
    such words leave a batch, and the shuffle stays small.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in slices(batch.column(0)):
                _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                often = times * n >= len(words.hashes)
                spans = zip(words.begin[first[often]].tolist(), words.stop[first[often]].tolist())
                data = words.data.tobytes()
                yield pa.record_batch([pa.array([data[a:b].decode() for a, b in spans], pa.string()),
                                       pa.array(times[often], pa.int64())], ["word", "times"])

    counted = (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, times long")
               .groupBy("word").agg(F.sum("times").alias("times")))
    return counted.orderBy(F.desc("times"), "word").limit(n).select("word").toArrow()["word"].to_pylist()


def _ship_lexicon(docs: DataFrame, text_col: str, model: str, n: int) -> str:
    """Compile the lexicon and register it with Spark; returns the name executors find it by.

    Tasks merge the words: a tokenizer takes much memory, and its library keeps most of it."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(model)
        for batch in batches:
            ids = merge_texts(tokenizer, batch.column(0).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["word", "ids"])

    words, spark = [" " + w for w in frequent_words(docs, text_col, n)], docs.sparkSession
    known = {}
    if words:
        merged = spark.createDataFrame(pa.table({"word": words})).mapInArrow(merge, "word string, ids binary").toArrow()
        known = {w.encode(): np.frombuffer(x, "<u4").tolist() for w, x in zip(*(c.to_pylist() for c in merged.columns))}
    handle, path = tempfile.mkstemp(".lexicon", dir=SparkFiles.getRootDirectory())
    os.close(handle)
    compile_lexicon(known, path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


# A run of Latin letters after a space or a line break, with at most one mark at its end.
_SIMPLE = re.compile("([ \n]?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")


def _pieces(word: str) -> list[str] | None:
    """How the tokenizer splits a simple word: a space stays with its letters, a line break doesn't."""
    simple = _SIMPLE.fullmatch(word)
    if not simple:
        return None
    before, letters, after = simple.groups()
    parts = [before, letters, after] if before == "\n" else [before + letters, after]
    return [byte_chars(part) for part in parts if part]


_encoders: dict[tuple[str, str], TextEncoder] = {}


def _encoder(model: str, lexicon: str) -> TextEncoder:
    """This worker's encoder; it and its cache serve all tasks of one job."""
    if (model, lexicon) not in _encoders:
        _encoders.clear()
        tokenizer = load_tokenizer(model)
        frequent = Lexicon(SparkFiles.get(lexicon))
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

        def split(text: str) -> list[str] | None:
            return None if any(s in text for s in special) else _WORD.findall(text)

        def encode(words: list[str]) -> list[bytes]:
            found = frequent.find([w.encode() for w in words])
            unseen = [w for w, ids in zip(words, found) if ids is None]
            merged = iter(merge_words(tokenizer, unseen, _pieces))
            return [next(merged) if ids is None else ids for ids in found]

        _encoders[model, lexicon] = TextEncoder(split, encode, lambda texts: merge_texts(tokenizer, texts), CACHE_WORDS)
    return _encoders[model, lexicon]


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
           lexicon_words: int = LEXICON_WORDS, decoded_col: str | None = None) -> DataFrame:
    """The token ids of every text: the id column, ``n_tokens`` and ``ids`` (binary,
    little-endian unsigned 32-bit integers), one row per row of ``docs``.

    ``model`` is the path, on every machine, of a byte-level BPE ``tokenizer.json`` that has no
    normalizer. Special tokens are recognised in texts but none is added. A null or empty text
    has no ids. Other columns are ignored. With ``decoded_col``, that column has the text that the ids
    decode to (see ``decode``); doing both at once takes fewer Python workers than one after the other.
    """
    lexicon = _ship_lexicon(docs, text_col, model, lexicon_words)
    table = _token_bytes(load_tokenizer(model)) if decoded_col else []
    names = [id_col, "n_tokens", "ids", *([decoded_col] if decoded_col else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, lexicon)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = list(encoder(part.column(1).to_pylist()))
                columns = [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decoded_col:
                    columns.append(pa.array([_text_of(x, table) for x in ids], pa.string()))
                yield pa.record_batch(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
            .mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids binary" + (f", `{decoded_col}` string" if decoded_col else "")))


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token."""
    byte = {c: b for b, c in BYTE_CHARS.items()}
    special = tokenizer.get_added_tokens_decoder()
    table = []
    for i in range(tokenizer.get_vocab_size()):
        token = tokenizer.id_to_token(i) or ""
        table.append(token.encode() if i in special else bytes(byte[c] for c in token))
    return table


def _text_of(ids: bytes, table: list[bytes]) -> str:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def decode(encoded: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of ``ids_col`` in ``text_col``; a null gives an empty text.
    Special tokens are kept."""
    fields = [f for f in encoded.schema if f.name != text_col]
    names = [f.name for f in fields]
    table = _token_bytes(load_tokenizer(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [_text_of(x or b"", table) for x in part.column(ids_col).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*names, text_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), f"`{text_col}` string"])
    return encoded.select(*(F.col(f"`{n}`") for n in names)).mapInArrow(run, schema)
