"""Write token ids to compact files in document order, and read them back in parallel.

Format: a folder of Parquet files with one row a block. Documents are sorted by id and cut into
segments, one a task; a segment's blocks share one frequency table, held by its first block.

| column | meaning |
| --- | --- |
| segment, block | position; ids ascend from block to block and from segment to segment |
| doc_ids, lengths | the block's documents and their numbers of ids, end id included |
| table | first block of a segment: frequencies by id (little-endian unsigned 32-bit); else null |
| coded | range-coded ids (see ``rans``) |
| crc | checksum of the block's ids |

A block holds whole documents. It is a checkpoint: with its segment's table it is decoded without
the blocks before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import rans
from starmart.llm.merges import Merges
from starmart.llm.tokens import WordCache, load_tokenizer, merge_texts
from starmart.llm.words import distinct, slices

SEGMENT_BYTES = 16 << 20
BLOCK_IDS = 1 << 18
CACHE_WORDS = 400_000

_FILE = ("segment long, block long, doc_ids array<long>, lengths array<long>, table binary, "
         "coded binary, crc long")
_ROW = pa.schema([("segment", pa.int64()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                  ("lengths", pa.list_(pa.int64())), ("table", pa.binary()), ("coded", pa.binary()), ("crc", pa.int64())])

# Between a letter and white space these have ids of their own.
_MARKS = b".,"


class _Encoder:
    """Encodes columns of texts. Each distinct word of about a megabyte of text is looked up once;
    the texts' ids are then gathered from those of their words."""

    def __init__(self, model: str):
        self._tokenizer = load_tokenizer(model)
        self._special = [t.content.encode().lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._merges, self._cache = Merges(model), WordCache(self._encode, CACHE_WORDS)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        coded = self._merges(words, _MARKS)
        others = iter(merge_texts(self._tokenizer, [w.decode() for w, ids in zip(words, coded) if ids is None]))
        return [next(others) if ids is None else ids for ids in coded]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text is empty."""
        for at, words in slices(pc.ascii_lower(texts), marks=_MARKS):  # the tokenizer lowers the other letters
            data, (first, place) = words.data.tobytes(), distinct(words)
            own = [data[a:b] for a, b in zip(words.begin[first].tolist(), words.stop[first].tolist())]
            coded = list(map(self._cache(set(own)).__getitem__, own))
            ids, sizes = _narrow(np.frombuffer(b"".join(coded), "<u4")), np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            count = sizes[place]
            ends = np.cumsum(count)
            ids = ids[np.repeat((np.cumsum(sizes) - sizes)[place] - ends + count, count) + np.arange(int(count.sum()))]
            parts = np.split(ids, np.append(0, ends)[words.ends[:-1]])
            if any(s in data for s in self._special):  # such texts can't be cut into words
                for i, text in enumerate(texts.slice(at, words.texts).to_pylist()):
                    if text and any(s in text.encode().lower() for s in self._special):
                        parts[i] = _narrow(np.frombuffer(merge_texts(self._tokenizer, [text])[0], "<u4"))
            yield from parts


def _narrow(ids: np.ndarray) -> np.ndarray:
    return ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)


_encoders: dict[str, _Encoder] = {}


def _encoder(model: str) -> _Encoder:
    """This worker's encoder; its cache of words serves all tasks."""
    if model not in _encoders:
        _encoders[model] = _Encoder(model)
    return _encoders[model]


def _blocks(segment: int, ids: list[int | None], coded: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows of one segment."""
    top = max(int(x.max()) for x in coded) + 1
    table = rans.frequency_table(sum(np.bincount(x, minlength=top) for x in coded))
    lengths = np.array([len(x) for x in coded])
    cuts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // BLOCK_IDS, prepend=-1))
    for block, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(coded)])):
        part = np.concatenate(coded[a:b])
        yield pa.RecordBatch.from_pylist([{
            "segment": segment, "block": block, "doc_ids": ids[a:b], "lengths": lengths[a:b].tolist(),
            "table": None if block else table.astype("<u4").tobytes(), "coded": rans.encode(part, table),
            "crc": zlib.crc32(part.astype("<u4").tobytes())}], _ROW)


def write_ids(docs: DataFrame, model: str, path: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids to the new folder ``path`` in
    ascending order of the document id.

    ``model`` is the path, on every machine, of a byte-level BPE ``tokenizer.json`` that lowers case
    and drops white space, so that each word has its own ids. A null or empty text has only the end id. Null document ids
    come first; rows with equal ids stay separate. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    tasks = max(1, -(-size // SEGMENT_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment, ids, coded = _encoder(model), 0, [], []
        end = np.array([end_id], np.uint16 if end_id < 1 << 16 else np.uint32)
        for batch in batches:
            segment = batch.column(0)[0].as_py() if batch.num_rows else segment
            ids += batch.column(1).to_pylist()
            coded += [np.append(x, end) for x in encoder(batch.column(2))]
        if coded:
            yield from _blocks(segment, ids, coded)

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange(tasks, "id").sortWithinPartitions("id")
     .select(F.spark_partition_id().cast("long").alias("segment"), "id", "text")
     .mapInArrow(run, _FILE)
     .write.option("compression", "none").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by ``write_ids``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit
    integers), one row a document. Blocks are decoded independently and their checksums verified.
    """
    blocks = spark.read.schema(_FILE).parquet(path)
    total = F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")
    # One row a segment, then one row a block of that segment.
    segments = blocks.groupBy("segment").agg(F.sum(total).alias("n"), F.max("table").alias("shared"))
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select("segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("segment").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (blocks.join(segments.select("segment", "shared"), "segment").join(offsets, "segment")
              .select("segment", "block", (F.col("offset") + F.coalesce(F.sum(total).over(own), F.lit(0))).alias("start"),
                      "doc_ids", "lengths", "shared", "coded", "crc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, decoder = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["segment"] != segment:
                    segment, decoder = row["segment"], rans.Decoder(np.frombuffer(row["shared"], "<u4"))
                lengths = np.array(row["lengths"], np.int64)
                data = decoder(row["coded"], int(lengths.sum())).astype("<u4").tobytes()
                if zlib.crc32(data) != row["crc"]:
                    raise ValueError(f"damaged block {row['block']} of segment {segment}")
                ends = np.cumsum(lengths)
                texts = [data[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
                                       pa.array(lengths), pa.array(texts, pa.binary())],
                                      ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
