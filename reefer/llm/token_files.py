"""Token-id files: a corpus as Huffman-coded ids, in the order of its document ids or another one.

A folder of token files holds two Parquet tables.  ``blocks`` has one row
for every run of whole documents with about ``BLOCK_BYTES`` of text, and each row
can be decoded alone:

    start        ids in the corpus before the block
    doc_ids      64-bit document ids, little-endian
    sizes        64-bit numbers of ids of these documents
    checkpoints  64-bit bit offsets of every 256th id
    payload      the ids' codes, highest bit first

``codebook`` has the length in bits of every id's canonical code.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.llm import huffman
from reefer.llm.tables import batch, land
from reefer.llm.text import WordHasher, text_blocks

BLOCK_BYTES = 1 << 19  # of text in a block
LONGEST_CODE = 16
CACHED_WORDS = 1 << 21
CACHED_IDS = 1 << 24


class WordTokenizer:
    """Ids of texts, for tokenizers that drop white space and never look across it.

    Words are looked up by their hash in a direct-mapped cache of fixed
    size; only words that it lacks go to the tokenizer.
    """

    MARK = "~"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.hasher = WordHasher(lower=False)
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.keys, self.first = np.zeros(CACHED_WORDS, np.uint64), np.zeros(CACHED_WORDS, np.int32)
        self.count, self.pool, self.used = np.zeros(CACHED_WORDS, np.int32), np.zeros(1 << 16, np.uint32), 0

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and each word's number of ids.

        Words are encoded many at a time with a marking word between them.
        """
        plain = [i for i, w in enumerate(words) if self.MARK not in w] if len(self.mark) == 1 else []
        rest = sorted(set(range(len(words))) - set(plain))
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        groups = [plain[i:i + 256] for i in range(0, len(plain), 256)]
        coded = self.tokenizer.encode_batch_fast([f" {self.MARK} ".join(words[i] for i in g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, coded):
            ids = np.array(encoding.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark[0]).tolist()
            for i, a, b in zip(group, [-1, *cuts], [*cuts, len(ids)]):
                out[i] = ids[a + 1:b]
        for i in rest:
            out[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
        return np.concatenate(out), np.array([len(x) for x in out])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        words = self.hasher.words(data, offsets)
        slot = words.hashes >> np.uint64(64 - CACHED_WORDS.bit_length() + 1)
        first, count = self.first[slot], self.count[slot]
        missing = np.flatnonzero(self.keys[slot] != words.hashes)
        if len(missing):
            keys, at, back = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            raw = data.tobytes()
            ids, sizes = self.word_ids([raw[a:b].decode() for a, b in zip(words.starts[missing[at]].tolist(), words.ends[missing[at]].tolist())])
            while self.used + len(ids) > len(self.pool):
                self.pool = np.r_[self.pool, np.zeros_like(self.pool)]
            self.pool[self.used:self.used + len(ids)] = ids
            starts = self.used + np.cumsum(sizes) - sizes
            self.used += len(ids)
            into = slot[missing[at]]
            self.keys[into], self.first[into], self.count[into] = keys, starts, sizes
            first[missing], count[missing] = starts[back], sizes[back]
        ends = np.cumsum(count, dtype=np.int64)
        out = self.pool[np.repeat(first - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        if self.used > CACHED_IDS:
            self.clear()
        return out, np.r_[0, ends][words.bounds]


class TextTokenizer:
    """Ids of texts, for every other tokenizer: whole texts go to it."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        coded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], add_special_tokens=False)
        ids = [np.array(x.ids, np.uint32) for x in coded]
        return np.concatenate(ids), np.cumsum([0] + [len(x) for x in ids])


def kept_in_process(kind: type, definition: str):
    """One tokenizer for all tasks of a Python worker.

    Functions reach the workers by value, so their modules' variables end
    with each task; an attribute of ``sys`` does not.
    """
    held = sys.__dict__.setdefault("_kept_tokenizers", {})
    key = kind.__name__, zlib.crc32(definition.encode()), len(definition)
    if key not in held:
        held.clear()
        held[key] = kind(definition)
    return held[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, spaces_dropped: bool = True,
                      order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text; other columns are ignored) into token files at ``path``.

    ``end_id`` closes every document.  A NULL or empty text has only that
    id.  Documents stand in ascending order of the columns ``order``.
    Repeated doc_ids stay separate documents.  With
    ``spaces_dropped`` the tokenizer must ignore white space and its pieces
    must end there.  An empty table gives files without documents.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())
    kind = WordTokenizer if spaces_dropped else TextTokenizer
    raw = pa.schema([("shard", pa.int32()), ("place", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.binary()),
                     ("sizes", pa.binary()), ("ids", pa.binary()), ("counts", pa.binary())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, place = kept_in_process(kind, definition.value), TaskContext.get().partitionId(), 0
        total = np.zeros(end_id + 1, np.int64)
        for rows in batches:
            for low, high, data, offsets in text_blocks(rows.column(1), BLOCK_BYTES):
                ids, bounds = tokenizer.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
                # Two bytes hold most vocabularies' ids; readers tell by the size.
                packed = ids.astype("<u2") if len(total) <= 1 << 16 else ids
                yield batch(raw, [shard], [place], [len(ids)], [rows.column(0)[low:high].cast(pa.int64()).to_numpy(zero_copy_only=False).astype("<i8").tobytes()],
                            [(np.diff(bounds) + 1).astype("<i8").tobytes()], [packed.tobytes()], [None])
                place += len(ids)
        yield batch(raw, [shard], [None], [0], [None], [None], [None], [total.tobytes()])

    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    landed = land(ordered.mapInArrow(tokenize, "shard int, place long, n_ids long, doc_ids binary, sizes binary, ids binary, counts binary"), "ids")
    blocks = landed.where("place is not null")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for x in rows.column(0):
                total = np.frombuffer(x.as_buffer(), np.int64)
                ids = np.flatnonzero(total)
                yield batch(pa.schema([("id", pa.int64()), ("n", pa.int64())]), ids, total[ids])

    # One row for each id of the vocabulary, and one for each written shard.
    counts = landed.where("counts is not null").select("counts").mapInArrow(spread, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    dense = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    dense[counts["id"]] = counts["n"]
    lengths = huffman.code_lengths(dense, max(LONGEST_CODE, int(np.ceil(np.log2(max(2, len(counts)))))))
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).toPandas().sort_values("shard")
    before = dict(zip(shards["shard"].tolist(), (shards["n"].cumsum() - shards["n"]).tolist()))
    plan = spark.sparkContext.broadcast((lengths, huffman.codes(lengths), before))
    coded = pa.schema([("start", pa.int64()), ("doc_ids", pa.binary()), ("sizes", pa.binary()), ("checkpoints", pa.binary()), ("payload", pa.binary())])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, codes, before = plan.value
        for rows in batches:
            for shard, place, doc_ids, sizes, ids in zip(*(rows.column(k) for k in range(5))):
                width = len(ids.as_buffer()) // max(1, int(np.frombuffer(sizes.as_buffer(), "<i8").sum()))
                payload, marks = huffman.encode(np.frombuffer(ids.as_buffer(), f"<u{width or 4}"), lengths, codes)
                yield batch(coded, [before[shard.as_py()] + place.as_py()], [doc_ids.as_py()], [sizes.as_py()], [marks.astype("<i8").tobytes()], [payload])

    (blocks.select("shard", "place", "doc_ids", "sizes", "ids")
     .mapInArrow(compress, "start long, doc_ids binary, sizes binary, checkpoints binary, payload binary").write.parquet(f"{path}/blocks"))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked, ``ids`` of every document in the token files.

    ``start`` counts the ids of all documents before it; the checksum is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    book = spark.read.schema("id long, bits int").parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.uint8)
    lengths[book["id"]] = book["bits"]
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int64()))] * with_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(lengths)
        for rows in batches:
            for at in range(0, rows.num_rows, 16):
                some = rows.slice(at, 16)
                number = lambda k, i: np.frombuffer(some.column(k)[i].as_buffer(), "<i8")
                sizes = [number(2, i) for i in range(some.num_rows)]
                blocks = [(np.frombuffer(some.column(4)[i].as_buffer(), np.uint8), number(3, i), int(sizes[i].sum())) for i in range(some.num_rows)]
                for i, ids in enumerate(decoder.decode(blocks)):
                    ends = np.cumsum(sizes[i])
                    begins = ends - sizes[i]
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                    columns = [number(1, i), some.column(0)[i].as_py() + begins, sizes[i], crc]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int64())))
                    yield batch(schema, *columns)

    blocks = spark.read.schema("start long, doc_ids binary, sizes binary, checkpoints binary, payload binary").parquet(f"{path}/blocks")
    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
