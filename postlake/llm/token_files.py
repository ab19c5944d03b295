"""Token-id files compressed by a range asymmetric numeral system (rANS).

Documents are written in the order of their ids as independent blocks.  One
table of token frequencies, counted over the whole corpus, serves all blocks.
In a block, 1,024 interleaved coders take turns, so that encoding and decoding
work on whole vectors; a block stores the coders' states, where decoding
starts, and a checksum of its ids, so any block can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import load
from postlake.session import fresh_dir

LANES = 1024
#: Ids after which a block ends with the document at hand.
BLOCK_IDS = 1 << 18
BITS = 20
FLOOR = np.uint64(1 << 31)
WORD = np.uint64(32)

#: Bytes of parts and their ids that a Python worker remembers before it starts over.
REMEMBERED_BYTES = 300_000_000
#: Bytes of texts whose ids are looked up at once.
GROUP_BYTES = 4_000_000
#: Kinds of UTF-8 bytes: visible ASCII but for the apostrophe, white space, and first
#: bytes of characters that are surely no white space.
LETTER, DIGIT, MARK, NEWLINE, BLANK, LETTER_AHEAD, OTHER = range(7)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[0x21:0x7F] = MARK
KINDS[ord("'")] = OTHER
KINDS[0x30:0x3A] = DIGIT
KINDS[0x41:0x5B] = KINDS[0x61:0x7B] = LETTER
KINDS[ord("\n")], KINDS[ord(" ")] = NEWLINE, BLANK
KINDS[0xC3:0xE0] = KINDS[0xE4:0xF5] = LETTER_AHEAD

BLOCK = "part int, block int, doc_ids array<long>, lengths array<int>, "


class Frequencies:
    """Token counts scaled to a sum of 2**BITS, with at least 1 for every id."""

    def __init__(self, counts: np.ndarray):
        room = (1 << BITS) - len(counts)
        share = np.floor(counts * (room / max(1, counts.sum()))).astype(np.int64) + 1
        share[np.argmax(share)] += (1 << BITS) - share.sum()
        self.share = share.astype(np.uint64)
        self.below = np.concatenate([[0], np.cumsum(share)[:-1]]).astype(np.uint64)
        self.by_slot = np.repeat(np.arange(len(share)), share)


def encode_ids(ids: np.ndarray, table: Frequencies) -> bytes:
    """``ids`` as the coders' final states and the words they put out."""
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, np.argmax(table.share))
    padded[:len(ids)] = ids
    state, words = np.full(LANES, FLOOR), []
    for row in padded.reshape(steps, LANES)[::-1]:
        share = table.share[row]
        full = state >= (share << np.uint64(63 - BITS))
        words.append(state[full].astype(np.uint32))
        state[full] >>= WORD
        whole, rest = np.divmod(state, share)
        state = (whole << np.uint64(BITS)) + rest + table.below[row]
    return state.astype("<u8").tobytes() + np.concatenate([*words[::-1], np.zeros(0, np.uint32)]).astype("<u4").tobytes()


def decode_ids(data: bytes, count: int, table: Frequencies) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` wrote."""
    state = np.frombuffer(data, "<u8", LANES).copy()
    words, at = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64), 0
    ids = np.empty((-(-count // LANES), LANES), np.uint32)
    for row in ids:
        slot = state & np.uint64((1 << BITS) - 1)
        row[:] = table.by_slot[slot]
        state = table.share[row] * (state >> np.uint64(BITS)) + slot - table.below[row]
        empty = np.flatnonzero(state < FLOOR)
        state[empty] = (state[empty] << WORD) | words[at:at + len(empty)]
        at += len(empty)
    return ids.reshape(-1)[:count]


def part_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin that a byte-level tokenizer never joins.

    ``data`` holds the texts' UTF-8 bytes.  Words start with the blank before them,
    and letters, digits and marks of ASCII part from each other, as does a lone line
    break.  Nothing is split at apostrophes or within longer white space.
    """
    kind = KINDS[data]
    visible, newline = kind <= MARK, kind == NEWLINE
    start = np.zeros(len(data), bool)
    start[:-1] = (kind[:-1] == BLANK) & (visible[1:] | (kind[1:] == LETTER_AHEAD))
    start[text_starts[text_starts > 0] - 1] = False  # the next text doesn't follow a last blank
    start[1:] |= visible[:-1] & (newline[1:] | (visible[1:] & (kind[1:] != kind[:-1])))
    start[2:] |= visible[2:] & newline[1:-1] & visible[:-2]
    start[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(start)


class PartTokenizer:
    """Encodes whole texts, each distinct part only when it is first met.

    For byte-level tokenizers that put a space at the front of the word after
    it: their ids for a text are those of its parts (see ``part_starts``) one
    after another.  Texts that hold a special token are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known, self.size = {}, 0

    def learn(self, parts: Iterable[bytes]) -> None:
        """Remember the ids of ``parts`` as little-endian 32-bit integers."""
        found = self.tokenizer.encode_batch_fast(list(map(bytes.decode, parts)), add_special_tokens=False)
        for part, encoding in zip(parts, found, strict=True):
            ids = encoding.ids
            self.known[part] = pack(f"<{len(ids)}I", *ids)
            self.size += 250 + len(part)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for null."""
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_binary())])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if not len(data):
            return [b""] * len(texts)
        starts = part_starts(data, offsets[:-1])
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special)):
                starts = starts[(starts <= offsets[i]) | (starts >= offsets[i + 1])]
        ends = pa.py_buffer(np.append(starts, len(data)))
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        distinct, codes = parts.dictionary.to_numpy(zero_copy_only=False), parts.indices.to_numpy()
        found = list(map(self.known.get, distinct))
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self.learn(distinct[new])
            for i in new:
                found[i] = self.known[distinct[i]]
        # The ids of all parts in the order of the texts, gathered from those of the distinct ones.
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first, sizes = np.cumsum(size) - size, size[codes]
        upto = np.append(0, np.cumsum(sizes))
        place = np.repeat(first[codes] - upto[:-1], sizes) + np.arange(upto[-1])
        raw = np.frombuffer(b"".join(found), "<u4")[place].tobytes()
        bounds = (4 * upto[np.searchsorted(starts, offsets)]).tolist()
        return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def part_tokenizer(definition: str) -> PartTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the parts it knows."""
    return PartTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> DataFrame:
    """Write the ids of all texts as plain blocks in the order of ``doc_id`` and return them.

    A text's ids end with ``end_id``, which is all that a null or empty text
    has.  Rows that share an id are neighbours, ordered by a hash of the text;
    rows without an id come first.  The tokenizer, a byte-level one (see
    ``PartTokenizer``), is read once in every Python worker.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyspark import TaskContext

        tokenizer, end = part_tokenizer(definition.value), np.array([end_id], "<u4").tobytes()
        part, block, held, ids, lengths, docs_held = TaskContext.get().partitionId(), 0, 0, [], [], []

        def row() -> pa.RecordBatch:
            data = b"".join(ids)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "doc_ids": docs_held, "lengths": lengths, "ids": data}], schema
            )

        for batch in batches:
            size = max(1, batch.num_rows * GROUP_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                for doc_id, found in zip(some.column("doc_id").to_pylist(), tokenizer(some.column("text")), strict=True):
                    ids.append(found + end)
                    lengths.append(len(ids[-1]) // 4)
                    docs_held.append(doc_id)
                    held += lengths[-1]
                    if held >= BLOCK_IDS:
                        yield row()
                        block, held, ids, lengths, docs_held = block + 1, 0, [], [], []
        if ids:
            yield row()

    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())), ("ids", pa.binary()),
    ])
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(run, BLOCK + "ids binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def count_ids(blocks: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all blocks; the driver gets one number for an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for data in batch.column("ids"):
                counts += np.bincount(np.frombuffer(data.as_buffer(), "<u4"), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    rows = blocks.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_token_files(blocks: DataFrame, counts: np.ndarray, path: str) -> None:
    """Write ``blocks`` compressed under ``path/blocks`` and the token counts under ``path/counts``."""
    table = Frequencies(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                raw = row.column("ids")[0].as_py()
                data = encode_ids(np.frombuffer(raw, "<u4"), table)
                arrays = [row.column(c) for c in ("part", "block", "doc_ids", "lengths")]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array([zlib.crc32(raw)], pa.int64()), pa.array([data], pa.binary())],
                    names=["part", "block", "doc_ids", "lengths", "crc32", "data"],
                )

    spark = blocks.sparkSession
    spark.createDataFrame([(counts.tolist(),)], "counts array<long>").coalesce(1).write.parquet(f"{path}/counts")
    packed = blocks.mapInArrow(run, BLOCK + "crc32 long, data binary")
    packed.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: the ids before it, and its own as 32-bit integers.

    A block whose ids don't match its checksum raises an error.
    """
    table = Frequencies(np.array(spark.read.parquet(f"{path}/counts").first()["counts"]))
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                ends = np.cumsum(row["lengths"])
                raw = decode_ids(row["data"], int(ends[-1]), table).astype("<u4").tobytes()
                if zlib.crc32(raw) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["before"], pa.int64()),
                        pa.array([raw[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    # One row for a block, which has a few hundred thousand ids: first the sums
    # of whole parts, then those of the blocks within each part.
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.sum("n").over(earlier).alias("parts_before"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("blocks_before", F.sum("n").over(inside)).join(parts, "part").select(
        "part", "block",
        (F.coalesce("parts_before", F.lit(0)) + F.coalesce("blocks_before", F.lit(0))).alias("before"),
    )
    return blocks.join(starts, ["part", "block"]).mapInArrow(run, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the corpus's token files, and their checksum."""
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blocks = tokenize(load(spark, folder, "documents"), tokenizer, 2, f"{path}/plain")
    write_token_files(blocks, count_ids(blocks, 50_257), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
