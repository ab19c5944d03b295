"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

The pieces that fit a word form a lattice.  A forward pass sums the probability
of all ways to reach each position, and a backward pass draws one way from the
end.  A training run thus sees different segmentations of the same words.  The
draws come from a hash of the row's key and the word's place, so a rerun gives
the same ids.  Decoding restores every text exactly.

Pieces never span the end of a word, so a text is a sequence of independent
words, each with all blanks before it.  Equal words share a lattice, and the lattices
and draws of many words are computed together on whole arrays.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import load, with_arrow_columns

#: SentencePiece's sign for a blank.
BLANK = "▁"
#: Bytes of text whose words are in memory at once, and characters whose lattices are.
GROUP_BYTES, SLICE = 2_000_000, 100_000
#: Words are few when there are less than one for so many characters of the longest.
FEW = 16
#: Bits of a random draw.
DRAW_BITS = 40
#: The first blank after a word.
WORD_END = re.compile("(?<=[^ ]) ")
BASE, STIR = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the final steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(text: str) -> list[str]:
    """The words of ``text`` with the blanks before them, less the one that every word has."""
    return WORD_END.split(text) if "  " in text or text.startswith(" ") else text.split(" ")


class Pieces:
    """The pieces of a SentencePiece model, for sampling and decoding.

    A piece's probability falls with its rank in the vocabulary (Zipf's law), as
    merge-based models store ranks and no frequencies.  ``sharpness`` over 1
    favours common segmentations; values near 0 make all about equally likely.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        size = processor.vocab_size()
        self.output, self.byte_ids = [b""] * size, np.zeros(256, np.int32)
        by_length: dict[int, dict[int, int]] = {}
        rank = np.zeros(size)
        for i in range(size):
            if processor.is_byte(i):
                value = int(processor.id_to_piece(i)[3:5], 16)
                self.output[i], self.byte_ids[value] = bytes([value]), i
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                piece = processor.id_to_piece(i).replace(BLANK, " ")
                self.output[i] = piece.encode()
                rank[i] = min(-processor.get_score(i), size)
                points = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)
                key = np.uint64(0)
                with np.errstate(over="ignore"):
                    for length, point in enumerate(points, 1):
                        key = (key + point + np.uint64(1)) * BASE
                        by_length.setdefault(length, {}).setdefault(int(key), -1)
                by_length[len(points)][int(key)] = i
        self.log_p = -sharpness * np.log(rank + 10)
        self.log_byte = -sharpness * np.log(size + 10.0)
        # For each length: sorted hashes of pieces and of beginnings of longer ones (id -1).
        self.known = [
            (np.array(sorted(found), np.uint64), np.array([found[k] for k in sorted(found)]))
            for _, found in sorted(by_length.items())
        ]

    def edges(self, points: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last character and id of the pieces that fit into words, the longest first.

        ``points`` are the words' code points and ``left`` says how many remain in
        the word from each on.  A character that is no piece has an edge of id -1.
        """
        at, key = np.arange(len(points)), np.zeros(len(points), np.uint64)
        starts, ends, ids = [], [], []
        for length, (keys, found) in enumerate(self.known, 1):
            fits = left[at] >= length
            at, key = at[fits], key[fits]
            key = (key + points[at + length - 1] + np.uint64(1)) * BASE
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[place] == key
            piece = np.where(known, found[place], -1)
            some = (piece >= 0) | (length == 1)
            starts.append(at[some])
            ends.append(starts[-1] + (length - 1))
            ids.append(piece[some].astype(np.int32))
            at, key = at[known], key[known]
        return np.concatenate(starts[::-1]), np.concatenate(ends[::-1]), np.concatenate(ids[::-1])


class Lattices:
    """Lattices of distinct words after the forward pass."""

    def __init__(self, words: list[str], pieces: Pieces):
        self.pieces = pieces
        self.points = np.frombuffer(" ".join(["", *words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        end = np.cumsum(self.size)
        self.last = end - 1  # of each word, the position of its final character
        place = np.arange(len(self.points)) - np.repeat(end - self.size, self.size)
        start, stop, piece = pieces.edges(self.points, np.repeat(self.size, self.size) - place)
        width, weight = np.ones(len(piece), np.int8), pieces.log_p[piece]
        strange = np.flatnonzero(piece < 0)
        plain = self.points[start[strange]]
        width[strange] += (plain >= 0x80).astype(np.int8) + (plain >= 0x800) + (plain >= 0x10000)
        weight[strange] = width[strange] * pieces.log_byte
        # Edges by the place of their end in the word, then by that end; longest first.
        # (Equal lengths are in order already, so both sorts are fast.)
        order = np.argsort(stop, kind="stable")
        level = place[stop[order]].astype(np.uint16 if self.size.max() < 1 << 16 else np.int64)
        order = order[np.argsort(level, kind="stable")]
        self.start, self.piece = start[order], piece[order]
        self.width, weight, stop, depth = width[order], weight[order], stop[order], place[start[order]]
        self.first = np.zeros(len(self.points), np.int64)
        heads = np.flatnonzero(np.concatenate([[True], stop[1:] != stop[:-1]]))
        self.first[stop[heads]] = heads
        ends = np.append(heads[1:], len(stop))
        before = np.where(depth > 0, self.start - 1, len(self.points))
        del start, piece, level, order, depth
        # The log probability of all ways to each position, and 0 for the way to a word's begin.
        reach = np.zeros(len(self.points) + 1)
        if len(words) * FEW < self.size.max():
            self._reach_one_by_one(reach, before, weight, stop[heads], ends)
        else:
            steps = np.searchsorted(place[stop[heads]], np.arange(self.size.max() + 1))
            for low, high in zip(steps[:-1], steps[1:], strict=True):
                a, b, begins = heads[low], ends[high - 1], heads[low:high] - heads[low]
                way = reach[before[a:b]] + weight[a:b]
                most = np.maximum.reduceat(way, begins)
                share = np.exp(way - np.repeat(most, ends[low:high] - heads[low:high]))
                reach[stop[heads[low:high]]] = most + np.log(np.add.reduceat(share, begins))
        # Shares as integers, whose running sums are exact however many words there are.
        share = (np.exp(reach[before] + weight - reach[stop]) * 2.0**DRAW_BITS).astype(np.uint64)
        running = np.cumsum(share)
        self.upto = running - np.repeat(running[heads] - share[heads], ends - heads)
        self.upto[ends - 1] = 1 << 63  # the last one always fits

    @staticmethod
    def _reach_one_by_one(reach: np.ndarray, before: np.ndarray, weight: np.ndarray, stops: np.ndarray, ends: np.ndarray) -> None:
        """The forward pass for few long words, where whole arrays would hold next to nothing."""
        so_far, ways, a = reach.tolist(), list(zip(before.tolist(), weight.tolist(), strict=True)), 0
        for stop, b in zip(stops.tolist(), ends.tolist(), strict=True):
            way = [so_far[i] + w for i, w in ways[a:b]]
            most, a = max(way), b
            so_far[stop] = most + math.log(sum([math.exp(x - most) for x in way]))
        reach[:] = so_far

    def _drawn(self, at: np.ndarray, begin: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The edge drawn for the way back from each position of the words that start at ``begin``."""
        draw = _mix(key + (at - begin + 1).astype(np.uint64) * STIR) >> np.uint64(64 - DRAW_BITS)
        edge = self.first[at]
        behind = np.flatnonzero(self.upto[edge] <= draw)
        while len(behind):
            edge[behind] += 1
            behind = behind[self.upto[edge[behind]] <= draw[behind]]
        return edge

    def sample(self, word: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a drawn segmentation of each word in turn, and the number for each."""
        last, begin = self.last[word], (self.last - self.size + 1)[word]
        if len(word) * FEW < self.size[word].max():
            ways = [self._walk(*one) for one in zip(last.tolist(), begin.tolist(), key, strict=True)]
            edges, number = np.concatenate(ways), np.array([len(way) for way in ways])
        else:
            steps, number, active, at = [], np.zeros(len(word), np.int64), np.arange(len(word)), last
            while len(active):
                edge = self._drawn(at, begin[active], key[active])
                steps.append((active, edge))
                number[active] += 1
                at = self.start[edge] - 1
                more = at >= begin[active]
                at, active = at[more], active[more]
            edges, end = np.empty(number.sum(), np.int64), np.cumsum(number)
            for active, edge in steps:
                end[active] -= 1
                edges[end[active]] = edge
        width = self.width[edges]
        ids, upto = np.repeat(self.piece[edges], width), np.append(0, np.cumsum(width, dtype=np.int64))
        for i in np.flatnonzero(self.piece[edges] < 0):
            raw = chr(int(self.points[self.start[edges[i]]])).encode()
            ids[upto[i]:upto[i + 1]] = self.pieces.byte_ids[list(raw)]
        return ids, np.diff(upto[np.append(0, np.cumsum(number))])

    def _walk(self, last: int, begin: int, key: np.uint64) -> np.ndarray:
        """The edges drawn for one long word, from its begin: draws for all positions, then a walk back over them."""
        edge = self._drawn(np.arange(begin, last + 1), np.int64(begin), key)
        back, at, way = (self.start[edge] - begin - 1).tolist(), last - begin, []
        while at >= 0:
            way.append(at)
            at = back[at]
        return edge[way[::-1]]


def sample_words(words: list[str], keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a drawn segmentation of each word in turn, and the number for each.

    Lattices are made for words of similar length, and for ``SLICE`` characters at a
    time, as they take some hundred times the memory of their words.
    """
    distinct = sorted(set(words), key=len)
    number = dict(zip(distinct, range(len(distinct)), strict=True))
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    part = np.cumsum(np.fromiter(map(len, distinct), np.int64, len(distinct)) + 1) // SLICE
    order = np.argsort(part[codes], kind="stable")
    found, counts = [], np.empty(len(words), np.int64)
    for places in np.split(order, np.flatnonzero(np.diff(part[codes[order]])) + 1):
        low, high = np.searchsorted(part, part[codes[places[0]]] + np.arange(2))
        ids, counts[places] = Lattices(distinct[low:high], pieces).sample(codes[places] - low, keys[places])
        found.append(ids)
    # Back from the order of the slices to that of the words.
    begin, size = np.cumsum(counts) - counts, counts[order]
    place = np.repeat(begin[order] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    ids = np.empty(len(place), np.int32)
    ids[place] = np.concatenate(found)
    return ids, counts


def _pieces(spark: SparkSession, model_file: str, sharpness: float = 1.0):
    """The model's pieces, made once and broadcast: a few megabytes, whatever the input."""
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(Pieces(file.read(), sharpness))


def sample_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with ``piece_ids``, a sampled segmentation of ``text``.

    Rows with the same ``key`` (an integer; null counts as 0) and text get the
    same ids.  A null text has null ids and an empty one has the ids of the
    blank that SentencePiece puts before every text.  Characters that are no
    pieces become bytes.  A column named ``piece_ids`` is replaced.
    """
    known = _pieces(docs.sparkSession, model_file, sharpness)

    def start():
        pieces = known.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column("text").to_pylist()
            split = [[] if t is None else split_words(t) for t in texts]
            words = [w for found in split for w in found]
            if not words:
                return [pa.array([None] * len(texts), pa.list_(pa.int32()))]
            counts = np.array([len(found) for found in split])
            del split
            keys = batch.column(key).cast(pa.int64()).fill_null(0).to_numpy().astype(np.uint64)
            firsts = np.cumsum(counts) - counts
            nth = np.arange(len(words)) - np.repeat(firsts, counts)
            keys = np.repeat(_mix(keys * STIR + np.uint64(seed)), counts) ^ _mix(nth.astype(np.uint64))
            ids, number = sample_words(words, keys, pieces)
            ends = np.concatenate([[0], np.cumsum(number)])[np.concatenate([[0], np.cumsum(counts)])]
            missing = pa.array([t is None for t in texts])
            return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids), mask=missing)]

        return compute

    return with_arrow_columns(docs, "piece_ids array<int>", start, GROUP_BYTES)


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` with ``decoded``, the text that ``piece_ids`` stand for; null ids give null."""
    known = _pieces(rows.sparkSession, model_file)

    def start():
        output = known.value.output.__getitem__

        def texts(column: pa.Array) -> Iterator[str | None]:
            for ids in column:
                yield None if not ids.is_valid else b"".join(map(output, ids.values.to_numpy().tolist()))[1:].decode()

        return lambda batch: [pa.array(texts(batch.column("piece_ids")), pa.string())]

    return with_arrow_columns(rows, "decoded string", start)


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and the checksum of what it decodes to."""
    rows = sample_pieces(load(spark, folder, "documents").select("doc_id", "text"), piece_model())
    decoded = decode_pieces(rows.drop("text"), piece_model())
    return decoded.select("doc_id", "piece_ids", F.crc32("decoded").alias("decoded_crc32"))
