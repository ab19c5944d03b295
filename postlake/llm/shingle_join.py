"""Near-duplicate texts by an exact Jaccard join on word shingles with grouped prefixes.

Two texts can only be similar enough if they share one of their rarest shingles,
their prefix.  Texts with equal shingle sets count once, and sets with equal
prefix and size form a group, which stands for its members in the index of
prefixes.

What is wanted are the connected components, so most pairs within a large group
of near copies need no look.  Each set is first compared with the one set that
most of its prefix leads to, the least edited of its kind.  Then only pairs of different components that
share enough of their prefixes are compared, all of them, so no link between
components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import GROUP_BYTES, load, stored, with_arrow_columns
from postlake.operators.graph import connected_components

#: Shingles known as frequent.  They only move back in the order of rarity, so
#: this bound affects speed and never the result.
FREQUENT = 1 << 17
#: Rows of three numbers that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Bytes of text hashed at once; the arrays for it take some 40 times as much.
PART_BYTES = 2_000_000
#: Bits of the sketch that rules out most pairs before their sets are read.
SKETCH_BITS = 2048
#: Columns of the sketch folded to a quarter, for the join of the index with itself.
FOLDS = [f"fold_{i}" for i in range(SKETCH_BITS // 256)]


BASE, STIR = 0x9E3779B97F4A7C15 | 1, np.uint64(0xBF58476D1CE4E5B9)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class Shingler:
    """Hashed sets of texts' word shingles.

    Words are what stands between ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle has one shingle of all its words.
    """

    def __init__(self, words: int):
        self.words = words
        self.up = self.down = np.ones(1, np.uint64)

    def word_hashes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every word in ``data``, and where each text's words begin."""
        if len(self.up) < len(data):
            self.up, self.down = _powers(BASE, len(data)), _powers(pow(BASE, -1, 1 << 64), len(data))
        space = SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        edges = offsets[:-1][(offsets[:-1] < offsets[1:])]
        begins[edges] = ~space[edges]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), int)
        # A sum of characters times powers of their place, taken back to the word's start.
        terms = LOWER[data] * self.up[:len(data)]
        terms[space] = 0
        hashes = np.add.reduceat(terms, starts) * self.down[starts]
        return (hashes ^ (hashes >> np.uint64(31))) * STIR, np.searchsorted(starts, offsets)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted set of each text; none for a null one."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        if size > PART_BYTES and len(texts) > 1:
            half = len(texts) // 2
            return self(texts[:half]) + self(texts[half:])
        data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
        hashes, bounds = self.word_hashes(data, offsets - offsets[0])

        def rolled(found: np.ndarray, width: int) -> np.ndarray:
            count = len(found) - width + 1
            value = np.full(count, width, np.uint64)
            for i in range(width):
                value = (value ^ found[i:i + count]) * STIR
                value ^= value >> np.uint64(29)
            return value.view(np.int64)

        every = rolled(hashes, self.words) if len(hashes) >= self.words else None
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a < self.words:
                sets.append(rolled(hashes[a:b], b - a) if b > a else np.zeros(0, np.int64))
            else:
                found = np.sort(every[a:b - self.words + 1])
                sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        return sets


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that many texts share, the most frequent last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in batches:
            size = max(1, batch.num_rows * GROUP_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, size):
                found = np.sort(np.concatenate(shingles(batch.column(0).slice(at, size))))
                heads = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(found)])
                counts = np.diff([*heads, len(found)])
                some = counts > 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[heads[some]]), pa.array(counts[some])], names=["shingle", "n"]
                )

    seen = docs.select("text").mapInArrow(run, "shingle long, n long")
    top = seen.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    return top.select("shingle").toArrow()["shingle"].to_numpy()[::-1]


def _shingled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``row, doc_id, text_key, n_shingles, node, bundle, sketch, prefix`` of every document.

    ``node`` stands for the set, ``prefix`` holds its rarest shingles: so many
    that no text similar enough can lack them all.  ``bundle`` stands for sets of
    one size and prefix.  Each shingle flips one bit of ``sketch``.
    """
    frequent = frequent_shingles(docs, words)
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], order + 1))

    def start():
        shingles, (keys, ranks) = Shingler(words), known.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            sizes, nodes, bundles, sketches, prefixes = [], [], [], [], []
            for found in shingles(batch.column("text")):
                sizes.append(len(found))
                flipped = np.bincount(found & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(flipped.astype(np.uint8)).view(np.int64))
                nodes.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63))
                if len(keys):
                    place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    rank = np.where(keys[place] == found, ranks[place], 0)
                    found = found[np.argsort(rank, kind="stable")]
                prefixes.append(found[:len(found) + (-percent * len(found) // 100) + 1] if len(found) else found)
                bundles.append(xxhash.xxh3_64_intdigest(prefixes[-1].tobytes(), seed=len(found)) - (1 << 63))
            return [
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array(bundles, pa.int64()),
                pa.array(sketches, pa.list_(pa.int64())),
                pa.array(prefixes, pa.list_(pa.int64())),
            ]

        return compute

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return with_arrow_columns(rows, "n_shingles long, node long, bundle long, sketch array<long>, prefix array<long>", start).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "n_shingles", "node", "bundle", "sketch", "prefix"
    )


def _folded(sketch: Column) -> list[Column]:
    """The sketch with its quarters laid over each other; a shingle still flips one bit."""
    n = len(FOLDS)
    return [
        sketch[i].bitwiseXOR(sketch[i + n]).bitwiseXOR(sketch[i + 2 * n]).bitwiseXOR(sketch[i + 3 * n]).alias(name)
        for i, name in enumerate(FOLDS)
    ]


def _may_be_similar(percent: int, common: Column) -> Column:
    """Whether sets of ``n_a`` and ``n_b`` shingles with ``common`` ones in both prefixes
    can be similar: beyond those they share at most what the longer remainder holds."""
    remainder = F.ceil(F.greatest("n_a", "n_b") * percent / 100) - 1
    return (100 + percent) * (common + remainder) >= percent * (F.col("n_a") + F.col("n_b"))


def _similar(docs: DataFrame, pairs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Of ``pairs`` (``src, dst``) those whose shingle sets are similar enough.

    At least as many shingles differ as bits of the sketches do, which leaves few
    pairs whose sets must be read.
    """
    a = members.select(F.col("node").alias("src"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    b = members.select(F.col("node").alias("dst"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    both, differ = F.col("n_a") + F.col("n_b"), F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    likely = (100 + percent) * (both - differ) >= 2 * percent * both
    pairs = stored(pairs.join(a, "src").join(b, "dst").where(likely).select("src", "dst"))
    ends = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node"))).distinct()
    sets = _sets(docs, members.join(ends, "node"), words)
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return stored(
        pairs.join(left, "src")
        .join(right, "dst")
        .where(100 * common >= percent * (F.size("left") + F.size("right") - common))
        .select("src", "dst")
    )


def link_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, component`` for every row of ``doc_id, text``.

    Texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths.  ``component_id`` is the
    smallest ``doc_id`` reached over links, itself included.  Null and empty
    texts have no shingles and are linked with nothing.  Rows may share an id;
    one without an id links texts but names no component.  ``text_key`` is
    Spark's ``xxhash64`` of the text, which tells rows with one id apart.
    ``component`` numbers the components whatever their ids, and is null for
    texts without shingles.
    """
    rows = stored(_shingled(docs, words, percent))
    full = rows.where("n_shingles > 0")
    # The shingles of a prefix are read from one row of each group only.
    nodes = full.groupBy("node").agg(
        F.first("bundle").alias("bundle"),
        F.first("n_shingles").alias("n"),
        F.first("sketch").alias("sketch"),
        F.min(F.struct("row", "doc_id", "text_key")).alias("example"),
    )
    group = Window.partitionBy("bundle")
    nodes = stored(nodes.withColumn("head", F.min("node").over(group)).withColumn("members", F.count("node").over(group)))
    heads = nodes.where("node = head").select(F.col("example.row").alias("row"), "head", "members")
    shingle = Window.partitionBy("shingle")
    # The index: prefixes' shingles that lead from one set to another.
    index = stored(
        rows.select("row", "prefix")
        .join(heads, "row")
        .select(F.explode("prefix").alias("shingle"), "head", (F.col("members") > 1).alias("several"))
        .withColumn("shared", F.col("several") | (F.min("head").over(shingle) < F.max("head").over(shingle)))
        .where("shared")
        .select("shingle", "head")
    )
    members = stored(
        nodes.join(index.select("head").distinct(), "head", "left_semi").select("node", "head", "n", "members", "sketch", "example")
    )
    # Of near copies the least edited one is nearest to all others; its prefix
    # has the fewest shingles of its own.
    size = members.where("node = head").select("head", "n", "members", *_folded(F.col("sketch")))
    own = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("count")
    central = stored(
        index.groupBy("head").count().join(size, "head").select("head", "n", "count", own.alias("own"), "members", *FOLDS)
    )
    votes = (
        index.join(central, "head")
        .withColumn("hub", F.min(F.struct(F.col("own") / F.col("n"), F.xxhash64("head"), "head")).over(shingle)["head"])
        .where("head != hub")
        .groupBy("head", "hub")
        .agg(F.count(F.lit(1)).alias("c"))
        .join(size.select("head", F.col("n").alias("n_a")), "head")
        .join(size.select(F.col("head").alias("hub"), F.col("n").alias("n_b")), "hub")
        .where(_may_be_similar(percent, F.col("c")))
    )
    first = (
        votes.groupBy("head").agg(F.max_by("hub", F.struct("c", "hub")).alias("dst")).select(F.col("head").alias("src"), "dst")
    ).unionByName(members.where("node != head").select(F.col("node").alias("src"), F.col("head").alias("dst")))
    links = _similar(docs, first, members, words, percent)
    near = connected_components(links, members.select("node"))
    labelled = stored(members.select("node", "head", "n").join(near, "node"))

    rest = _similar(docs, _open_pairs(index, central, labelled, percent), members, words, percent)
    final = connected_components(links.unionByName(rest))
    named = rows.join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"),
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates, that of the smallest id.

    Texts without shingles are nobody's duplicates and stay.  Rows that repeat
    both id and text stay once.  Rows without an id are kept like others, but
    give way to a near-duplicate that has one.
    """
    linked = link_texts(docs, words, percent)
    texts, empty = linked.where("n_shingles > 0"), linked.where("n_shingles = 0")
    key = F.struct("doc_id", "text_key").alias("kept_key")
    named_first = F.struct(F.col("doc_id").isNull().alias("unnamed"), key)
    kept = texts.groupBy("component").agg(F.min(named_first)["kept_key"].alias("kept_key")).select("kept_key")
    kept = kept.unionByName(empty.select(key)).distinct()
    row_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    # Without an id and words, nothing shows that a row repeats another.
    bare = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(r"[^\x09-\x0D ]"), F.lit(False))
    apart = F.when(bare, F.monotonically_increasing_id())
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key.alias("row_key"), apart.alias("apart"))
    once = rows.join(kept, F.col("row_key") == F.col("kept_key"), "left_semi").dropDuplicates(["row_key", "apart"])
    return once.select("doc.*")


def _sets(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` of each of ``members``, from one text of each."""

    def start():
        shingles = Shingler(words)
        return lambda batch: [pa.array(shingles(batch.column("text")), pa.list_(pa.int64()))]

    wanted = members.select("node", F.col("example.doc_id").alias("id"), F.col("example.text_key").alias("key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    same = texts["id"].eqNullSafe(wanted["id"]) & (texts["key"] == wanted["key"])
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    found = texts.join(wanted, same).select("node", "text").dropDuplicates(["node"])
    return stored(with_arrow_columns(found, "shingles array<long>", start).drop("text"))


def _open_pairs(index: DataFrame, central: DataFrame, labelled: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that share enough of their prefixes.

    Two prefixes share at most the ``count`` shingles that the one with fewer of
    them has in the index, so heavily edited copies drop out early.
    """
    parts = labelled.select("head", "component").distinct().join(central, "head")
    by_shingle = Window.partitionBy("shingle")
    mixed = stored(
        index.select("shingle", "head")
        .join(parts, "head")
        .withColumn("low", F.min("component").over(by_shingle))
        .withColumn("high", F.max("component").over(by_shingle))
        .where("low < high")
        .select("shingle", "head", "n", "count", "component", "members", *FOLDS)
    )
    a = mixed.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("head", "n", "count", "component", "members", *FOLDS)])
    b = mixed.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("head", "n", "count", "component", "members", *FOLDS)])
    sized = (100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))
    both = F.col("n_a") + F.col("n_b")
    open_pair = (F.col("component_a") < F.col("component_b")) & _may_be_similar(percent, F.least("count_a", "count_b"))
    # The sketch is that of one set, so it says nothing for a group of several.
    differ = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in FOLDS)
    alone = (F.col("members_a") == 1) & (F.col("members_b") == 1)
    open_pair &= ~alone | ((100 + percent) * (both - differ) >= 2 * percent * both)
    pairs = (
        a.join(b, (a["shingle"] == b["shingle"]) & open_pair & sized)
        .groupBy("head_a", "n_a", "component_a", "head_b", "n_b", "component_b")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(_may_be_similar(percent, F.col("c")))
    )

    def expanded(side: str, name: str) -> DataFrame:
        return labelled.select(
            F.col("head").alias(f"head_{side}"), F.col("component").alias(f"component_{side}"), F.col("node").alias(name)
        )

    return (
        pairs.join(expanded("a", "src"), ["head_a", "component_a"])
        .join(expanded("b", "dst"), ["head_b", "component_b"])
        .select("src", "dst")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near-duplicates: four-word shingles, 85 % alike."""
    return link_texts(load(spark, folder, "documents"), words=4, percent=85).drop("text_key", "component")
