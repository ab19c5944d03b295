"""The sets that overlap most with each set, without a row for every pair of sets.

Sets that share popular members nearly all overlap, so their pairs grow with the
square of the number of sets.  Here the sets are dealt into blocks of bounded size.
Each task counts the pairs of two blocks in memory, and only the best others of each
set leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.ranking import top_with_ties

#: Members in a block, about.
MEMBERS = 8_000_000
#: Sets whose pairs are counted at once.
ROWS, COLUMNS = 128, 16_384
#: Members of more than this share of the sets are counted by a matrix product, at most so many.
COMMON, MOST_COMMON = 0.04, 256

_FOUND = "number long, other long, shared long, similarity double"


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The position of the set and the member, for each member of each set."""
    members = pa.concat_arrays(table["members"].chunks)
    lengths = pc.list_value_length(members).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(members)), lengths), members.flatten().to_numpy(zero_copy_only=False)


class Block:
    """Sets to compare others with, by their members."""

    def __init__(self, table: pa.Table, kind: type):
        owner, member = _flat(table)
        self.kind, self.count = kind, table.num_rows
        self.members, member = np.unique(member, return_inverse=True)
        reach = np.bincount(member, minlength=len(self.members))
        common = np.argsort(-reach, kind="stable")[:MOST_COMMON]
        common = common[reach[common] > COMMON * self.count]
        #: The column of each common member, -1 for others.
        self.column = np.full(len(self.members), -1)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), self.count), kind)
        dense = self.column[member] >= 0
        self.dense[self.column[member[dense]], owner[dense]] = 1
        owner, member = owner[~dense], member[~dense]
        order = np.lexsort((member, owner // COLUMNS))
        owner, member = owner[order], member[order]
        edges = np.searchsorted(owner // COLUMNS, np.arange(ceil(self.count / COLUMNS) + 1))
        #: For each slice of sets, its rarer members in order and the sets they are in.
        self.rare = [(member[a:b], owner[a:b] % COLUMNS) for a, b in zip(edges, edges[1:])]

    def shared(self, owner: np.ndarray, member: np.ndarray, rows: int) -> Iterator[np.ndarray]:
        """How many members each of ``rows`` sets shares with those here, a slice of these at a time."""
        at = np.minimum(np.searchsorted(self.members, member), len(self.members) - 1)
        known = self.members[at] == member
        owner, at = owner[known], at[known]
        column = self.column[at]
        dense = np.zeros((rows, len(self.dense)), self.kind)
        dense[owner[column >= 0], column[column >= 0]] = 1
        owner, at = owner[column < 0], at[column < 0]
        for i, (members, sets) in enumerate(self.rare):
            counts = dense @ self.dense[:, i * COLUMNS : (i + 1) * COLUMNS]
            first = np.searchsorted(members, at)
            lengths = np.searchsorted(members, at, "right") - first
            places = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
            np.add.at(counts.reshape(-1), np.repeat(owner, lengths) * counts.shape[1] + sets[places], self.kind(1))
            yield counts


def best_others(sets: pa.Table, others: pa.Table, k: int) -> Iterator[pa.Table]:
    """For each of ``sets`` the ``k`` of ``others`` with the most similar members, and all tied with the last."""
    size, other_size = (t["size"].to_numpy() for t in (sets, others))
    number, other_number = (t["number"].to_numpy() for t in (sets, others))
    # Quotients of whole numbers that a type holds exactly keep their order when rounded to it.
    kind = np.float32 if size.max() + other_size.max() < 2**24 else np.float64
    block = Block(others, kind)
    owner, member = _flat(sets)
    for start in range(0, len(size), ROWS):
        rows = slice(start, start + ROWS)
        own = slice(*np.searchsorted(owner, [start, start + ROWS]))
        sizes, found, least = size[rows].astype(kind)[:, None], [], None
        for i, counts in enumerate(block.shared(owner[own] - start, member[own], len(sizes))):
            similarity = sizes + other_size[i * COLUMNS : (i + 1) * COLUMNS].astype(kind) - counts
            np.divide(counts, similarity, out=similarity)
            if least is None:
                # One more than ``k``, as the set itself may be among them.
                last = similarity.shape[1] - k - 1
                least = np.partition(similarity, last, axis=1)[:, last, None] if last >= 0 else np.zeros_like(sizes)
                least = np.maximum(least, np.finfo(kind).tiny)
            row, column = np.nonzero(similarity >= least)
            found.append((row + start, column + i * COLUMNS, counts[row, column].astype(np.int64)))
        row, column, shared = map(np.concatenate, zip(*found))
        different = number[row] != other_number[column]
        row, column, shared = row[different], column[different], shared[different]
        similarity = shared / (size[row] + other_size[column] - shared)
        order = np.lexsort((-similarity, row))
        row, column, shared, similarity = row[order], column[order], shared[order], similarity[order]
        first, end = np.searchsorted(row, row), np.searchsorted(row, row, "right")
        best = similarity >= similarity[np.minimum(first + k, end) - 1]
        yield pa.table({
            "number": number[row[best]], "other": other_number[column[best]], "shared": shared[best], "similarity": similarity[best],
        })


def grid(least: int, cores: int) -> tuple[int, int]:
    """How many blocks of others to compare with how many blocks of sets, ``least`` or more on both sides.

    Their pairs keep all cores busy.  A set is copied for each block of the other side,
    so both sides are split: one block of others would need a copy for each task.
    """
    across = max(least, ceil(sqrt(cores)))
    return across, max(across, ceil(3 * cores / across))


def most_similar_sets(sets: DataFrame, k: int, block: int = 100_000) -> DataFrame:
    """``number, other, shared, similarity, rank``: for each set the ``k`` others most similar to it, with ties.

    ``sets`` are stored rows ``(number, size, members)``.  ``members`` are distinct
    numbers, and those that are in no other set may be missing.  ``size`` counts all.
    ``similarity`` is the share of two sets' members that are in both.  A task
    compares about ``block`` sets with as many others.
    """
    count, members = sets.agg(F.count(F.lit(1)), F.sum(F.size("members"))).first()
    cores = sets.sparkSession.sparkContext.defaultParallelism
    across, down = grid(max(ceil(count / block), ceil((members or 0) / MEMBERS)), cores)

    def dealt(own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each set in its own block, once for each block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return sets.select("*", F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int").alias(own), every.alias(other)).repartition(
            8 * across * down, "down", "across"
        )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema({"number": pa.int64(), "other": pa.int64(), "shared": pa.int64(), "similarity": pa.float64()})
        found = best_others(left, right, k) if left.num_rows and right.num_rows else ()
        return pa.concat_tables([schema.empty_table(), *found])

    key = ["down", "across"]
    found = dealt("down", down, "across", across).groupBy(*key).cogroup(dealt("across", across, "down", down).groupBy(*key))
    return top_with_ties(found.applyInArrow(compare, _FOUND), ["number"], "similarity", k)
