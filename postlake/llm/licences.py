"""Licence scans: notices and identifier tags found in texts, and how far they restrict reuse.

One Aho-Corasick automaton finds all phrases in a single pass over a text's words.
After the tag ``SPDX-License-Identifier`` comes an expression such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``.  It is
evaluated with the shunting-yard algorithm: a choice restricts as little as its
mildest licence, a combination as much as its strictest.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import load, with_arrow_columns

#: Phrases of the licences scanned for first of all, with their labels.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: More phrases that name a licence or stand in its text.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: How far a family of licences restricts reuse, from 0 (not at all) to 1.  Others count as ``UNKNOWN``.
RESTRICTION = {
    "cc0": 0.1, "unlicense": 0.1, "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.2, "cc-by": 0.3,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.9, "cc-by-nc": 0.9,
    "proprietary": 1.0,
}
UNKNOWN = 0.8
#: Operators of licence expressions, by how tightly they bind.
BINDING = {"or": 1, "and": 2, "with": 3}
#: A word, after A-Z are lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BEFORE_EXPRESSION = re.compile(r"[ \t]*:?[ \t]*")
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9.+-]+)")


def family(name: str) -> str:
    """The known licence that ``name`` is a version of, such as ``gpl`` for ``gpl-2.0-only``, or ``name``."""
    while name not in RESTRICTION and "-" in name:
        name = name.rpartition("-")[0]
    return name


def evaluate(text: str, at: int = 0) -> tuple[list[str], float]:
    """Licences and restriction of the lower-case expression that starts at ``at``.

    It ends where its grammar does, at the end of the line at the latest.  A missing
    last operand and unclosed brackets are overlooked.  An exception (``with``)
    halves a licence's restriction.  Without any licence there are none, and 0.
    """
    names, values, operators, waiting = [], [], [], 0

    def reduce() -> None:
        operator, second = operators.pop(), values.pop()
        first = values.pop()
        values.append(first / 2 if operator == "with" else (min if operator == "or" else max)(first, second))

    expects, opened = True, 0
    while found := TOKEN.match(text, at):
        token, at = found[1], found.end()
        if expects and token == "(" and operators[-1:] != ["with"]:
            operators.append(token)
            opened, waiting = opened + 1, waiting + 1
        elif expects and token not in BINDING and token not in "()":
            if operators[-1:] == ["with"]:
                values.append(0.0)  # an exception, not a licence
            else:
                name = family(token)
                names.append(name if name in RESTRICTION else token)
                values.append(RESTRICTION.get(name, UNKNOWN))
            expects, waiting = False, 0
        elif not expects and token in BINDING:
            while operators and BINDING.get(operators[-1], 0) >= BINDING[token]:
                reduce()
            operators.append(token)
            expects, waiting = True, 1
        elif not expects and token == ")" and opened:
            while operators[-1] != "(":
                reduce()
            operators.pop()
            opened -= 1
        else:
            break
    del operators[len(operators) - waiting:]
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            reduce()
    return names, values[0] if values else 0.0


def _automaton():
    from ahocorasick import Automaton

    automaton = Automaton()
    for phrase, label in {**COMMON_NOTICES, **MORE_NOTICES, TAG: None}.items():
        automaton.add_word(f" {phrase} ", (phrase, label, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with the licences that each ``text`` names.

    Adds ``n_words``, ``notices`` (an array of ``word``, the place of the phrase's
    first word from 0, ``phrase`` and ``label``, by the end of the phrase) and
    ``restriction``, that of the strictest notice or expression, 0 without any.
    Each licence of an expression is a notice with the tag as its phrase.  Input
    columns of these names are replaced.

    Case matters only beyond A-Z.  Null and empty texts have no words and no notices.
    """

    def start():
        automaton = _automaton()

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            lower = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
            n_words, sizes, words, phrases, labels, restriction = [], [], [], [], [], []
            for whole in lower:
                whole = whole.as_py()
                split = WORD.findall(whole)
                n_words.append(len(split))
                text = f" {' '.join(split)} "
                before, strictest, passed, at, ends = len(words), 0.0, 0, 0, None
                for end, (phrase, label, length) in automaton.iter(text):
                    # The blanks up to the phrase's last letter count its words.
                    passed, at = passed + text.count(" ", at, end), end
                    if label is not None:
                        found, value = [label], RESTRICTION[label]
                    else:
                        if ends is None:
                            ends = [word.end() for word in WORD.finditer(whole)]
                        found, value = evaluate(whole, BEFORE_EXPRESSION.match(whole, ends[passed - 1]).end())
                    words += [passed - length] * len(found)
                    phrases += [phrase] * len(found)
                    labels += found
                    strictest = max(strictest, value)
                sizes.append(len(words) - before)
                restriction.append(strictest)
            notices = pa.StructArray.from_arrays(
                [pa.array(words, pa.int64()), pa.array(phrases, pa.string()), pa.array(labels, pa.string())],
                ["word", "phrase", "label"],
            )
            ends = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
            return [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(ends, notices), pa.array(restriction, pa.float64())]

        return compute

    schema = "n_words long, notices array<struct<word: long, phrase: string, label: string>>, restriction double"
    return with_arrow_columns(docs, schema, start)


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents: the common ones' places, and the labels of all."""
    scanned = scan_licences(load(spark, folder, "documents").select("doc_id", "text"))
    common = F.filter("notices", lambda n: n["phrase"].isin(list(COMMON_NOTICES)))

    def listed(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(common).cast("long").alias("n_base"),
        F.array_min(common["word"]).alias("first_word"),
        F.array_max(common["word"]).alias("last_word"),
        listed(common).alias("base_labels"),
        listed(F.col("notices")).alias("labels"),
        F.col("restriction").alias("score"),
    )
