"""Text operators against brute force, exact round trips and held-out labels, on small odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlake.llm import mixing, piece_sampling, quality, sharding, shingle_join, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    words = [f"word{i}" for i in range(300)]
    rng = random.Random(5)
    base = rng.choices(words, k=120)
    near = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in (3, 60, 119)]
    return [
        None, "", "   ", "one", "one two", "ONE two", " ".join(base), " ".join(base).upper(), *near,
        " ".join(rng.choices(words, k=20_000)), "a ▁b\u3000 c\n\td  ", "👩‍🚀 Łódź 漢字 \x00 end", " ".join(base[::-1]),
    ]


def test_mixture_follows_weights_and_repeats_itself(spark):
    docs = documents(spark, ["x" * 100] * 6000, lambda i: None if i % 3 else "small").withColumn("Copy", F.lit("old"))
    weights = spark.createDataFrame([(None, 1.0), ("small", 3.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, epochs=2.0)
    assert mixed.columns == [*docs.columns[:-1], "copy"]
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(9000, rel=0.05) and counts[None] == pytest.approx(3000, rel=0.08)
    again = mixing.mix_sources(docs.repartition(7), weights, epochs=2.0)
    assert sorted(mixed.select("doc_id", "copy").collect()) == sorted(again.select("doc_id", "copy").collect())
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_high_rates_keep_mean_and_spread(spark):
    # 40 tiny documents of one source must make up as many bytes as a thousand times the other's.
    docs = documents(spark, ["a"] * 40 + ["b" * 400_000], lambda i: "tiny" if i < 40 else "big")
    weights = spark.createDataFrame([("tiny", 1.0), ("big", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).where("source = 'tiny'")
    times = np.array([r["count"] for r in mixed.groupBy("doc_id").count().collect()])
    assert len(times) == 40 and abs(times.mean() - 5000.5) < 5 * (5000 / 40) ** 0.5
    assert 0.6 < times.std() / 5000**0.5 < 1.5


def test_growing_moves_slots_only_to_even_out_bytes(spark, tmp_path):
    rng = random.Random(1)
    docs = documents(spark, ["y" * rng.randint(0, 900) for _ in range(3000)] + [None])
    slotted = sharding.with_slots(docs, 512)
    first = sharding.save_shard_map(slotted, str(tmp_path), 6, 512)
    grown = sharding.save_shard_map(slotted, str(tmp_path), 7, 512, version=2)
    for slot_map in (first, grown):
        loads = [r[0] for r in slot_map.groupBy("shard").agg(F.sum("bytes")).select("sum(bytes)").collect()]
        assert max(loads) < 1.02 * min(loads)
    moved = first.join(grown.select("virtual_slot", F.col("shard").alias("now")), "virtual_slot").where("shard != now")
    size = {r[0]: r[1] for r in moved.groupBy("now").agg(F.sum("bytes")).collect()}
    total = first.agg(F.sum("bytes")).first()[0]
    # The new shard's seventh moves, and next to nothing between the others.
    assert size[6] < 1.02 * total / 7 and sum(size.values()) < 1.02 * size[6] + total / 200
    rows = sharding.assign_shards(slotted, first).withColumn("text_crc32", F.crc32("text"))
    placed = sharding.with_positions(rows.select("doc_id", "text_crc32", "virtual_slot", "shard")).collect()
    for shard in range(6):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_sampled_pieces_decode_to_the_text(spark, odd_texts):
    docs = documents(spark, odd_texts)
    model = piece_sampling.piece_model()
    rows = piece_sampling.decode_pieces(piece_sampling.sample_pieces(docs, model), model).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == odd_texts
    again = piece_sampling.sample_pieces(docs.repartition(5), model).orderBy("doc_id").collect()
    assert [r["piece_ids"] for r in rows] == [r["piece_ids"] for r in again]
    other = piece_sampling.sample_pieces(docs, model, seed=1).orderBy("doc_id").collect()
    assert rows[6]["piece_ids"] != other[6]["piece_ids"]


def test_runs_of_blanks_can_be_one_piece(spark):
    texts = ["if x:\n        return  y  ", "    a", " b"] * 20
    model = piece_sampling.piece_model()
    with open(model, "rb") as file:
        output = piece_sampling.Pieces(file.read()).output
    rows = piece_sampling.decode_pieces(piece_sampling.sample_pieces(documents(spark, texts), model), model).collect()
    assert sorted(r["decoded"] for r in rows) == sorted(texts)
    drawn = {output[i] for r in rows for i in r["piece_ids"]}
    assert {b" " * 2, b" " * 4, b" " * 7} <= drawn


def test_sampling_frequencies_follow_the_lattice():
    with open(piece_sampling.piece_model(), "rb") as file:
        pieces = piece_sampling.Pieces(file.read(), sharpness=0.3)
    lattice = piece_sampling.Lattices(["the"], pieces)
    ids, counts = lattice.sample(np.zeros(40_000, int), np.arange(40_000).astype(np.uint64) * piece_sampling.STIR)
    drawn = [tuple(x) for x in np.split(ids, np.cumsum(counts)[:-1])]
    known = {p: i for i, p in enumerate(pieces.output) if p and i > 258}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in known:
                for tail, weight in ways(rest[n:]):
                    yield (known[rest[:n]], *tail), weight + pieces.log_p[known[rest[:n]]]

    weights = {way: np.exp(weight) for way, weight in ways(b" the")}
    for way, weight in weights.items():
        assert drawn.count(way) / 40_000 == pytest.approx(weight / sum(weights.values()), abs=0.012)


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    graded = quality.graded_documents(docs, labels)
    model = quality.fit(graded.where("doc_id % 3 > 0"), grades=3)
    held = quality.score_texts(graded.where("doc_id % 3 = 0"), model)
    kept = {r[0]: r[1] for r in held.groupBy("grade").agg(F.avg((F.col("grade_tails")[1] >= 0.4).cast("int"))).collect()}
    assert kept[2] > 0.98 and kept[0] < 0.25


def test_quality_of_odd_rows(spark, odd_texts):
    docs = documents(spark, odd_texts)
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    rows = quality.rate_documents(docs, labels).orderBy("doc_id").collect()
    assert [r["selected"] for r in rows] == [bool((t or "").split()) for t in odd_texts]


def brute_force_components(texts, words, percent):
    """The number of shingles and the component of each text."""
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return list(zip(map(len, sets), component, strict=True))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_linked_texts_equal_brute_force(spark, odd_texts, words, percent):
    rng = random.Random(words)
    base = [f"w{i}" for i in range(60)]
    edited = [" ".join(rng.choice(["x", "y", w]) if rng.random() < 0.04 else w for w in base) for _ in range(60)]
    texts = odd_texts + edited
    expected = brute_force_components(texts, words, percent)
    docs = documents(spark, texts)
    rows = shingle_join.link_texts(docs, words, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == expected
    kept = shingle_join.keep_one_of_each(docs, words, percent)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, (_, c) in enumerate(expected) if i == c]


def test_versions_of_different_length_are_linked(spark):
    rng = random.Random(4)
    texts = []
    for story in range(12):
        words = [f"s{story}w{i}" for i in range(400)]
        texts += [" ".join(words[:n]) for n in (100, 112, 125, 140, 156)]
        for _ in range(8):
            begin = rng.randrange(200, 220)
            texts.append(" ".join(words[begin:begin + rng.randrange(90, 160)]))
    # In one partition the shingles that versions share are known as frequent.
    rows = shingle_join.link_texts(documents(spark, texts).coalesce(1), 4, 85).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == brute_force_components(texts, 4, 85)


def test_different_texts_stay_without_or_with_equal_ids(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(None, a), (None, b), (None, c), (7, d), (7, e), (9, f"{a} more"), (None, f"{b} more"), (None, ""), (None, "")]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    of_b = [r["text"] for r in kept if r["text"].startswith("b0 ")]
    assert len(of_b) == 1
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept if r["text"] not in of_b) == [
        (0, ""), (0, ""), (0, c), (7, d), (7, e), (9, f"{a} more")
    ]


def test_parts_encoded_once_give_the_ids_of_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 100_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, plain = token_files.PartTokenizer(definition), Tokenizer.from_str(definition)
    rng = random.Random(2)
    # Made-up strings in which white space and marks meet in every order.
    parts = [" ", " ", "  ", "\n", "\n", "\t", "\r", "\x1c", "\x85", "\u3000", "\u2003", "\u200b", "a", "Bc", "'s", "'", "12", ".",
             "#,", "\u00e9", "e\u0301", "\u4e2d", "\U0001f600", "\u0663", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts[:rng.choice((9, 20, 25))], k=rng.randint(0, 12))) for _ in range(30_000)]
    for at in range(0, len(texts), 500):
        some = texts[at:at + 500]
        found = tokenizer(pa.array([None, *some, None])[1:-1])
        for text, ids in zip(some, found, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
    assert tokenizer(pa.array([None, ""])) == [b"", b""] and tokenizer(pa.array([], pa.string())) == []


def test_token_files_round_trip(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, odd_texts).repartition(4)
    blocks = token_files.tokenize(docs, file, 2, f"{tmp_path}/plain")
    token_files.write_token_files(blocks, token_files.count_ids(blocks, 50_257), str(tmp_path))
    rows = token_files.read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, text in zip(rows, odd_texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], zlib.crc32(row["ids"])) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark):
    docs = documents(spark, [None]).limit(0)
    assert shingle_join.keep_one_of_each(docs).count() == 0
    assert piece_sampling.sample_pieces(docs, piece_sampling.piece_model()).count() == 0
