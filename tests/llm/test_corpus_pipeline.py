"""All stages of the corpus pipeline over small odd documents, one after another."""

import random

import pytest

import corpus_pipeline
from postlake.llm import piece_sampling

# Column names that clash with those the operators add, or need quoting.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, selected string, copy int, `a.b` string, component string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    good, junk = ([f"{kind}{i}" for i in range(60)] for kind in ("plain", "zzz"))
    texts = [" ".join(rng.choices(good if i % 4 else junk, k=40)) for i in range(1200)]
    texts[1] = texts[2]
    texts[3] = f"{texts[5]} end"
    texts[6] += " write to ann@mail.example"  # an address made up for the test
    texts[7] = " ".join(rng.choices(good, k=30_000))
    texts += [None, "", "  "]
    rows = [(i, t, None, None if i % 5 else "web", len(t or ""), "own", i, "dot", "c") for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[9], (None, texts[10], *rows[10][2:])], SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_pass_on_what_they_keep(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, folder)
        assert done.columns == docs.columns and done.schema["a.b"].dataType == docs.schema["a.b"].dataType
        docs = done.checkpoint()
        kept[name] = docs.collect()
    clean = {r["doc_id"] for r in kept["select_quality"]}
    assert all((i % 4 > 0) == (i in clean) for i in range(8, 1200)) and not clean & {1200, 1201, 1202}
    single = [r["doc_id"] for r in kept["drop_near_duplicates"]]
    assert len(single) == len(set(single)) and None not in single
    assert clean - set(single) - {None} in ({2, 3}, {2, 5})
    redacted = {r["doc_id"]: r for r in kept["redact_personal_data"]}
    assert redacted[6]["text"].endswith("write to [email]") and redacted[6]["n_chars"] == len(redacted[6]["text"])
    assert {tuple(r)[5:] for r in kept["mix_sources"]} <= {("own", i, "dot", "c") for i in range(1200)}
    pieces = corpus_pipeline.sample_pieces(spark, docs, folder)
    assert pieces.columns == [*docs.columns, "piece_ids"]
    decoded = piece_sampling.decode_pieces(pieces, piece_sampling.piece_model()).collect()
    assert len(decoded) == len(kept["mix_sources"]) and all(r["decoded"] == r["text"] for r in decoded)


def test_stages_take_odd_and_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.where("doc_id is null or doc_id >= 1198 or doc_id = 9")
    for few in (odd, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            rows = stage(spark, few, folder).collect()
            assert bool(rows) == bool(few.count()), name
