import datetime as dt

from postlake.functions import (
    caption_hashtags,
    caption_mentions,
    epoch_to_text,
    local_to_epoch,
    normalize_caption,
    parse_comment_time,
    snapshot_time,
    surrogate_id,
    words,
)


def one(spark, value, expr, schema="c string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_hashtags_keep_order_repeats_and_letters(spark):
    assert one(spark, "#Łódź #a_1 #a_1", caption_hashtags("c")) == ["łódź", "a_1", "a_1"]
    assert one(spark, "#Sun and #SUN, x#y #", caption_hashtags("c")) == ["sun", "sun", "y"]
    assert one(spark, None, caption_hashtags("c")) == []


def test_hashtag_run_ends_at_combining_mark_and_emoji(spark):
    # 'e' followed by a combining acute accent ends the run.
    assert one(spark, "#café #sun\U0001F525x", caption_hashtags("c")) == ["cafe", "sun"]


def test_mentions_ignore_email_and_split_lists(spark):
    text = "@a.b. x@y.com (@c_d) @e,@f"
    assert one(spark, text, caption_mentions("c")) == ["a.b", "c_d", "e", "f"]
    assert one(spark, "@A@b", caption_mentions("c")) == ["a"]
    assert one(spark, None, caption_mentions("c")) == []


def test_comment_time_parses_only_exact_real_times(spark):
    good = one(spark, "2024-08-23 10:00:00", parse_comment_time("c"))
    assert good.replace(tzinfo=None) == dt.datetime(2024, 8, 23, 10, 0, 0)
    for bad in ["bad", "", "2024-02-30 00:00:00", "2024-1-2 3:04:05",
                "2024-01-02 03:04:05.123", "2024-01-02 03:04:05+00:00", None]:
        assert one(spark, bad, parse_comment_time("c")) is None, bad


def test_epoch_to_text_is_utc(spark):
    assert one(spark, 1700000000, epoch_to_text("c"), "c long") == "2023-11-14 22:13:20"
    assert one(spark, "1700000000", epoch_to_text("c")) == "2023-11-14 22:13:20"
    assert one(spark, None, epoch_to_text("c"), "c long") is None
    assert one(spark, 10**15, epoch_to_text("c"), "c long") is None
    assert one(spark, "x", epoch_to_text("c")) is None


def test_local_time_to_epoch_in_a_zone(spark):
    ts = dt.datetime(2024, 8, 23, 10, 0, 0)
    assert one(spark, ts, local_to_epoch("c"), "c timestamp_ntz") == 1724407200
    assert one(spark, ts, local_to_epoch("c", "Europe/Warsaw"), "c timestamp_ntz") == 1724400000


def test_snapshot_time_fraction_optional(spark):
    assert one(spark, "2024-06-01 12:00:00", snapshot_time("c")) == dt.datetime(2024, 6, 1, 12)
    assert one(spark, "2024-06-01 12:00:00.5", snapshot_time("c")) == dt.datetime(2024, 6, 1, 12, 0, 0, 500000)
    assert one(spark, "2024-06-01 12:00:00.1234567", snapshot_time("c")) is None
    assert one(spark, "junk", snapshot_time("c")) is None


def test_caption_normalization(spark):
    text = "  Café\tDU\n\n  jour  "
    assert one(spark, text, normalize_caption("c")) == "café du jour"
    assert one(spark, " \n ", normalize_caption("c")) is None


def test_words_fold_case_and_unicode_form(spark):
    got = one(spark, "Café café None, 42!", words("c"))
    assert got == ["café", "café", "none", "42"]


def test_surrogate_id_is_stable_and_uuid_shaped(spark):
    df = spark.createDataFrame([("k1",), ("k2",), ("k1",)], "k string")
    ids = [r.u for r in df.select(surrogate_id("k").alias("u")).collect()]
    assert ids[0] == ids[2] != ids[1]
    assert [len(p) for p in ids[0].split("-")] == [8, 4, 4, 4, 12]
