import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlake.plans import exports, media
from postlake.plans.bronze import comments_array_to_map
from postlake.schemas import FEED_COMMENTS, MEDIA_FILES, RAW_POST_FILES
from postlake.versions import read_version
from postlake.sinks.media import read_media_store, store_media

BASE = "https://m.example/media"

# Raw post files made up for the tests: every layout the scraper and the
# converter have produced, plus broken files.
RAW = [
    ("p/1.json", json.dumps({"data": {"uuid": "u1", "date": 1700000000, "picture": "x.jpg",
                                      "video": None, "likes": 3, "hashtags": ["a"],
                                      "comments": {"9": {"author": "a", "date": "d1", "text": "t",
                                                         "likes": 1},
                                                   "2": {}}}})),
    ("p/2.json", json.dumps({"k2": {"video": "v.mp4", "picture": "x.jpg", "date": "1700000001",
                                    "comments": None, "extra": {"nested": 1}},
                             "k3": {"picture": "", "media": "photo", "id": "own"}})),
    ("p/3.json", "{}"),
    ("p/4.json", '{"k4": {"date": 1'),
    ("p/5.json", "[1, 2]"),
    ("p/6.JSON", json.dumps({"k6": {}})),
    ("p/7.json.tmp", json.dumps({"k7": {}})),
    ("p/8.json", json.dumps({"data": {"date": 5, "likes": "many"}})),
    ("p/9.json", json.dumps({"k9": {"date": 9}}) + " trailing"),
    ("p/10.json", json.dumps({"k10": {"date": 10}}) + "\n\n"),
]


def raw_files(spark):
    return spark.createDataFrame(RAW, RAW_POST_FILES)


def test_array_to_map_keeps_the_later_entry(spark):
    df = spark.createDataFrame(
        [([("1", "a", "d", "first", 1), ("2", "b", "d", "x", 2), ("1", "a", "d", "second", 3),
           (None, "z", "d", "no id", 0)],), (None,), ([],)],
        "c array<struct<comment_id:string,author:string,date:string,text:string,likes:bigint>>",
    )
    got = [r.m for r in df.select(comments_array_to_map(F.col("c")).alias("m")).collect()]
    assert got[0]["1"].text == "second" and set(got[0]) == {"1", "2"}
    assert got[1] is None and got[2] == {}


def test_media_store_replaces_same_names_and_keeps_others(spark, tmp_path):
    path = str(tmp_path / "objects")
    first = spark.createDataFrame([("a.jpg", b"1"), ("b.mp4", b"22")], "name string, content binary")
    store_media(first, path)
    store_media(spark.createDataFrame([("a.jpg", b"333")], first.schema), path)
    got = {r.key: (r.length, bytes(r.content)) for r in read_media_store(spark, path).collect()}
    assert got == {"media/a.jpg": (3, b"333"), "media/b.mp4": (2, b"22")}


def test_upload_media_takes_only_jpg_and_mp4(spark, tmp_path):
    import datetime as dt

    now = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [("media/a.jpg", now, 1, b"x"), ("media/b.mp4", now, 0, b""), ("media/c.JPG", now, 1, b"x"),
         ("media/d.txt", now, 1, b"x"), ("media/e.jpeg", now, 1, b"x")], MEDIA_FILES)
    path = media.upload_media(files, str(tmp_path / "store"))
    assert sorted(r.key for r in read_media_store(spark, path).collect()) == ["media/a.jpg", "media/b.mp4"]


def test_nest_comments_orders_by_first_position(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [("p", 1, 20, "a", t, "u1", 1), ("p", 2, 10, None, t, None, 2),
            ("p", 3, 20, "a2", t, "u1", 5), ("p", 3, 20, "a2", t, "u1", 5)]
    out = exports.nest_comments(spark.createDataFrame(rows, FEED_COMMENTS)).withColumn(
        "order", F.map_keys("comments")).first()
    assert out.order == ["20", "10"] and out.n_comments == 2
    assert out.comments["20"].text == "a2" and out.comments["20"].likes == 5
    assert out.comments["20"].date == "2024-01-01 10:00:00" and out.comments["10"].text is None


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _python_normalize(folder, base=BASE):
    """Brute-force normalization of the raw files with the json module."""
    table = pq.read_table(os.path.join(folder, "raw_post_files.parquet")).to_pylist()
    docs = []
    for row in table:
        if not row["path"].endswith(".json"):
            continue
        try:
            top = json.loads(row["json"])
        except ValueError:
            continue
        if not isinstance(top, dict):
            continue
        for key, p in top.items():
            p = p if isinstance(p, dict) else {}
            uuid = _text(p.get("uuid"))
            doc_id = uuid if key == "data" and uuid is not None else key
            date = p.get("date")
            if isinstance(date, str) and date.strip().lstrip("-").isdigit():
                date = int(date)
            picture, video = _text(p.get("picture")), _text(p.get("video"))
            if video:
                media, url = "video", f"{base}/{doc_id}.mp4"
            elif picture:
                media, url = "photo", f"{base}/{doc_id}.jpg"
            else:
                media, url = _text(p.get("media")), None
            comments = p.get("comments")
            comments = comments if isinstance(comments, dict) else {}
            flat = tuple(
                (k, tuple((_text(c.get(f)) if f != "likes" else _int(c.get(f)))
                          for f in ("author", "date", "text", "likes")) if isinstance(c, dict) else None)
                for k, c in comments.items()
            )
            tags = p.get("hashtags") if isinstance(p.get("hashtags"), list) else None
            mentions = p.get("mentions") if isinstance(p.get("mentions"), list) else None
            docs.append((row["path"], doc_id, _text(p.get("id")) or doc_id, uuid, _int(date), media,
                         url, _int(p.get("video_viewers_count")), _text(p.get("caption")),
                         _int(p.get("likes")),
                         None if tags is None else tuple(_text(t) for t in tags),
                         None if mentions is None else tuple(_text(t) for t in mentions),
                         _int(p.get("post_comments")), flat, _text(p.get("ingestion_date"))))
    return sorted(docs, key=repr)


def _flat_rows(df):
    """Rows as comparable tuples; comments as ordered (key, value) pairs."""
    rows = df.withColumn("comments", F.map_entries("comments")).collect()
    return sorted((
        tuple(tuple((e.key, tuple(e.value) if e.value is not None else None) for e in v)
              if name == "comments" else (tuple(v) if isinstance(v, list) else v)
              for name, v in zip(df.columns, r))
        for r in rows), key=repr)
