"""Small hand-built inputs shared by the tests."""

from postlake.schemas import BRONZE


def comment(cid, date="2023-11-14 23:00:00", author="u", text="t", likes=1):
    return (cid, author, date, text, likes)


def post(pid, date, media_url, likes, post_comments, hashtags, mentions, comments, media=None):
    return (pid, (pid, pid, date, media, media_url, None, f"caption {pid}", likes,
                  hashtags, mentions, post_comments, comments, "2024-09-01 12:00:00.000001"),
            "rid", "1719800000", f"etag-{pid}", "create")


def hand_worked_bronze(spark):
    """Four posts a-d with ties on likes and reported comments, null and empty
    lists, a null comment array and an empty comment body."""
    rows = [
        post("a", 1700000000, "m/a.jpg", 10, 5, ["x", "y", "x"], ["ann"],
             [comment("9"), comment("2", date="2024-02-30 00:00:00")], "photo"),
        post("b", 1700000060, "m/b.mp4", 10, 5, ["X"], ["ann", "bob"], [], "video"),
        post("c", 1700000120, None, None, 3, [], None,
             [comment("3"), comment("4"), comment("5", text=None)]),
        post("d", 1700000180, "m/d.mp4", 7, 0, ["y", None], [], None, "video"),
    ]
    return spark.createDataFrame(rows, BRONZE)
