"""Column functions: time, text, media and id rules of the lake."""

from postlake.functions.ids import document_name, surrogate_id
from postlake.functions.text import (
    caption_hashtags,
    caption_mentions,
    collapse_whitespace,
    emoji,
    fold_tag,
    nfc,
    nfkc,
    normalize_caption,
    words,
)
from postlake.functions.time import (
    epoch_to_ntz,
    epoch_to_text,
    local_to_epoch,
    ntz_to_epoch,
    parse_comment_time,
    parse_second_text,
    snapshot_time,
    ts_to_text,
)

__all__ = [
    "caption_hashtags",
    "caption_mentions",
    "collapse_whitespace",
    "document_name",
    "emoji",
    "epoch_to_ntz",
    "epoch_to_text",
    "fold_tag",
    "local_to_epoch",
    "nfc",
    "nfkc",
    "normalize_caption",
    "ntz_to_epoch",
    "parse_comment_time",
    "parse_second_text",
    "snapshot_time",
    "surrogate_id",
    "ts_to_text",
    "words",
]
