"""Writers: lake layers, the catalog, the document store, media and JSON files."""
from postlake.sinks.layers import layer_path, overwrite_layer, replace_layer
from postlake.sinks.media import store_media

__all__ = [
    "layer_path",
    "overwrite_layer",
    "replace_layer",
    "store_media",
]
