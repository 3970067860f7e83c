"""Sinks: full-refresh tables, views and file exports."""

from civicstar.sinks.tables import full_refresh, publish_view, replace_partition
from civicstar.sinks.exports import (export_parquet, export_delimited, export_json,
                                     export_json_arrays, convert_format)

__all__ = ["full_refresh", "publish_view", "replace_partition", "export_parquet",
           "export_delimited", "export_json", "export_json_arrays", "convert_format"]
