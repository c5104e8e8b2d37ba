"""Sources and sinks: path-addressed tables and the ride event topic."""

from ridelake.sources.tables import (
    exclusive_writer,
    overwrite_table,
    path_exists,
    read_table,
    snapshot,
    work_root,
)
from ridelake.sources.topic import publish_events, read_landing_lines, read_messages

__all__ = [
    "exclusive_writer",
    "overwrite_table",
    "path_exists",
    "publish_events",
    "read_landing_lines",
    "read_messages",
    "read_table",
    "snapshot",
    "work_root",
]
