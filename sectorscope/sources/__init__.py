"""Readers and writers with declared schemas for the landed tables and the snapshot files."""

from sectorscope.sources.bars import BAR_SCHEMA, read_bars
from sectorscope.sources.reference import INSTRUMENT_SCHEMA, SECTOR_SCHEMA, read_instruments, read_sectors
from sectorscope.sources.run_log import RUN_LOG_SCHEMA, read_run_log
from sectorscope.sources.snapshot_json import (
    SNAPSHOT_KEYS,
    LINE_SCHEMA,
    parse_snapshot_lines,
    read_snapshot_json,
    read_snapshot_lines,
    snapshot_records,
    write_snapshot_json,
)

__all__ = [
    "BAR_SCHEMA",
    "read_bars",
    "INSTRUMENT_SCHEMA",
    "SECTOR_SCHEMA",
    "read_instruments",
    "read_sectors",
    "RUN_LOG_SCHEMA",
    "read_run_log",
    "SNAPSHOT_KEYS",
    "LINE_SCHEMA",
    "parse_snapshot_lines",
    "read_snapshot_json",
    "read_snapshot_lines",
    "snapshot_records",
    "write_snapshot_json",
]
