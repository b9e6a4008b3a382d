"""Structured Streaming jobs that keep the reports current as bars arrive."""

from bourse.streaming.falls import read_price_falls, start_price_falls
from bourse.streaming.jobs import (
    StreamPaths,
    read_file_stream,
    read_report,
    start_annual_trend,
    start_incremental_merge,
    start_industry_trend,
    start_trend_groups,
)

__all__ = [
    "StreamPaths",
    "read_file_stream",
    "read_price_falls",
    "read_report",
    "start_annual_trend",
    "start_incremental_merge",
    "start_industry_trend",
    "start_price_falls",
    "start_trend_groups",
]
