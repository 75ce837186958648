"""Readers for the landed inputs: page tables, legacy bundle exports, requests."""

from tubehouse.sources.pages import PageTables, distinct_pages, read_page_table, read_pages
from tubehouse.sources.legacy import read_legacy_bundles, section_elements
from tubehouse.sources.requests import read_harvest_requests

__all__ = [
    "PageTables",
    "distinct_pages",
    "read_harvest_requests",
    "read_legacy_bundles",
    "read_page_table",
    "read_pages",
    "section_elements",
]
