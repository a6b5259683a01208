"""Readers for landed source documents and ERP target snapshots."""

from gyre.sources.landed import read_json_pages, read_json_pages_with_rejects, read_landed, read_table
from gyre.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "read_json_pages", "read_json_pages_with_rejects", "read_landed", "read_table"]
