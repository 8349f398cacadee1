"""Readers: stored tables, hash parameters, edge-list text and item-line text."""

from tally.sources.edge_text import edge_file_report, parse_edge_lines, read_edge_text, scan_edge_lines
from tally.sources.item_text import item_line_quarantine, parse_item_lines
from tally.sources.params import load_colorings, load_sketch_spec
from tally.sources.tables import read_table

__all__ = [
    "edge_file_report",
    "item_line_quarantine",
    "load_colorings",
    "load_sketch_spec",
    "parse_edge_lines",
    "parse_item_lines",
    "read_edge_text",
    "read_table",
    "scan_edge_lines",
]
