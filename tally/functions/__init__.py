"""Column expressions shared by the operators: hashes and strict parsers."""

from tally.functions.hashing import (
    DEFAULT_PRIME,
    Coloring,
    SketchSpec,
    color_of,
    edge_part,
    mod_hash,
    sketch_bucket,
    sketch_sign,
)
from tally.functions.parsing import ASCII_WHITESPACE, line_problem, strict_long, trim_ascii

__all__ = [
    "ASCII_WHITESPACE",
    "DEFAULT_PRIME",
    "Coloring",
    "SketchSpec",
    "color_of",
    "edge_part",
    "line_problem",
    "mod_hash",
    "sketch_bucket",
    "sketch_sign",
    "strict_long",
    "trim_ascii",
]
