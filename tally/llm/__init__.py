"""Operators for preparing training corpora: filtering, deduplication, mixing, counting and sharding."""
