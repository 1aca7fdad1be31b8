"""Operators that turn a raw text corpus into training data: filtering, deduplication, packing, encoding."""
