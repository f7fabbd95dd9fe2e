"""Operators that prepare text for language-model training: deduplicate, scan, score, shard, pack.

Nothing outside this subpackage imports it.
"""
