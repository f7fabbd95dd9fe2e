"""Purge plans and the jobs that apply them.

A plan names, per table, the keys to delete.  Building a plan writes
nothing; applying one freezes the keys, checks a deletion cap, archives the
deleted rows, writes each table's survivors to a new location, verifies the
result and logs every table written, so a stopped run resumes where it was.
"""
