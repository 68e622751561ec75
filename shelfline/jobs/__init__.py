"""Jobs that modify the tables of a `Database`.

Functions that take a `Transaction` are steps that the caller can combine into a single commit.
Functions that take a `Database` manage their own commits.
"""
