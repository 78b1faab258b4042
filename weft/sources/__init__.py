"""Readers that turn raw line tables into typed rows, and result sinks.

A raw line table has the columns ``file``, ``offset`` and ``line``: one row
per line of a directory of text files.  Each reader returns the accepted
rows; its ``*_rejects`` companion returns every rejected line with the
first reason it fails, so that accepted and rejected rows cover the input.
"""
