"""Preparing text corpora for language-model training: de-duplication, extraction, scoring, tokenising, packing.

Nothing else in the package imports this subpackage.  Each module holds one
operator that works on any DataFrame with the columns it is told to use, and
a thin job that runs it over a whole table of a folder.
"""
