"""Preparing text corpora for language-model training: cleaning, scoring, packing, search and archives.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to whole tables of a folder.
"""
