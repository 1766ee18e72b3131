"""Preparing text corpora for language-model training: extraction, filtering,
de-duplication, search, tokenising, sharding and packing.

Each module holds one operator with its own parameters; ``queries`` applies
them to the tables of a data set folder.
"""
