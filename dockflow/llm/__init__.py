"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (any DataFrame, column
names as parameters). ``queries`` applies them to the tables of a source
folder.
"""
