"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and the corpus job built on it.
"""
