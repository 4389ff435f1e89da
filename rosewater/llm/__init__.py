"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general DataFrame interface and, where it has
one, the query over a data folder that applies it. Nothing else in the library imports
this subpackage.
"""
