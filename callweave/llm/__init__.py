"""Prepare text corpora for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
reads only the columns it references. ``jobs`` applies the operators to a directory of tables. The
rest of the library does not depend on this package.
"""
