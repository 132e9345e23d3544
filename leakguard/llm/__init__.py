"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns
are ignored unless stated) and runs its work as Spark stages. Text is handled
as UTF-8 bytes in Arrow batches, so each value is read whole, whatever its length.
"""
