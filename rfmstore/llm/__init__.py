"""Preparing text corpora for language-model training: duplicates, safety, licences, mixing.

Nothing outside this package imports it. Every operator takes and returns DataFrames and
works on whole tables; the functions of ``llm.jobs`` apply them to a folder of tables.
"""
