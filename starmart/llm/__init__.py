"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and names the text and id columns it uses.
``queries`` holds the ready-made jobs over a folder of Parquet tables.
"""
