"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
``stridekit.llm.jobs`` applies them to a folder of stored tables. Nothing
else in the library depends on this subpackage.
"""
