"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; :mod:`costlens.llm.queries`
applies them with production parameters to a folder of stored tables.
"""
