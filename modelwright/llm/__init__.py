"""Operators that prepare text corpora for training language models.

Each module holds one operator over a frame of documents (``doc_id``, ``text`` and any further
columns) and a job ``name(spark, data_dir)`` that applies it to a folder of Parquet tables.
"""
