"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface and a thin job
``(spark, data_dir)`` that applies it to the whole ``documents`` table.
"""
