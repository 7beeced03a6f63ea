"""Operators for preparing language-model training data at corpus scale.

Every module holds one operator with a general interface and a ``*_job(spark, root)`` function that
applies it to the tables under ``root``.
"""
