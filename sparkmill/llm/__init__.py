"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames.  Work inside tasks is
done on Arrow batches with NumPy; Spark partitions, shuffles and joins it.
``reports`` applies the operators to the tables of a data folder.
"""
