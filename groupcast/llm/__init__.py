"""Training-data operators: tokenising, filtering, de-duplicating, searching, mixing and sharding a text corpus.

Every operator takes and returns DataFrames.  Where NumPy does the inner loop,
Spark decides which rows meet in a task, and each task works on pieces of
bounded size.
"""
