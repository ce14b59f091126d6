"""Operators that prepare text for training language models, each a function from DataFrames to a DataFrame.

``jobs`` applies them to the tables of a folder. Operators that run Python do so
inside Spark tasks, over Arrow batches; ship the package to the executors
(``--py-files`` or an image) as for any Spark job with Python code.
"""
