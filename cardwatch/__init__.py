"""cardwatch: incremental card-bank warehouse loading and fraud reporting on Spark.

The library loads daily transaction, passport-blacklist and terminal feeds into
fact tables, keeps four type-1 slowly changing dimensions (clients, accounts,
cards, terminals) in sync with the bank's source tables through high-water
marks, and reports payments made with an expired or blacklisted passport or on
an expired account.

Every operator is a function from DataFrames to DataFrames; only the readers in
``cardwatch.sources`` and the writers in ``cardwatch.sinks`` touch storage.
"""

__version__ = "0.1.0"
