"""Jobs: each reads the tables of a data folder and returns the answer as a DataFrame.

A job takes ``(spark, root)`` where ``root`` holds the Parquet tables, plus keyword
parameters.  Jobs that write tables put them under the session's shared checkpoint folder
(see :mod:`fairday.session`) or under an explicit ``out`` folder.
"""
