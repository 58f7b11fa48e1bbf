"""fairday: travel-comfort climate analytics on Spark.

Turns forecast feeds, raw daily readings and multi-year archives into one scored daily
table, merges new rows into history, loads a star schema and answers "when is the best
time to visit a city?" with monthly rankings, trends and data-quality profiles.  Every
job is a DataFrame plan; nothing fact-sized is collected to the Spark driver.
"""

__version__ = "0.1.0"
