"""gridledger: facility emissions, power station and regional indicator analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, so jobs are plain
compositions that Catalyst plans end to end.  See the README for the job list.
"""

__version__ = "0.1.0"
