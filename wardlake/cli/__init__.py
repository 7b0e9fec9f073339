"""CLI commands. Each takes a SparkSession, and its remaining parameters become CLI options.

``data`` is always a data directory, and ``as_of`` is the reference timestamp for the run.
"""
