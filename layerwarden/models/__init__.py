"""Data quality checks based on statistical models fitted to the data.

Every model is fitted with Spark aggregations in a fixed number of passes and uses no
randomness, so results are reproducible.
"""
