"""The three batch jobs: price check, category assortment and shop price book.

In each package, `flows` composes operators into DataFrames, `job` writes them and logs the run,
and `queries` runs both against a folder of input tables.
"""
