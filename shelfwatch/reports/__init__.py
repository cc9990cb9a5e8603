"""Market analysis reports built on the jobs' output tables.

The topic modules define DataFrame transformations; `queries` runs them on a folder of input tables.
"""
