"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns `doc_id` (an integer) and `text`. Other
columns may have any name and are passed through, unless an output column of the same name replaces
them. Nothing else in the library depends on this package.
"""
