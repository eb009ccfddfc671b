"""Operators that turn crawled pages and raw documents into training data.

Every operator takes DataFrames and column names and returns a DataFrame.  They run on
columns they select themselves, so further columns of the input, whatever their names, do
not disturb them.  ``queries`` applies each operator to the standard tables.
"""
