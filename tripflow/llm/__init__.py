"""Operators for preparing language-model training data from a document table.

Every operator takes DataFrames and plain parameters and returns a DataFrame;
``corpus_jobs`` applies them to a folder of tables.  A null text counts as an
empty one unless an operator's docstring says otherwise, and columns other
than those an operator names are ignored or passed through unchanged.
"""
