"""Preparing text corpora for language-model training.

Every module holds one operation on DataFrames of documents or conversations;
`queries` applies them to a folder of tables. Nothing else in the package
depends on this one.
"""
