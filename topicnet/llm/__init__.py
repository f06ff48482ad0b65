"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame and returns one. Where an operator adds
columns to its input rows, the input row travels in a struct column ``doc``,
so that names of the input never clash with the operator's own.
"""
