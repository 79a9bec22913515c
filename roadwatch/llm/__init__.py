"""Operators that prepare text corpora for language-model training, on Spark DataFrames."""
