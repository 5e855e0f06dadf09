"""Operators for preparing training data: near-duplicates, language models, secrets, mixing, token files.

Every operator takes DataFrames and returns a DataFrame; ``quarry.llm.jobs`` applies them to a folder of
tables with production settings. Nothing else in the library imports this package.
"""
