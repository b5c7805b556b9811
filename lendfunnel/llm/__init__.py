"""LLM training data preparation: cleaning, deduplication, search and encoding.

Every operator takes DataFrames and reads only the columns it references, so other columns can have
any name. Null text is treated as empty. Nothing else in the library depends on this package.
"""
