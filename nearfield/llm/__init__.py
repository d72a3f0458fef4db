"""Preparing text corpora for language-model training on Spark.

Each module holds one operator on DataFrames: near-duplicate groups
(:mod:`~nearfield.llm.similar_sets`), repeated passages
(:mod:`~nearfield.llm.passages`), benchmark contamination
(:mod:`~nearfield.llm.contamination`), language identification, language-model
scoring, byte-pair encoding and token counts, licence notices, URL rules, sharding, nearest
vectors, word use by source and periodic repetition.  :mod:`~nearfield.llm.jobs` runs them over a folder of tables.
"""
