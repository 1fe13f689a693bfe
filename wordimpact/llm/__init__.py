"""Preparing text corpora for language-model training.

One module per job: chat formatting, sequence packing, exact vector search,
benchmark decontamination, token files, toxicity grading, URL rules,
near-duplicate joins, web archives, personal data, vector codes, near copies
among embeddings and spelling variants.  Every job is a
function over DataFrames; the ``*_table`` functions at the end of each
module apply it to a folder of Parquet tables.
"""
