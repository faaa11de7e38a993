"""Preparing text corpora for language-model training: scoring, deduplication,
decontamination, mixing, sharding, retrieval and web archives.

Every module is self-contained over DataFrames; ``roost.llm.queries`` runs each
operator with production settings over the tables of a data folder.
"""
