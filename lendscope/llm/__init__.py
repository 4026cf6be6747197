"""Preparing text corpora for language-model training: near-duplicate removal, decontamination,
toxicity filtering, token counting, packing, token files, sharding, chat formatting, page
extraction and exact vector search.
"""
