"""Operators for preparing text corpora for language-model training.

Each module holds one operator: exact and near duplicate groups, language-model
scores, benchmark overlap, toxicity, token files, URL rules, source mixing, main
text of web pages, shard placement, repeated passages, spelling variants and aligned
tokenizers. ``queries`` applies them to whole tables.
"""
