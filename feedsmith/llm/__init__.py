"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors:
removal of repeated paragraphs and lines, exact and near-duplicate search,
page text, toxicity scores, source mixing, packing and URL rules.
"""
