"""Preparation of text for training language models.

Each module holds one operator and the query that applies it to a folder of
tables: quotation linking, near and exact de-duplication, language and quality
filters, toxicity scores, tokenization, token storage and sequence packing.
"""
