"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents, pages or
vectors; ``queries`` applies them to a folder of tables with production
settings.
"""
