"""Training-data operators: cleaning, deduplication, search, mixing and packing of documents.

Each module holds one operator with its own interface; ``jobs`` applies them to a
folder of tables. Nothing outside this package depends on it.
"""
