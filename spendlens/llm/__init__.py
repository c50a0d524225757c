"""Training-data operators: deduplication, filtering, mixing and storage of text corpora.

Each module holds one operator over a table of documents (or pages, or
embeddings); ``queries`` applies them to the standard tables of a folder.
"""
