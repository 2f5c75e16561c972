"""Corpus preparation for language-model training, as Spark jobs.

Every module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` of a folder.
"""
