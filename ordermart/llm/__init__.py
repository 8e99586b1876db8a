"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents, pages or conversations: finding
personal data, judging hosts, removing repeated passages and near copies, mixing sources,
keeping benchmark questions out, writing token files, formatting preferences, telling languages
apart and fingerprinting. ``queries`` applies them with their usual parameters.
"""
