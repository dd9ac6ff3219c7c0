"""Operators that turn a web crawl into LLM training data. Nothing else in the library imports them.

Each module contains one operator, which works on any DataFrame with the required columns. ``jobs`` applies them
to the ``documents`` and ``pages`` tables, and ``corpus_pipeline.py`` chains five of them.
"""
