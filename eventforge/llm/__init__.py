"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` (or ``pages``) DataFrame;
``queries`` applies them with production settings.
"""
