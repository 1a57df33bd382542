"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them to a folder
of tables and states their results in a fixed set of columns.
"""
