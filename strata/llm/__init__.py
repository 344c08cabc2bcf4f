"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them with
production settings to the corpus tables of a folder.
"""
