"""Operators that prepare large text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing else in ``textrate`` imports this subpackage.
"""
