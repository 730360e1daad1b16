"""Operators for preparing language-model training data from large document tables.

Each module holds one operator with a general interface; ``jobs`` applies them to the standard
tables. Operators read only the columns they name, so further columns of any name are harmless.
"""
