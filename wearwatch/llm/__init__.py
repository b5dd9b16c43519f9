"""Text and embedding corpus preparation for language-model training.

Nothing else in the library depends on this package. `queries` runs each operator on a directory of
tables with its production settings.
"""
