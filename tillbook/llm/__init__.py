"""Text preprocessing operators for language model training.

Each module implements one operator with its own interface; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
