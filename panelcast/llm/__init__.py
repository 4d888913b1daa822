"""Operators that turn web pages and raw documents into training data for language models.

Each operator has its own module, and ``queries`` applies them to a directory of tables. See this package's
``README.md`` for usage. Nothing else in the library imports this package.
"""
