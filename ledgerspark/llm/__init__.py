"""Operators that turn crawled pages and documents into a training corpus for language models.

Each module contains one DataFrame operator or a shared helper. ``jobs`` applies the operators to
stored tables. Nothing else in the library depends on this package.
"""
