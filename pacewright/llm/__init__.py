"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, encode.

The rest of the library does not depend on this subpackage.
"""
