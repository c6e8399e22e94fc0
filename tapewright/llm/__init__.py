"""Text preprocessing for language-model training: filter, deduplicate, score, tokenize, search and pack.

Nothing else in the library depends on this package.
"""
