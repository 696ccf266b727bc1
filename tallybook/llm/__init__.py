"""Text preprocessing for language model training: extraction, filtering, deduplication, search and tokenization.

The bookkeeping modules do not depend on this package.
"""
