"""Preparing text corpora for language-model training: tokens, extraction, de-duplication, filters and mixing."""
