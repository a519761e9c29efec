"""Preparing text corpora for language-model training: duplicates, leaks, token counts,
licences, packing, chat templates, quality scores and main-text extraction."""
