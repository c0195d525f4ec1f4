"""Preparing web text for language-model training: archives, token ids, quality, duplicates and leaks."""
