"""Preparing text corpora for language-model training: deduplication, quality, sharding,
URL rules, tokenisation, page extraction, privacy, decontamination and language detection."""
