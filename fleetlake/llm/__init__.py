"""Corpus preparation for language-model training: cleaning, deduplication,
scans for licences, personal data and secrets, and packed token output."""
