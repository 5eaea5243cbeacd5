"""Preparation of text corpora for language-model training: scrubbing, scoring,
de-duplication, extraction, archiving and tokenization of document tables."""
