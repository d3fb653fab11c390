"""Preparing text corpora for language-model training: cleaning, de-duplication,
classification, decontamination and mixing of document tables."""
