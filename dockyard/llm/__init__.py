"""Preparation of text corpora for language-model training: labelling,
deduplication, decontamination, formatting, packing and sharding."""
