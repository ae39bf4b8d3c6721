"""Corpus preprocessing for language model training: filtering, deduplication, scoring, packing and token export."""
