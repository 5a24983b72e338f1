"""Operators of a text pipeline for training language models: quality scores,
near duplicates, nearest neighbours, source mixing, token files, web archives,
packing, licence scans, fingerprints, chat formatting, whitened embeddings,
periodic runs and repeated passages."""
