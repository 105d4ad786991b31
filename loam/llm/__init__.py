"""Operators for preparing text corpora: fingerprints, scoring, packing, sharding, de-duplication and filters."""
