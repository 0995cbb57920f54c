"""Readers and writers: stored tables, raw CSV landing files, splits, runs and manifests."""
