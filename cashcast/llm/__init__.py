"""Preparation of language-model training text: extraction, deduplication, scanning, mixing and packing.

Nothing outside this package imports it, so it can be left out of a deployment.
"""
