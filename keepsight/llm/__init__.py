"""Prepare text corpora for language model training: filtering, deduplication, mixing and tokenisation.

This package and its extra dependencies are optional; the rest of the library never imports it.
"""
