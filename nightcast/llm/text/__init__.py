"""Tokenizers, parsers and feature extractors that operate on batches of text."""
