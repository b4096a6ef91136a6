"""Operators for preparing text corpora and vector tables for training large language models."""
