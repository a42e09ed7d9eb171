"""Operators that prepare text for training language models, on whole tables of documents."""
