"""Operators for preparing language-model training data from documents and web pages."""
