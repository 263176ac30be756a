"""Spark ML models that can replace a language model once labelled calls are available."""
