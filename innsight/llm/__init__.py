"""Preparation of language-model training text: filtering, de-duplication, scoring, mixing and token output."""
