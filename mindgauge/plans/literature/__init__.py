"""Paradigms in the imaging literature and the structure of their activation maps."""
