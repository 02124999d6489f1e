"""Structured Streaming jobs over the landing store and the rating export.

Every job keeps its progress in a checkpoint folder and runs with an
``availableNow`` trigger by default, so a scheduler can start it, let it drain
what has landed and stop it; a restart continues from the checkpoint.
"""
