"""Streaming of starfold."""
