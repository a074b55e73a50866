"""Operators of starfold."""
