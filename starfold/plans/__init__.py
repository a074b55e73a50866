"""Plans of starfold."""
