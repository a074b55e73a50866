"""Sources of starfold."""
