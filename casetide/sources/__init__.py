"""I/O for declared tables, landing directories and restart markers."""
