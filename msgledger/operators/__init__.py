"""Table operations over all users at once."""
