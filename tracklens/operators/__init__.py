"""Analytics operators: each takes canonical event frames and returns a DataFrame."""
