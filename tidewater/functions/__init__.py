"""Column functions and the hidden Markov model kernel used inside grouped tasks."""
