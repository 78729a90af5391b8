"""DataFrame operators that work for any survey."""
