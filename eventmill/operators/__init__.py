"""DataFrame operators that keep tasks balanced under heavy key skew."""
