"""Domain-independent distributed algorithms that tolerate heavy key skew."""
