"""Change history for listings and hosts."""
