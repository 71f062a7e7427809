"""Data quality checks for rows that loads and models drop, duplicate or fail to match."""
