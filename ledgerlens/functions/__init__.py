"""Reusable column expressions and helpers: cleaning, exact quantiles and global order."""
