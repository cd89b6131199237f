"""DataFrame transformations: the accounting rules and their building blocks."""
