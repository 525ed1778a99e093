"""Column-expression helpers: text cleanup, safe arithmetic, rule tables, dictionaries."""
