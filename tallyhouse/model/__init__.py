"""Table definitions: columns, defaults, keys, check constraints and foreign keys."""
