"""Generic DataFrame transformations, independent of the forum and bank domains."""
