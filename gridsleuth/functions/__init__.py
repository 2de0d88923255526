"""Column functions: parsing of delivered text and cyclic encodings."""
