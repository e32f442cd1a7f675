"""DataFrame -> DataFrame operators: parsing, counting, tables, sketches."""
