"""Transfer of readings and price lists between files, tables and databases."""
