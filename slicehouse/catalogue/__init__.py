"""The CSV catalogue that supplies new products, and name matching against existing products."""
