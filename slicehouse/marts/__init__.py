"""Data marts: sales fact tables and reports on customers, shipping and payments."""
