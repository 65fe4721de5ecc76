"""Column expressions: parsing, calendar fields, % change, inflation levels and means."""
