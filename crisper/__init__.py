"""Crisper: inventory analytics for retailers of perishable goods, on PySpark."""
