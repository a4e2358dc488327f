"""Write, read and replay the warehouse audit log."""
