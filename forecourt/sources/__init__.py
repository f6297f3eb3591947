"""I/O for delivered CSV folders, stored tables, archives and scratch space."""
