"""Relational building blocks shared by the reports and change jobs."""
