"""Readers and writers for trip files, tables and tracking stores."""
