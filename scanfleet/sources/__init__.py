"""Reading and writing the tables: report envelopes, the stored tables and JSON exports."""
