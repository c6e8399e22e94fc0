"""Feed ingestion: publish polls as messages, and load documents and staged files into the raw logs."""
