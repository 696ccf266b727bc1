"""Reading and writing web archives in the WARC format (ISO 28500)."""
