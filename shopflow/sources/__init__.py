"""Readers and writers: the domain tables, raw logs, files, databases and topics."""
