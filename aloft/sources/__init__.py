"""Readers for the stored tables and topics."""
