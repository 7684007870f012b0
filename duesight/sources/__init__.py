"""Readers and writers for ledger exports, master data and results."""
