"""Batch jobs that read landing data or stored tables and write a table or an export."""
