"""Readers for the record feeds: tables, line feeds and message-log archives."""
