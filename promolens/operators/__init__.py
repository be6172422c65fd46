"""Lazy DataFrame operators over the report logs, rules and dimensions."""
