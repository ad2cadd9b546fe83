"""Scans of landed raw tables and their typed, de-duplicated views."""
