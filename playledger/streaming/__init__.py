"""Structuring of report files as they are listed or land."""
