"""Readers for delivered text feeds and writers for report files."""
