"""Readers and writers for archives, click logs and text output."""
