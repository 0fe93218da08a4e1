"""Readers and writers: raw tables, CSV exports, lyric files, track files."""
