"""Readers and writers for feed directories, JSON timetables and the tables that jobs maintain."""
