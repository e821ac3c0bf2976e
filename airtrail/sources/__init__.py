"""Readers and writers: landed tables, the position topic and relational databases."""

from airtrail.sources.tables import (
    read_delete_requests, read_dim_aircrafts, read_flight_sessions, read_live_status,
    read_poll_responses, read_position_messages, read_table, write_table,
)

__all__ = [
    "read_delete_requests", "read_dim_aircrafts", "read_flight_sessions", "read_live_status",
    "read_poll_responses", "read_position_messages", "read_table", "write_table",
]
