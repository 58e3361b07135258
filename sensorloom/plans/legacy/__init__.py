"""Jobs for the legacy flat table, which holds one row per packed message."""
