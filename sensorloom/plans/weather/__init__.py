"""Jobs that process weather station polls."""
