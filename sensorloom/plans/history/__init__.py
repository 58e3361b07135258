"""Jobs that process the pages fetched from the vendor's history service."""
