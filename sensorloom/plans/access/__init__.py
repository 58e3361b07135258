"""Jobs that process the data store's logon events."""
