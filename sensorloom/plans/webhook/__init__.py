"""Jobs that process webhook posts sent by gateways."""
