"""Jobs that stream fact feeds through the medallion layers and build the daily summary."""
