"""Raw feed readers, table storage and exports."""
