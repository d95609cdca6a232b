"""Sources: broker messages, landed files and incremental table copies."""
