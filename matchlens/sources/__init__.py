"""Input readers, the landed-feed parser and the table store."""
