"""Feed readers and the committed table store."""
