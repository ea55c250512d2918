"""DataFrame-to-DataFrame operators over the feeds and the tables built from them."""
