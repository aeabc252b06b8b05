"""Operators for preparing text corpora: encoding, scanning, filtering,
matching and de-duplicating whole document tables."""
