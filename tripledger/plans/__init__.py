"""Jobs over a table folder: read the stored tables, run an operator or a bundle of them."""
