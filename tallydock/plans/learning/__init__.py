"""Models trained on the reconciled history. Each trains only on rows before a cutoff date."""
