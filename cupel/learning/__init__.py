"""Models trained on warehouse tables. Each can be saved, loaded and applied to new rows."""
