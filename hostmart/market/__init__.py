"""Market reports built on a panel with one row per listing and month."""
