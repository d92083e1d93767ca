"""Load, sync and reconcile the local replica of loan payments."""
