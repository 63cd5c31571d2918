"""Reading and writing ledger data: warehouse tables, register exports, journals and the store."""
