"""Column expressions used inside the ledger operators; all run JVM-side."""
