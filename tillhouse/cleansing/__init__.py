"""Parse, repair and validate raw sales records. Invalid records are flagged or quarantined, never deleted."""
